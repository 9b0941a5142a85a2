"""Score texts for toxicity with a weighted grammar of clauses.

Small transducers read the kinds of words of a clause, each with states of its own: one adds the weights of insults
and knows whether they are negated, one turns a threat into weight once its target follows, and two note
whether someone is addressed and whether speech is reported. Their composition is one transducer, whose states are
combinations of theirs. A document is scored by its matched clauses, not by isolated words.

The weights of insults are learned from labelled texts as word beginnings that toxic texts use
far more often, which covers inflected forms and languages without a word list. A logistic
model turns the clause scores of a document into a probability; it is fitted on labelled texts that the
weights were not learned from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored

#: Words of the grammar in English, German, French and Spanish. Insults are a general stock; labels teach others.
INSULTS = (
    "idiot idiots imbecile moron fool dunce dimwit halfwit jerk bastard bitch asshole dickhead scumbag lowlife creep coward swine vermin parasite twat git "
    "dummkopf trottel depp arschloch mistkerl crétin connard salaud abruti estúpido imbécil cabrón gilipollas"
).split()
THREATS = frozenset("kill hurt destroy shoot strangle töten umbringen tuer frapper matar golpear".split())
TARGETS = frozenset("you your you're u he she they him her them du dich dir ihr euch sie tu te toi vous ils elle tú usted ustedes ellos".split())
NEGATIONS = frozenset("not never no isn't aren't don't won't nicht kein keine nie pas jamais nunca tampoco".split())
REPORTS = frozenset("said says called calls wrote quoted told claims sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())
SEED_WEIGHT = 4.0
SHORTEST, LONGEST = 4, 9
CLAUSE_WORDS = 12
CLAUSE_ENDS = ".!?;:,|\n"
OPENING = "\"'([{«¿¡*_“‘"


@dataclass(frozen=True)
class Transducer:
    """Reads kinds of words. An arc (state, kind) leads to a state and writes a weight; without one, kind "" stands for all others.

    The weight counts times the insult for kind "insult", and by itself for others. `final` multiplies what a clause has added up.
    """

    arcs: dict[tuple[str, str], tuple[str, float]]
    final: dict[str, float]

    def step(self, state: str, kind: str) -> tuple[str, float]:
        return self.arcs.get((state, kind)) or self.arcs.get((state, "")) or (state, 0.0)


#: A negation weakens insults among the next three words.
INSULT = Transducer(
    {("", "insult"): ("", 1.0), ("", "negation"): ("not3", 0.0)}
    | {(f"not{n}", kind): (f"not{n - 1}" if n > 1 else "", weight) for n in (1, 2, 3) for kind, weight in (("insult", 0.25), ("", 0.0))}
    | {(f"not{n}", "negation"): ("not3", 0.0) for n in (1, 2, 3)},
    {},
)
#: A threat is aimed at what follows it, and counts once; a negation before it takes it back.
THREAT = Transducer({("", "threat"): ("armed", 0.0), ("armed", "target"): ("done", SEED_WEIGHT), ("", "negation"): ("done", 0.0)}, {})
TARGET = Transducer({("", "target"): ("addressed", 0.0)}, {"addressed": 1.25})
REPORT = Transducer({("", "report"): ("reported", 0.0)}, {"reported": 0.5})
KINDS = ("insult", "threat", "target", "negation", "report", "other")


class Composed:
    """Transducers read side by side, as one: the states are numbered combinations of theirs."""

    def __init__(self, *parts: Transducer):
        numbers, self.arcs, self.final = {("",) * len(parts): 0}, [], []
        for states in (found := list(numbers)):  # grows while it is read
            arcs = {}
            for kind in KINDS:
                steps = [p.step(state, kind) for p, state in zip(parts, states, strict=True)]
                after = tuple(state for state, _ in steps)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    found.append(after)
                arcs[kind] = (numbers[after], sum(weight for _, weight in steps))
            self.arcs.append(arcs)
            self.final.append(math.prod(p.final.get(state, 1.0) for p, state in zip(parts, states, strict=True)))

    def score(self, words: list[tuple[str, float]]) -> float:
        """The weight of a clause, given as the kind of each word and the weight of insults."""
        state, total = 0, 0.0
        for kind, insult in words:
            state, weight = self.arcs[state][kind]
            total += weight * insult
        return total * self.final[state]


CLAUSE = Composed(INSULT, THREAT, TARGET, REPORT)


@dataclass(frozen=True)
class Grammar:
    """Weights of word beginnings, and the model that turns clause scores into a probability."""

    insults: dict[str, float]
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0


def split_words(text: str) -> list[str]:
    text = text.lower()
    for mark in OPENING:
        text = text.replace(mark, " ")
    return text.split()


def insult_weight(word: str, insults: dict[str, float]) -> float:
    """The weight of a known word, or else of its longest known beginning."""
    if word in insults:
        return insults[word]
    for size in range(min(len(word), LONGEST), SHORTEST - 1, -1):
        if word[:size] in insults:
            return insults[word[:size]]
    return 0.0


def kind_of(word: str, insults: dict[str, float]) -> tuple[str, float]:
    """What a word is to the grammar, and the weight of an insult; 1 for other kinds."""
    for kind, known in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)):
        if word in known:
            return kind, 1.0
    weight = insult_weight(word, insults)
    return ("insult", weight) if weight else ("other", 1.0)


def clause_scores(text: str, insults: dict[str, float], heads: frozenset[str]) -> tuple[list[float], int]:
    """The scores of the clauses that match, and the number of words. Only clauses with an insult or a threat are read."""
    words = split_words(text)
    scores, end = [], -1
    for hit in [i for i, w in enumerate(words) if w[:SHORTEST] in heads]:
        if hit < end:
            continue  # its clause has been read
        start = hit
        while start > max(0, hit - CLAUSE_WORDS) and words[start - 1][-1] not in CLAUSE_ENDS:
            start -= 1
        end = hit
        while end < min(len(words), hit + CLAUSE_WORDS) - 1 and words[end][-1] not in CLAUSE_ENDS:
            end += 1
        end += 1
        score = CLAUSE.score([kind_of(w.rstrip(".!?;:,|)]}»*\"'”’%&$#"), insults) for w in words[start:end]])
        if score:
            scores.append(score)
    return scores, len(words)


def features(text: str | None, insults: dict[str, float], heads: frozenset[str]) -> list[float]:
    scores, count = clause_scores(text or "", insults, heads)
    return [math.log1p(sum(scores)), max(scores, default=0.0), math.log1p(len(scores)), math.log1p(1000 * sum(scores) / (count + 50))]


def with_features(texts: DataFrame, insults: dict[str, float], *kept: str) -> DataFrame:
    """The columns `kept`, which must be simple, and the clause features of the column text."""
    heads = frozenset(w[:SHORTEST] for w in [*insults, *THREATS])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x.as_py(), insults, heads) for x in batch.column("text")]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(found, pa.list_(pa.float64()))], [*kept, "features"])

    kinds = dict(texts.dtypes)
    return texts.mapInArrow(read, ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), "features array<double>"]))


def learn_insults(texts: DataFrame, min_texts: int = 6, min_ratio: float = 8.0) -> dict[str, float]:
    """Word beginnings that toxic texts use at least `min_ratio` times as often, with the logarithm of that ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: tuple[Counter, Counter] = Counter(), Counter()
        within: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                own = Counter(w[:size] for w in split_words(text.as_py() or "") for size in range(SHORTEST, min(len(w), LONGEST) + 1))
                used[toxic.as_py()].update({s: min(n, 5) for s, n in own.items()})
                if toxic.as_py():
                    within.update(own.keys())
        stems = list(within)
        yield pa.record_batch([pa.array(stems, pa.string()), *(pa.array([x[s] for s in stems], pa.int64()) for x in (within, used[1]))], ["stem", "texts", "toxic"])
        stems = list(used[0])
        yield pa.record_batch([pa.array(stems, pa.string()), pa.array([0] * len(stems), pa.int64()), pa.array([-used[0][s] for s in stems], pa.int64())], ["stem", "texts", "toxic"])

    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return dict.fromkeys(INSULTS, SEED_WEIGHT)
    counts = texts.select("text", "toxic").mapInArrow(count, "stem string, texts long, toxic long").groupBy("stem").agg(
        F.sum("texts").alias("texts"), F.sum(F.greatest("toxic", F.lit(0))).alias("bad"), F.sum(-F.least("toxic", F.lit(0))).alias("good")
    )
    ratio = ((F.col("bad") + 0.1) / totals[1]) / ((F.col("good") + 0.5) / totals[0])
    chosen = counts.where((F.col("texts") >= min_texts) & (ratio >= min_ratio)).select("stem", F.log(ratio).alias("weight")).collect()
    return dict.fromkeys(INSULTS, SEED_WEIGHT) | {r["stem"]: r["weight"] for r in chosen}


def learn_grammar(labelled: DataFrame, max_texts: int = 12_000) -> Grammar:
    """Learn from rows (text, toxic 0 or 1). At most about `max_texts` of them are used, chosen by a hash of the text.

    Without both labels, or without texts, the grammar has only its own words and scores by them.
    """
    labelled = labelled.where("toxic in (0, 1)").withColumn("toxic", F.col("toxic").cast("int")).withColumn("draw", F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 20)))
    share = min(1.0, max_texts / max(1, labelled.count()))
    sample = stored(labelled.where(F.col("draw") < int(share * (1 << 20))), "labelled-texts")
    insults = learn_insults(sample.where("draw % 5 < 3"))
    fitted = with_features(sample.where("draw % 5 >= 3"), insults, "toxic")
    if fitted.select("toxic").distinct().count() < 2:
        return Grammar(insults, (1.0, 0.0, 0.0, 0.0), -1.5)
    model = LogisticRegression(labelCol="toxic", regParam=0.001).fit(stored(fitted, "clause-features").withColumn("features", array_to_vector("features")))
    return Grammar(insults, tuple(map(float, model.coefficients)), float(model.intercept))


def toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """`docs` with a column `score` from 0 to 1, which replaces one of that name. Null and empty texts are scored as texts without a match."""
    insults, weights, intercept = grammar.insults, np.array(grammar.coefficients), grammar.intercept
    heads = frozenset(w[:SHORTEST] for w in [*insults, *THREATS])

    @F.pandas_udf("double")
    def score(texts):
        found = np.array([features(x, insults, heads) for x in texts])
        return type(texts)(1 / (1 + np.exp(-np.clip(found @ weights + intercept, -500, 500))))

    return docs.withColumn("score", score(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
