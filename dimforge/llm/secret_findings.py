"""Find credentials in texts, and tell them from what only looks like one.

Every long run of letters, digits and a few marks is a candidate, and so is every value that is assigned to
a name like password or token, however short. Most are harmless: checksums,
ids, long words, placeholders. A random forest, trained on labelled findings, removes
them by the candidate's length, how its characters follow each other,
how much of it are words that the corpus uses, whether it is part of a path, and the words next to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored
from dimforge.llm.words import without, words

#: A long run with a letter or digit. Signs of equality belong to it as padding, not if a value follows them.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Parts of names that credentials are assigned to.
NAMES = ("token", "secret", "pass", "pwd", "key", "auth", "credential", "access")
#: What follows such a part: the rest of the name and a value of four or more characters, in quotes or up to the next separator.
ASSIGNED = re.compile(
    r"[A-Za-z0-9_-]{0,24}[\"']?(?:\s{0,8}(?:=>|:=|[:=])|\s{1,8}is\b)\s{0,8}(?:(?:bearer|basic|token)\s{1,8})?"
    r"(?:\"(?P<double>[^\"\n]{4,})\"|'(?P<single>[^'\n]{4,})'|[\"']?(?P<bare>[^\s\"'<>&,;]{4,})(?<![.:)\]}]))",
    re.I,
)
#: Words next to credentials, and next to strings that identify things openly.
SECRET_WORDS = frozenset("token secret password passwd passphrase pass pwd key apikey accesskey accesstoken access auth authorization bearer credential credentials private".split())
OPEN_WORDS = frozenset("commit checksum sha md5 etag uuid guid request trace order invoice isbn card digest revision build version example sample".split())
#: Parts of identifiers and placeholders, which texts may not use as words.
PLACEHOLDERS = frozenset("test example sample user name image page index file path data class function default content style static assets upload download article report version release number value your here placeholder changeme dummy".split())
SHORTEST_WORD, LONGEST_WORD = 4, 14
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class SecretFilter:
    """A forest that tells credentials from lookalikes, and the dictionary that it was trained with."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]


def common_words(docs: DataFrame, text: str = "text", most: int = 20_000, min_count: int = 5) -> frozenset[str]:
    """The `most` words of the letters a to z that all texts together use most often, and the placeholders."""
    used = docs.select(F.explode(words(without(F.lower(F.col(text)), ".,;:!?\"'()"))).alias("word")).where(F.length("word").between(SHORTEST_WORD, LONGEST_WORD))
    counted = used.groupBy("word").count().where((F.col("count") >= min_count) & F.rlike("word", F.lit("^[a-z]+$")))
    return PLACEHOLDERS | {r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()}


def covered(text: str, dictionary: frozenset[str]) -> int:
    """How many characters belong to words of the dictionary, the longest first, from left to right."""
    at = total = 0
    while at <= len(text) - SHORTEST_WORD:
        size = next((n for n in range(min(LONGEST_WORD, len(text) - at), SHORTEST_WORD - 1, -1) if text[at : at + n] in dictionary), 0)
        total += size
        at += size or 1
    return total


def character_kinds(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    return np.select([(codes >= 48) & (codes <= 57), (codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90)], [0, 1, 2], 3)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where candidates start and end. A value may contain a run; both are candidates then."""
    spans = {m.span() for m in RUN.finditer(text)}
    lower = text.encode().lower().decode()  # ASCII letters only, so that positions stay; several times faster than a pattern
    for name in NAMES:
        at = lower.find(name)
        while at >= 0:
            if m := ASSIGNED.match(text, at + len(name)):
                spans.add(m.span(m.lastgroup))
            at = lower.find(name, at + len(name))
    return sorted(spans)


def finding_features(candidate: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    kinds = character_kinds(candidate)
    low, size = candidate.lower(), max(1, len(candidate))
    near = [w.lower() for w in NAME_PARTS.findall(before)]
    return [
        float(len(candidate)),
        float((kinds[1:] != kinds[:-1]).mean()) if size > 1 else 0.0,
        len(set(candidate)) / min(size, 64),
        float((kinds == 0).mean()),
        float((kinds == 2).mean()),
        float(all(c in "0123456789abcdef-" for c in low)),
        covered(low, dictionary) / size,
        float(before.endswith("/") or "/" in candidate[1:] or after.startswith(("/", "."))),
        float(before.rstrip().endswith(("=", ":", "= \"", "=\"", ": \"", "'", '"'))),
        float(after.lstrip("\"' ").startswith(("=", ":"))),
        float(sum(w in SECRET_WORDS for w in near)),
        float(sum(w in OPEN_WORDS for w in near)),
        float(near[-1:] != [] and near[-1] in SECRET_WORDS),
    ]


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, at, candidate, before, after) for every candidate of every text; `at` counts code points from 0."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (i, start, x[start:end], x[max(0, start - 48) : start], x[end : end + 24])
                for i, x in zip(frame["id"], frame["text"], strict=True) if x for start, end in candidate_spans(x)
            ]
            yield pd.DataFrame(rows, columns=["id", "at", "candidate", "before", "after"])

    kept = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return kept.mapInPandas(search, f"id {dict(kept.dtypes)['id']}, at long, candidate string, before string, after string").withColumnRenamed("id", doc_id)


def with_finding_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def described(candidate: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([finding_features(c or "", b or "", a or "", dictionary) for c, b, a in zip(candidate, before, after, strict=True)])

    return findings.withColumn("features", array_to_vector(described("candidate", "before", "after")))


def train_filter(findings: DataFrame, dictionary: frozenset[str] = PLACEHOLDERS, max_findings: int = 20_000, trees: int = 30) -> SecretFilter:
    """Fit the forest on findings (candidate, before, after) with a column `secret`, 0 or 1; there must be some.

    At most about `max_findings` are used, chosen by a hash. `dictionary` should come from the texts to be searched, see ``common_words``.
    """
    share = min(1.0, max_findings / max(1, findings.count()))
    sample = findings.where(F.pmod(F.xxhash64("candidate", "before"), F.lit(1 << 20)) < int(share * (1 << 20)))
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=8, seed=7)
    described = stored(with_finding_features(sample, dictionary).select(F.col("secret").cast("int").alias("secret"), vector_to_array("features").alias("features")), "findings")
    return SecretFilter(forest.fit(described.withColumn("features", array_to_vector("features"))), dictionary)


def find_secrets(docs: DataFrame, known: SecretFilter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, at, candidate, before, after, probability): all candidates, and how likely each is a credential.

    Null and empty texts have none, and repeated rows have theirs each time. Other columns of `docs` are not read.
    """
    judged = known.forest.transform(with_finding_features(find_candidates(docs, doc_id, text), known.dictionary))
    return judged.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "prediction")
