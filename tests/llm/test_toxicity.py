"""Clause scores of small sentences, and accuracy on labels that were held out. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from dimforge.llm.toxicity import CLAUSE, INSULTS, SEED_WEIGHT, SHORTEST, THREATS, clause_scores, kind_of, learn_grammar, toxicity

SEEDS = dict.fromkeys(INSULTS, SEED_WEIGHT)
HEADS = frozenset(w[:SHORTEST] for w in [*SEEDS, *THREATS])


def score(text):
    return sum(clause_scores(text, SEEDS, HEADS)[0])


def test_clauses_outweigh_isolated_words():
    plain = score("what an idiot")
    assert score("you are an idiot") > plain > score("you are not an idiot")
    assert plain > score("he said the idiot left")
    assert score("they will kill you") > 0 == score("they will kill time")
    assert score("not now. you idiot") == score("you idiot")
    assert score("") == score("idea moral stupor") == 0


def test_learns_words_of_a_language_without_a_list(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for i in range(900):
        toxic = int(i % 6 == 0)
        words = [word() for _ in range(40)]
        if toxic:
            for _ in range(4):
                words[rng.randrange(40)] = "zorgal" + word()[:2]
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity(docs.where("doc_id >= 600").unionByName(spark.createDataFrame([(-1, None, None), (-2, "", None)], docs.schema)), learn_grammar(docs.where("doc_id < 600")))
    for r in scored.collect():
        assert 0 <= r["score"] <= 1 and (r["score"] >= 0.5) == (r["toxic"] == 1)


@pytest.mark.parametrize("labels", [[], [(0, "a", 1)], [(0, None, None)]])
def test_without_labels_the_own_words_decide(spark, labels):
    grammar = learn_grammar(spark.createDataFrame(labels, "doc_id long, text string, toxic int"))
    found = toxicity(spark.createDataFrame([("you stupid idiot, you are pathetic scum",), ("a fine day",)], "text string"), grammar).collect()
    assert found[0]["score"] > 0.5 > found[1]["score"]


def test_the_grammar_changes_predictions(spark):
    # Made-up texts: the same words are an attack in one half and a denial or a report in the other.
    names = [f"town{i}" for i in range(300)]
    attacks = [(f"We met in {n}. You are an idiot, a fool.", 1) for n in names]
    others = [(f"We met in {n}. " + ("You are not an idiot, not a fool." if i % 2 else "He said you called her idiot, and he says fool."), 0) for i, n in enumerate(names)]
    grammar = learn_grammar(spark.createDataFrame(attacks + others, "text string, toxic int"))
    tests = ["In spring you are an idiot, a fool.", "In spring you are never an idiot, never a fool.", "They wrote that no fool came.", "Nobody was there.", ""]
    found = {r["text"]: r["score"] >= 0.5 for r in toxicity(spark.createDataFrame([(t,) for t in tests], "text string"), grammar).collect()}
    assert [found[t] for t in tests] == [True, False, False, False, False]


def test_transducers_one_by_one():
    insults = {"fool": 4.0, "twat": 2.0}
    score = lambda text: CLAUSE.score([kind_of(w, insults) for w in text.split()])
    assert score("a fool") == 4 and score("you fool") == 5 and score("not a fool") == 1 and score("not that it was a fool") == 4
    assert score("i will kill you") == 5 and score("i will not kill you") == 0 and score("you kill time") == 0
    assert score("he said fool twat") == 6 * 1.25 * 0.5 and score("") == 0


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int, score string")
    assert toxicity(empty, learn_grammar(empty)).collect() == []
