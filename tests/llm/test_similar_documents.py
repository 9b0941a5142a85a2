"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from dimforge.llm import similar_documents as module
from dimforge.llm.similar_documents import keep_one_of_similar, similar_documents

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, width):
    words = [w.lower() if w.isascii() else w for w in (text or "").encode().decode().split()]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width=5, percent=75):
    sets = [shingles(t, width) for _, t, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((r[0], len(sets[i]), least.get(find(i))) for i, r in enumerate(rows)), key=str)


def grouped(spark, rows):
    return sorted((tuple(r)[:3] for r in similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [4, 128])
def test_matches_all_pairs(spark, monkeypatch, block):
    # Invented texts: families with a growing number of edits, on both sides of the threshold, and a passage that many share.
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(11)
    rows = []
    for family in range(6):
        base = [f"w{rng.randrange(200)}" for _ in range(60 + 20 * family)]
        rows += [(k + 100 * family, edited(rng, base, rng.randrange(0, 5 + 4 * family)), None) for k in range(25)]
    notice = " ".join(f"n{i}" for i in range(30))
    rows += [(5000 + i, notice + " " + " ".join(f"u{i}x{k}" for k in range(i)), None) for i in range(20)]
    expected = brute_force(rows)
    assert grouped(spark, rows) == expected
    assert len({c for _, _, c in expected}) > 20


def test_odd_rows(spark):
    text = "A b C d e F g"
    rows = [(5, text, "z"), (3, text.lower(), None), (3, text, None), (None, text, None), (None, "alone with nobody else at all here", None), (9, None, None), (8, "", None), (7, " \t", None), (6, "two words", None), (2, "TWO\nwords", None), (1, "É é", None), (4, "é é", None), (10, "w" * 300_000, None)]
    assert grouped(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(5, text, None), (3, text.upper(), "x"), (3, text.upper(), "x"), (None, text, None), (7, "other words", None), (8, None, None), (8, "", None), (7, "other words", None)]
    kept = keep_one_of_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in kept), key=str) == sorted([(3, text.upper(), "x"), (7, "other words", None), (8, None, None), (8, "", None)], key=str)
