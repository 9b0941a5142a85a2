"""Repeated passages against a brute-force count of every window."""

from __future__ import annotations

import random

from dimforge.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, removed string"


def brute_force(rows, width):
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    result = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        smaller = {tuple(w[i : i + width]) for other, t, _ in order if other is not None and (doc_id is None or other < doc_id) for w in [(t or "").encode().split()] for i in range(len(w) - width + 1)}
        gone, seen = set(), set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in smaller or window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        result.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(result, key=str)


def removed(spark, rows, width):
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), width=width).collect()
    for r in found:
        spans = [(s["first"], s["end"]) for s in r["removed"]]
        assert all(a < b for a, b in spans) and all(x[1] < y[0] for x, y in zip(spans, spans[1:]))
    return sorted(((r["doc_id"], r["n_words"], sum(s["end"] - s["first"] for s in r["removed"]), r["kept"]) for r in found), key=str)


def test_matches_brute_force_on_random_texts(spark):
    # Invented texts over a tiny vocabulary, so that windows repeat within and across rows.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randrange(0, 40))), "x") for i in range(60)]
    assert removed(spark, rows, 4) == brute_force(rows, 4)


def test_odd_rows(spark):
    passage = "one two three  four\tfive\n six"
    rows = [(3, passage, None), (1, None, None), (2, "", None), (None, passage, None), (None, passage, None), (3, passage, None), (5, "Q " + passage + " é", None), (4, "one", None), (-7, "\x1f \x0b", None), (6, "w" * 300_000 + " one", None)]
    assert removed(spark, rows, 4) == brute_force(rows, 4)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
