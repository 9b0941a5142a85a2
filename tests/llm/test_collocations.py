"""Phrases and their counts against a plain count of all runs of words."""

import random
import re
from collections import Counter

from dimforge.llm.collocations import collocations, phrase_score

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def counted_plainly(rows, min_count, top):
    found = {}
    for _, text, lang, *_ in rows:
        f = found.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in found.items():
        n, rows = sum(c for p, c in f.items() if " " not in p), []
        often = {p: c for p, c in f.items() if " " in p and c >= min_count}
        for phrase, a in often.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {p} " and p != phrase and c >= a for p, c in often.items()):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.append((-score, -a, phrase.encode(), left, right))
        result += [(lang, i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def made_up_rows():
    draw = random.Random(4)
    words = ["Red", "red", "blue", "green", "New", "york", "é", "Éa", "x" * 50, "one", "one", "two-three", "(four)", "\x1c", " "]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", " ? "]
    rows = [(i, "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))), draw.choice(["en", "en", "de", None, "und", "é"]), i, "p") for i in range(300)]
    rows += [(900 + i, "as a matter of fact it is so", "en", None, None) for i in range(25)] + rows[:20]
    return rows + [(None, None, "en", 0, ""), (7, "", None, 0, ""), (8, " .,\n", "de", 0, ""), (9, "word " * 3000, "es", 0, ""), (10, "alone", "fr", 0, "")]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for min_count, top in ((5, 2000), (12, 7)):
        found = sorted(map(tuple, collocations(docs, min_count=min_count, top=top).collect()))
        assert found == counted_plainly(rows, min_count, top)
        assert len(found) > 20


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_of_great_counts_are_exact(spark):
    rows = [(10**16 + 7, 10**17 + 3, 3 * 10**16 + 1, 10**16 + 9), (100, 10**6, 150, 7000), (1, 1, 1, 1)]
    frame = spark.createDataFrame(rows, "a long, n long, l long, r long")
    assert [r[0] for r in frame.select(phrase_score(frame.a, frame.l, frame.r, frame.n)).collect()] == [1000 * a * n // (x * y) for a, n, x, y in rows]
