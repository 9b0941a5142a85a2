"""Benchmark passages, whole and with replaced words, in small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dimforge.llm.benchmark_overlap import MASKS, QUOTED, QUOTED_AGREE, SPAN, benchmark_overlaps


def found_in(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    hits = {r["text_hash"]: r["item"] for r in benchmark_overlaps(docs, benchmark).collect()}
    return {r["doc_id"]: hits.get(r["h"]) for r in docs.select("doc_id", F.xxhash64("text").alias("h")).collect()}


def test_replaced_words_are_tolerated(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    items = [(i, " ".join(word() for _ in range(14 + 5 * i))) for i in range(8)]
    texts, expected = [], {}
    for i, text in items:
        for every in (0, 12, 8):
            parts = [word() if every and k % every == every - 1 else w for k, w in enumerate(text.split())]
            expected[len(texts)] = i
            texts.append(" ".join([word() for _ in range(rng.randrange(200))] + parts + [word() for _ in range(50)]))
        expected[len(texts)] = None
        texts.append(" ".join([word() for _ in range(80)] + text.split()[:6] + [word() for _ in range(80)]))
    assert found_in(spark, texts, items) == expected


def test_odd_rows(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve."
    items = [(1, item), (1, item), (None, None), (2, ""), (3, "too short"), (4, "n " * 30)]
    texts = [None, "", item.upper(), item, item, "too short", "long " * 100_000 + item, "one two three four"]
    assert found_in(spark, texts, items) == {0: None, 1: None, 2: 1, 3: 1, 4: 1, 5: None, 6: 1, 7: None}
    assert set(found_in(spark, texts, []).values()) == {None}
    assert found_in(spark, [], items) == {}


def test_parts_of_long_items_and_whole_short_items(spark):
    long = [f"w{i}" for i in range(200)]
    items = [(1, " ".join(long)), (2, " ".join(f"v{i}" for i in range(59))), (3, "Who wrote the red book?")]
    texts = ["a b c " + " ".join(long[70:138]) + " d e f", "x " + " ".join(f"v{i}" for i in range(20, 49)) + " y" * 40, "They ask who wrote the red book today", "who wrote the book", " ".join(long[70:80]) + " z" * 60]
    assert found_in(spark, texts, items) == {0: 1, 1: 2, 2: 3, 3: None, 4: None}


def test_quotations_far_behind_the_first_hit(spark):
    item = [f"w{i}" for i in range(400)]
    other = lambda n: [f"x{i}" for i in range(n)]
    texts = [item[:10] + other(70) + item[80:200], item[:10] + other(190) + item[200:213], item[:10] + other(390), other(5) + item[:10] + other(200) + item[215:225]]
    assert found_in(spark, map(" ".join, texts), [(1, " ".join(item))]) == {0: 1, 1: 1, 2: None, 3: None}


def test_scripts_without_spaces(spark):
    # Made-up sentences in Chinese and Thai.
    items = [(1, "小明有五个苹果，他给了妹妹两个，还剩下几个苹果？"), (2, "แม่ซื้อส้มสิบผลและกินไปสามผล")]
    texts = ["今天我们来做一道题。小明有五个苹果，他给了妹妹两个，还剩下几个苹果？请回答。", "小明今天去学校，路上看见一只猫。", "โจทย์: แม่ซื้อส้มสิบผลและกินไปสามผล เหลือกี่ผล"]
    assert found_in(spark, texts, items) == {0: 1, 1: None, 2: 2}


def laid_over(text, item, around=64):
    """Whether any stretch of `around` words on either side of a shared run agrees enough, over all ways to lay the item over the text."""
    for shift in range(-len(item) + 1, len(text)):
        agree = [0 <= i + shift < len(text) and text[i + shift] == w for i, w in enumerate(item)]
        for at in range(len(item) - SPAN + 1):
            if any(all(agree[at + k] for k in mask) for mask in MASKS) and 0 <= at + shift <= len(text) - SPAN:
                if any(sum(agree[i : i + QUOTED]) >= QUOTED_AGREE for i in range(max(0, at - QUOTED + SPAN), at + 1)):
                    return "quoted"
                part = agree[max(0, at - around) : at + SPAN + around]
                if 100 * sum(part) >= 60 * len(part) or (sum(part) >= 20 and 2 * sum(part) >= len(part)) or any(sum(part[i : i + QUOTED]) >= QUOTED_AGREE for i in range(len(part))):
                    return "near"
    return None


def test_random_texts_agree_with_plain_alignment(spark):
    draw = random.Random(8)
    item = [f"w{i}" for i in range(260)]
    texts = []
    for _ in range(60):
        text = [f"x{draw.randrange(10**6)}" for _ in range(300)]
        shift = draw.randrange(-100, 100)
        for _ in range(draw.randrange(1, 4)):
            first, share = draw.randrange(250), draw.choice([0.6, 0.8, 0.9, 1])
            for i in range(first, min(260, first + draw.choice([8, 11, 14, 25, 60]))):
                if 0 <= i + shift < 300 and draw.random() < share:
                    text[i + shift] = item[i]
        texts.append(text)
    found = found_in(spark, map(" ".join, texts), [(1, " ".join(item))])
    expected = [laid_over(t, item) for t in texts]
    for i, kind in enumerate(expected):
        assert found[i] == 1 if kind == "quoted" else found[i] is None if kind is None else True, (i, kind)
    assert expected.count("quoted") > 10 and expected.count(None) > 10
