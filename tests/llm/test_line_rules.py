"""Line rules against a plain count over small texts."""

from __future__ import annotations

from collections import Counter

from dimforge.llm.line_rules import judge_lines

PROSE = " ".join(f"word{i}" + ("." if i % 9 == 8 else "") for i in range(60))
# Made-up texts, some of them deliberately junk.
TEXTS = [
    None, "", " \t\n\x0b", PROSE, PROSE + "\n" + PROSE, "a b c " * 40, PROSE + "\nHome\n© 2020 Someone. All rights reserved.\n", PROSE.replace(" ", "%%% "),
    "é é é é ü\r\né é é é ü\nx", PROSE + "\n" + " ".join("abcdefghij") * 60, "a a a", "w" * 100_000 + " " + PROSE, "x y z x y z y z x",
]


def measures(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def test_measures(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    found = {r["doc_id"]: r["quality"] for r in judge_lines(docs).collect()}
    for i, text in enumerate(TEXTS):
        q = found[i]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"], q["base_failed"]) == measures(text), i


def test_failing_lines_go_and_junk_is_rejected(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "quality int, text string")
    assert judge_lines(docs).columns == ["quality", "text"]
    found = {r["text"]: r["quality"] for r in judge_lines(docs).collect()}
    assert found[PROSE]["kept"] and found[PROSE]["clean"] == PROSE
    assert found[TEXTS[6]]["kept"] and found[TEXTS[6]]["clean"] == PROSE + "\n"
    assert not found[TEXTS[7]]["kept"] and not found[TEXTS[7]]["base_failed"]
    assert not found[None]["kept"]


def test_prose_in_short_or_wrapped_lines_stays(spark):
    wrapped = "I wandered lonely as a cloud\nthat floats on high over vales and hills,\nwhen all at once I saw a crowd\na host of golden daffodils\n\n"
    prose = [wrapped, "Bake the cookies for ten minutes.\n", "The law of copyright protects authors.\n", "The mill is powered by water.\n", "แมว กิน ปลา ใน บ้าน\n"]
    junk = ["We use cookies on this site.\n", "Copyright © Someone\n", "\nProducts Support Company Careers Press\n\n", "of the of the of the of the\n"]
    text = PROSE + ".\n" + "".join(prose) + "".join(junk) + "End."
    clean = judge_lines(spark.createDataFrame([(text,)], "text string")).first()["quality"]["clean"]
    assert clean == PROSE + ".\n" + "".join(prose) + "\n\nEnd."


# A made-up page with headings, lists, prices, a table and verse, and the lines around it that are no prose.
PAGE = """# Introduction
Research & Development
Profits rose 5%.
It cost $5.
Tea $3 & cake $4 | all day
* first item
* second item with more words than the first
Early life and education
| Fruit | Price |
| --- | --- |
| Apples | $3 |
Pears | $2 | each
***Note***
Copyright law protects authors.
Cookies need butter
the fog comes on little cat feet
it sits looking over harbor and city
on silent haunches and then moves on
What a day! Rain, wind and snow!!
"""
JUNK = ["Home | News | Sports | Contact", "the%%% old&&& house*** is$$$ empty", "BUY!! NOW!! CHEAP!! WATCHES!!", "Products Support Company Careers Press", "We use cookies to improve your visit", "Privacy policy and terms", "key word " * 5 + "end", " ".join(f"tag{i}" for i in range(60))]


def test_markup_prices_and_verse_stay_and_junk_goes(spark):
    around = PAGE.split("\n")
    mixed = "\n".join(x for i, line in enumerate(around) for x in ([line, "", JUNK[i], ""] if i < len(JUNK) else [line]))
    rows = spark.createDataFrame([(PROSE + ".\n" + PAGE,), (PROSE + ".\n" + mixed,)], "text string")
    whole, cleaned = (r["quality"] for r in judge_lines(rows).collect())
    assert whole["kept"] and whole["clean"] == PROSE + ".\n" + PAGE
    assert [x for x in cleaned["clean"].split("\n") if x] == [x for x in (PROSE + ".\n" + PAGE).split("\n") if x]


def test_empty_table(spark):
    assert judge_lines(spark.createDataFrame([], "text string")).count() == 0
