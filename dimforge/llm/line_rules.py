"""Clean texts line by line, then judge them by what is left.

A line fails if it is navigation (short items between bars, a row of capitalised links),
boilerplate (notices of licences, cookies, copyright), words with symbols stuck to them, shouting,
the same few words again and again, or a very long run of words without any punctuation. Headings, list items, verse, prices and
rows of tables are none of these. A sentence that goes on over several lines counts as one,
and scripts that do without punctuation are left alone. Failing lines go. A document
is rejected if it is too short or repetitive from the start, or if
cleaning takes away more than the permitted share of its characters.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import WHITE_SPACE, let, once, without, words

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:!?…。！？،؟।"
END_MARKS = ".!?…。！？؟।"
#: What may follow the end of a sentence.
CLOSING = " \t\r\"'”’»)]"
#: Scripts that are written without marks between sentences, or with marks of their own.
UNMARKED_SCRIPTS = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
#: Phrases of notices, compared with the lower-cased line. Single words such as cookies would also match prose about them.
NOTICES = (
    "licensed under the", "all rights reserved", "copyright ©", "copyright (c)", "© copyright", "copyright 19", "copyright 20", "© 19", "© 20", "©19", "©20",
    "we use cookies", "uses cookies", "use of cookies", "accept cookies", "accept all cookies", "cookies to improve", "cookies to ensure", "enable cookies",
    "our terms of", "our privacy policy", "please enable javascript", "enable javascript to", "powered by wordpress",
)
#: Every notice has one of these; few other lines do.
NOTICE_WORDS = ("licensed", "rights", "copyright", "©", "cookies", "our ", "javascript", "powered")
#: How links to notices begin.
LINKS = ("terms of use", "terms of service", "privacy policy", "cookie policy", "powered by", "©")
#: Three equal symbols behind a word, as no markup and no currency has them.
STUCK = r"[^\s#*$%&|<>]([#*$%&|<>])\1\1"
#: So many words without any mark are no sentence, heading or verse.
UNMARKED_WORDS = 40
#: What links of menus say.
MENU = ("home", "menu", "login", "log in", "sign in", "sign up", "search", "next", "previous", "share", "skip to content", "skip to main content", "back to top")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a run of `width` words that occurs at least twice."""
    ends = range(1, width)
    hashes = F.slice(F.transform(tokens, lambda w, i: F.xxhash64(w, *(F.get(tokens, i + k) for k in ends))), F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(0)))

    def covered(found: Column) -> Column:
        """Words covered by the windows that equal a neighbour in sorted order."""
        same = lambda i, j: F.coalesce(F.get(found, i)["hash"] == F.get(found, j)["hash"], F.lit(False))
        repeated = F.filter(found, lambda x, i: same(i, i - 1) | same(i, i + 1))
        return let(F.array_sort(F.transform(repeated, lambda x: x["at"])), lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width)))), F.lit(0), lambda n, x: n + x))

    sorted_windows = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(sorted_windows(h), covered)))


def unpunctuated(lines: Column) -> Column:
    """For every line, "u" if neither it nor the sentence that it is part of has a punctuation mark, "p" if only the sentence has one."""
    ended = lambda x: F.substring(F.rtrim(x, F.lit(CLOSING)), -1, 1).isin(*END_MARKS)
    state = lambda x: F.when(F.length(without(x, SENTENCE_MARKS)) < F.length(x), F.when(ended(x), "e").otherwise("m")).when(F.length(without(x, WHITE_SPACE)) == 0, "b").otherwise("u")
    states = F.array_join(F.transform(lines, state), "")
    # A line goes on in the next one with a mark, or comes from one whose sentence has not ended.
    before_mark = F.reverse(F.regexp_replace(F.reverse(states), r"(?<=[em])u|\G(?!^)u", "p"))
    return F.split(F.regexp_replace(before_mark, r"(?<=m)u|\G(?!^)u", "p"), "")


def fails(line: Column, state: Column) -> Column:
    """Whether a line is something other than prose; `state` is its letter from ``unpunctuated``. A line without words passes."""
    count = lambda x, what: F.length(x) - F.length(without(x, what))
    spaces, symbols = count(line, " "), count(line, SYMBOLS)
    any_of = lambda low, parts: reduce(or_, (F.contains(low, F.lit(x)) for x in parts))
    notice = lambda low: (any_of(low, NOTICE_WORDS) & any_of(low, NOTICES)) | ((spaces < 6) & (state == "u") & reduce(or_, (F.startswith(F.ltrim(low), F.lit(x)) for x in LINKS)))
    littered = (symbols > 2) & (5 * symbols > spaces + 1) & F.rlike(line, F.lit(STUCK)) & ~F.startswith(F.ltrim(line), F.lit("***"))
    # Rows of tables begin with a bar or hold numbers.
    bars = (symbols > 1) & let(count(line, "|"), lambda n: (n > 1) & (spaces < 6 * n)) & ~F.rlike(line, F.lit(r"^\s*\||[0-9]"))
    shouting = F.contains(line, F.lit("!!")) & (3 * (F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("!")))) > spaces + 1) & (spaces > 2)
    links = (spaces > 3) & ~F.rlike(line, F.lit(r"(?:^|\s)[\p{Ll}#*•-]"))
    unmarked = (spaces > 2) & (state == "u") & ((spaces >= UNMARKED_WORDS) | links) & ~F.rlike(line, F.lit(UNMARKED_SCRIPTS))
    # The same few words again and again are no part of a sentence.
    repetitive = (spaces > 2) & state.isin("u", "p") & ~F.startswith(line, F.lit("|")) & let(F.split(line, " "), lambda w: 2 * F.size(F.array_distinct(w)) < F.size(w))
    return littered | bars | shouting | unmarked | repetitive | ((spaces < 60) & let(F.lower(line), notice)) | ((spaces < 6) & F.lower(F.trim(line)).isin(*MENU))


def judge_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated_percent: int = 50, max_lost_percent: int = 50) -> DataFrame:
    """`docs` with a column `quality`, which replaces one of that name.

    quality holds the measures n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in runs of three that occur twice), base_failed (too few words, or too
    many repeated ones), clean (the text without failing lines) and kept. A null text has no words and fails.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(value, "\n")
    full = F.filter(lines, lambda x: F.length(without(x, WHITE_SPACE)) > 0)
    measures = let(
        words(F.col(text)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words")),
    )
    judged = docs.withColumn(
        "quality",
        once(F.struct(
            measures.alias("words"),
            F.length(without(value, WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.length(value) - F.length(without(value, SYMBOLS))).cast("long").alias("n_symbols"),
            let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(unpunctuated(lines), lambda states: F.array_join(F.filter(lines, lambda x, i: ~fails(x, F.get(states, i))), "\n")).alias("clean"),
        )),
    )
    q = F.col("quality")
    few = (q["words"]["n_words"] < min_words) | (100 * q["words"]["n_repeat_words"] > max_repeated_percent * q["words"]["n_words"])
    left = F.length(without(q["clean"], WHITE_SPACE))
    enough = 100 * (q["word_chars"] - left) <= max_lost_percent * q["word_chars"]
    return judged.withColumn(
        "quality",
        F.struct(q["words"]["n_words"].alias("n_words"), q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["words"]["n_repeat_words"].alias("n_repeat_words"), few.alias("base_failed"), q["clean"], (~few & enough).alias("kept")),
    )
