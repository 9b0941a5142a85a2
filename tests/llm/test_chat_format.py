"""Formatted conversations read back exactly. All turns are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimforge.llm.chat_format import PART, format_conversations, read_learned, read_turns, text_part

ROWS = [
    (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "\\b\\l\\g <turn:user>\n</turn>\n\\"), (1, 2, "assistant", ""), (1, 3, "assistant", "é😀 >"),
    (2, 1, None, None), (2, 1, None, None), (2, None, "a>b", "x"), (None, 0, "assistant", "y"), (3, 0, "assistant", "long " * 100_000),
]


def test_round_trip(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string")
    done = format_conversations(rows.repartition(3).withColumn("parts", text_part(F.col("text"))))
    found = {r["conv_id"]: r for r in done.select("*", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, r in found.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in ROWS if c == conv_id)
        assert [tuple(t) for t in r["turns"]] == [t[1:] for t in turns]
        assert r["learned"] == "".join(text for _, role, text in turns if role == "assistant")
        assert r["formatted"].count("<") == 2 * len(turns)


def test_parts_become_placeholders(spark):
    parts = [("text", "see <this>", None, None), ("image", None, "s3://x/1", 4), ("audio", None, "s3://x/2", 10)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [("document", None, None, None), ("text", "ok", None, None)]), (1, 2, "user", None)], f"conv_id int, turn int, role string, parts array<{PART}>")
    done = format_conversations(rows).first()
    assert done["formatted"] == "<turn:user>see \\lthis\\g<image:1><audio:2></turn>\n<turn:assistant><document:3>ok</turn>\n<turn:user></turn>\n"
    assert [tuple(a) for a in done["attachments"]] == [(1, "image", "s3://x/1", 1024), (2, "audio", "s3://x/2", 250), (3, "document", None, 512)]
    assert format_conversations(rows.limit(0)).count() == 0
