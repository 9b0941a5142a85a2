"""Format conversations of typed content parts as training text with a loss mask.

A conversation becomes one string of turns::

    <turn:user>What is this? <image:1></turn>
    <turn:assistant>A cat.</turn>

Each part of a turn is visited by its kind: text is escaped, so that it cannot
look like a control string; images, audio and documents become numbered placeholders,
recorded as attachments with the number of tokens that they expand to. Escaping
replaces ``\\`` ``<`` ``>`` by ``\\b`` ``\\l`` ``\\g``, so control strings are the only
place of < and > and everything can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import once

#: What a part's `units` count, and the tokens that each of them takes.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}  # tiles, seconds, pages
PART = "struct<kind:string,text:string,uri:string,units:int>"
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("uri"), none.cast("int").alias("units")))


def is_text(part: Column) -> Column:
    return F.coalesce(part["kind"] == "text", F.lit(True))


def visited(part: Column, number: Column) -> Column:
    """What stands for a part in the formatted turn."""
    return F.when(is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<"), escaped(part["kind"]), F.lit(":"), number.cast("string"), F.lit(">")))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learned: str = "assistant") -> DataFrame:
    """One row for each conversation: its id, formatted, loss_mask and attachments.

    `parts` is an array of PART; a part of an unknown kind takes one token for each unit. loss_mask lists (start, length) in code points of
    `formatted`: the contents of turns whose role is `learned`, without empty ones. attachments lists (number, kind, uri, tokens) in
    order. Turns are ordered by `turn`, nulls first, then role and content, so repeated turns stay and reruns agree. Null
    roles, texts and part lists count as empty, and null ids as one conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")).cast(f"array<{PART}>").alias("parts"))))
    gathered = rows.groupBy(F.col(conversation).alias("id")).agg(turns.alias("turns"))
    media = F.filter(F.flatten(F.transform("turns", lambda t: t["parts"])), lambda p: ~is_text(p))

    def attachment(part: Column, i: Column) -> Column:
        each = F.lit(1)
        for kind, tokens in TOKENS_PER_UNIT.items():
            each = F.when(part["kind"] == kind, tokens).otherwise(each)
        return F.struct((i + 1).alias("number"), part["kind"].alias("kind"), part["uri"].alias("uri"), (each * F.coalesce(part["units"], F.lit(1))).alias("tokens"))

    def pieces(t: Column, i: Column) -> Column:
        """Opening, content and end of a turn; attachments are numbered through the conversation."""
        before = F.aggregate(F.slice("turns", F.lit(1), i), F.lit(0), lambda n, x: n + F.size(F.filter(x["parts"], lambda p: ~is_text(p))))
        content = F.transform(t["parts"], lambda p, k: visited(p, before + 1 + F.size(F.filter(F.slice(t["parts"], F.lit(1), k), lambda q: ~is_text(q)))))
        return F.struct(F.concat(F.lit("<turn:"), escaped(t["role"]), F.lit(">")).alias("open"), F.array_join(content, "").alias("content"), (t["role"] == learned).alias("learned"))

    end = "</turn>\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        first, size = done["at"] + F.length(t["open"]), F.length(t["content"])
        span = F.array(F.struct(first.alias("start"), size.alias("length")))
        return F.struct((first + size + len(end)).alias("at"), F.when(t["learned"] & (size > 0), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    formatted = gathered.select("id", F.transform(media, attachment).alias("attachments"), once(F.transform("turns", pieces)).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda t: F.concat(t["open"], t["content"], F.lit(end))), "")
    return formatted.select(F.col("id").alias(conversation), joined.alias("formatted"), F.aggregate("pieces", start, step)["spans"].alias("loss_mask"), "attachments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders of attachments stay as they are."""
    ends = F.split(formatted, "</turn>\n")
    return F.transform(
        F.slice(ends, F.lit(1), F.size(ends) - 1),
        lambda t: F.struct(unescaped(F.substring_index(F.substring(t, F.lit(len("<turn:") + 1), F.length(t)), ">", 1)).alias("role"), unescaped(F.substring(t, F.instr(t, ">") + 1, F.length(t))).alias("text")),
    )


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")
