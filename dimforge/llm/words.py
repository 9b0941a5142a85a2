"""Column expressions on the words and nested arrays of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The longest runs of characters other than ASCII white space; none for null."""
    text = F.coalesce(text, F.lit(""))
    for other in WHITE_SPACE[1:]:  # several times faster than splitting by a pattern
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def without(text: Column, characters: str) -> Column:
    """The text without any of the characters."""
    for character in characters:  # several times faster than translate()
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def once(value: Column) -> Column:
    """Keep a column from being computed again for each later column that reads it. Use it as a column of its own."""
    return F.explode(F.array(value))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, even where `use` reads it for every element of an array."""
    return F.transform(F.array(value), lambda x: use(x)).getItem(0)


def unused(rows: DataFrame, name: str) -> str:
    """`name`, with as many _ as it takes for `rows` to have no such column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
