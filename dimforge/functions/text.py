"""Text expressions: blank handling, token splitting, canonical names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for '' and for text made only of white space (never for NULL)."""
    return F.regexp_like(_col(c), F.lit(r"\A\s*\z"))


def blank_to_null(c: Column | str) -> Column:
    """Empty or white-space-only text becomes NULL; other text is unchanged."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def blank_text_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column (or the given ones)."""
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(
        *[blank_to_null(name).alias(name) if name in targets else F.col(name) for name in df.columns]
    )


def split_token(c: Column | str, n: int, separator: str = ", ") -> Column:
    """The n-th token (1-based) of text split on an exact separator.

    Token 1 is the whole text when the separator is absent; tokens past the end
    are ''. NULL text gives NULL.
    """
    return F.split_part(_col(c), F.lit(separator), F.lit(n))


def canonical_fallback(canonical: Column | str, code: Column | str, source: Column | str) -> Column:
    """Use the lookup's canonical name unless the lookup's code is NULL or ''.

    An unmatched row has a NULL code, so it keeps its source text too. The test
    is on the code, not on the name.
    """
    code = _col(code)
    return F.when(code.isNull() | (code == ""), _col(source)).otherwise(_col(canonical))


def coordinate_text(c: Column | str) -> Column:
    """A double written as plain decimal text that reads back as the same value.

    Spark's string cast is the shortest round-tripping form but switches to
    exponent notation below 1e-3 and from 1e7; those values go through a
    wide decimal with trailing zeros removed instead.
    """
    c = _col(c)
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((F.abs(c) >= 1e-3) & (F.abs(c) < 1e7) | (c == 0), c.cast("string"))
        .otherwise(plain)
    )
