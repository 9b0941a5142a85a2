"""Declared tables: column types, required columns and text limits, checked on load.

A declaration is an ordinary schema. A field that is not nullable is required,
and ``max_bytes`` in its metadata limits the UTF-8 length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = (T.IntegerType, T.LongType, T.DecimalType)


def column(name: str, dtype: T.DataType, required: bool = False, max_bytes: int | None = None) -> T.StructField:
    return T.StructField(name, dtype, not required, {"max_bytes": max_bytes} if max_bytes else None)


def breaches(field: T.StructField, value: Column) -> list[tuple[Column, str]]:
    """(condition, reason) for each rule of the field that ``value`` may break."""
    found = []
    if not field.nullable:
        found.append((value.isNull(), f"{field.name} missing"))
    if limit := (field.metadata or {}).get("max_bytes"):
        found.append((F.octet_length(value) > limit, f"{field.name} too long"))
    return found


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` as rows of a table declared by ``schema``.

    Columns are matched by name whatever their order, and a missing or
    additional one raises here. Numbers are converted to whole columns by rounding
    halves away from zero. A value that does not convert, a missing required value
    or a text over its limit fails the job that writes the rows.
    """
    if sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"columns {sorted(df.columns)} do not fit the declared {sorted(schema.names)}")
    checked = []
    for field in schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, WHOLE) and isinstance(df.schema[field.name].dataType, (T.DoubleType, T.FloatType)):
            value = F.round(value, 0)
        value = value.cast(field.dataType)
        for broken, reason in breaches(field, value):
            value = F.when(broken, F.raise_error(F.lit(reason))).otherwise(value)
        checked.append(value.alias(field.name))
    return df.select(*checked)
