"""Data-quality checks: a report of every check, and one failure for all.

A check computes one scalar with Spark and compares it with an expected value.
All checks are evaluated and reported; only then does :func:`enforce` raise,
once, listing every failed check. Only the report (one row per check) ever
reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

REPORT_SCHEMA = "check_name string, expected bigint, actual bigint, passed boolean"


class ChecksFailed(AssertionError):
    """Raised once when one or more checks fail; ``report`` has the results of all of them."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Check:
    """A named scalar query and the value it must return.

    ``query`` is Spark SQL text or a DataFrame; the first column of its first
    row is the actual value. With ``expected`` None the check passes when the
    actual value is greater than zero (a non-empty check).
    """

    name: str
    query: str | DataFrame
    expected: int | float | str | None = 0


def _first_value(spark: SparkSession, query: str | DataFrame) -> DataFrame:
    """Exactly one row: the first cell of the query in its own type, NULL when it has no rows."""
    df = spark.sql(query) if isinstance(query, str) else query
    named = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return named.select("c0").limit(1).agg(F.max("c0").alias("actual"))


def check_rows(name: str, actual: Column, expected: int | None) -> list[Column]:
    """Report columns for one check whose actual value is an aggregate column."""
    exp = F.lit(expected).cast("long")
    passed = (actual > 0) if expected is None else actual.eqNullSafe(exp)
    return [F.lit(name).alias("check_name"), exp.alias("expected"), actual.cast("long").alias("actual"),
            F.coalesce(passed, F.lit(False)).alias("passed")]


def run_checks(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """Evaluate every check; one report row each. An empty list gives no rows.

    Values are compared as they are: numbers by value, text as text. If all
    values are whole numbers, the report shows them as such, else as text.
    """
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    values = [_first_value(spark, check.query) for check in checks]
    whole = all(isinstance(v.schema[0].dataType, IntegralType) for v in values) and all(
        c.expected is None or isinstance(c.expected, int) for c in checks
    )
    shown = "bigint" if whole else "string"
    parts = []
    for check, value in zip(checks, values, strict=True):
        actual, expected = F.col("actual"), F.lit(check.expected)
        number = actual.cast("string").try_cast("decimal(38,9)")
        if check.expected is None:
            passed = number > 0
        elif isinstance(check.expected, str):
            passed = actual.cast("string") == expected
        else:
            passed = number == F.lit(str(check.expected)).cast("decimal(38,9)")
        parts.append(
            value.select(
                F.lit(check.name).alias("check_name"),
                expected.cast(shown).alias("expected"),
                actual.cast(shown).alias("actual"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def table_checks(name: str, df: DataFrame, null_columns: list[str], not_empty: bool) -> DataFrame:
    """NULL-count checks for ``null_columns`` and an optional non-empty check, in one pass.

    Check names are ``<name>_<column>_null`` (expected 0) and ``<name>_not_empty``
    (expected NULL, passes on a positive row count).
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(null_columns)]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    counted = df.agg(*aggs)
    entries = [
        F.struct(*check_rows(f"{name}_{c}_null", F.col(f"n_{i}"), 0))
        for i, c in enumerate(null_columns)
    ]
    if not_empty:
        entries.append(F.struct(*check_rows(f"{name}_not_empty", F.col("rows"), None)))
    return counted.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def enforce(report: DataFrame, on_failure: Callable[[list[str]], None] | None = None) -> DataFrame:
    """Raise :class:`ChecksFailed` once if any reported check failed.

    The checks run once. Their results (one row per check) are returned as a
    local DataFrame, which the exception carries as ``report`` after a failure.
    """
    rows = report.collect()
    done = report.sparkSession.createDataFrame(rows, report.schema)
    failed = [r.check_name for r in rows if not r.passed]
    if failed:
        if on_failure:
            on_failure(failed)
        details = ", ".join(
            f"{r.check_name} (expected {r.expected}, actual {r.actual})" for r in rows if not r.passed
        )
        raise ChecksFailed(f"{len(failed)} of {len(rows)} checks failed: {details}", done)
    return done


def duplicate_keys(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, as ``table_name, key_text, copies``.

    ``key_text`` joins the key parts with '|': dates as yyyy-MM-dd, timestamps
    as yyyy-MM-dd HH:mm:ss, NULL as ''. NULL key parts group together.
    """
    def text(c: str) -> Column:
        dtype = df.schema[c].dataType.simpleString()
        if dtype.startswith("timestamp"):
            value = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        elif dtype == "date":
            value = F.date_format(F.col(c), "yyyy-MM-dd")
        else:
            value = F.col(c).cast("string")
        return F.coalesce(value, F.lit(""))

    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[text(k) for k in keys]).alias("key_text"),
            "copies",
        )
    )
