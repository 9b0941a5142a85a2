"""Staging: raw tables to typed, flat, nullable staging tables.

Staging is the first copy a load makes of a source. It keeps every row (a
staging table is a bag), normalises text and types, and sets aside rows that
cannot be read with the reason why.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions import blank_to_null, epoch_ms_to_timestamp, parse_report_date
from dimforge.functions.text import blank_text_to_null
from dimforge.plans.music import integer_user_id
from dimforge.sources.files import StagedLoad, split_by_budget


def snake_case(name: str) -> str:
    """userAgent -> user_agent, itemInSession -> item_in_session."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def by_name_ignoring_case(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` matching names case-insensitively.

    Missing columns become NULL; present ones are converted with ``try_cast``.
    """
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        source = lower.get(f.name.lower())
        value = F.col(source) if source else F.lit(None)
        cols.append(value.try_cast(f.dataType).alias(f.name) if source else value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stage_log_events(log: DataFrame) -> DataFrame:
    """The listen log with snake_case columns, an integer user id and an event timestamp.

    Text is copied unchanged; '' or non-integer user ids become NULL.
    """
    return log.select(
        "artist",
        "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.col("length").cast("double").alias("length"),
        "level",
        "location",
        "method",
        "page",
        F.col("registration").cast("double").alias("registration"),
        F.col("sessionId").cast("int").alias("session_id"),
        "song",
        F.col("status").cast("int").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        epoch_ms_to_timestamp("ts").alias("event_time"),
        F.col("userAgent").alias("user_agent"),
        integer_user_id("userId").alias("user_id"),
        "log_file",
    )


CASE_STAGE_COLUMNS = ["state", "country", "lat", "long", "reported_date", "confirmed", "deaths", "recovered"]


def flag_case_reports(cases: DataFrame) -> DataFrame:
    """Case rows with blank text as NULL, a parsed date and a reject reason.

    A date text that is present after blank handling but fits none of the
    accepted formats rejects the row.
    """
    text = cases.select(
        blank_to_null("state").alias("state"),
        blank_to_null("country").alias("country"),
        "lat",
        "long",
        blank_to_null("date_of_record").alias("date_of_record"),
        "confirmed",
        "deaths",
        "recovered",
    )
    parsed = text.withColumn("reported_date", parse_report_date("date_of_record"))
    reason = F.when(
        F.col("date_of_record").isNotNull() & F.col("reported_date").isNull(),
        F.concat(F.lit("unreadable date_of_record: "), F.col("date_of_record")),
    )
    return parsed.select(*CASE_STAGE_COLUMNS, "date_of_record", reason.alias("_reject_reason"))


def stage_case_reports(cases: DataFrame, max_errors: int | None = 1) -> StagedLoad:
    """Accepted and quarantined case rows; raises before writing past the budget."""
    load = split_by_budget(flag_case_reports(cases), max_errors)
    return StagedLoad(
        accepted=load.accepted.select(*CASE_STAGE_COLUMNS),
        rejected=load.rejected,
        rejects=load.rejects,
    )


def stage_tweets(tweets: DataFrame) -> DataFrame:
    """Posts with blank text as NULL, all other values copied; the file name dropped."""
    return blank_text_to_null(tweets.drop("source_file"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def stage_blank_to_null(df: DataFrame) -> DataFrame:
    """Every text column: empty or white-space-only text becomes NULL."""
    return blank_text_to_null(df)
