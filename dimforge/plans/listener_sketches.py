"""Distinct listeners of any range of days, from one small stored summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import epoch_ms_to_timestamp, utc_date_of_timestamp
from dimforge.plans.music import plays
from dimforge.sinks.parquet import TableStore

#: Sketches have 2**PRECISION registers: 16 KB at most, with a standard error of 0.8%.
PRECISION = 14


def store_daily_listeners(log: DataFrame, store: TableStore) -> DataFrame:
    """Store (day, plays, sketch of user ids) for every UTC day with plays of known users."""
    rows = plays(log).where("ts is not null and userId <> ''")
    day = utc_date_of_timestamp(epoch_ms_to_timestamp("ts")).alias("day")
    # A sketch is made from one row for each user and day, so that a busy day is spread over many tasks.
    users = rows.groupBy(day, "userId").agg(F.count("*").alias("plays"))
    return store.write("daily_listeners", users.groupBy("day").agg(F.sum("plays").alias("plays"), F.hll_sketch_agg("userId", PRECISION).alias("sketch")), "replace")


def listeners_in_ranges(days: DataFrame) -> DataFrame:
    """Rows (first_day, last_day, plays, listeners) for every pair of stored days.

    Each range adds one day to the range before it, so a range costs one merge however long it is.
    """
    later = days.select(F.col("day").alias("last_day"), "plays", "sketch")
    pairs = days.select(F.col("day").alias("first_day"), F.explode(F.sequence(F.lit(0), F.date_diff(days.select(F.max("day")).scalar(), F.col("day")))).alias("_on"))
    pairs = pairs.withColumn("last_day", F.date_add("first_day", F.col("_on"))).join(later, "last_day")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = pairs.select("first_day", "last_day", F.sum("plays").over(so_far).alias("plays"), F.hll_union_agg("sketch").over(so_far).alias("sketch"))
    return merged.select("first_day", "last_day", "plays", F.hll_sketch_estimate("sketch").cast("double").alias("listeners"))
