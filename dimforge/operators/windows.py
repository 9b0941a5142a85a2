"""Ordered operators: latest rows, previous-day pairs, top-k, runs per key.

Windows partitioned by a single key put the whole key in one task. Keys here
can be heavily skewed (one listener can hold a large share of all events), so
per-key sequences are processed in (key, time bucket) partitions and stitched
across bucket borders with small per-bucket summaries. Buckets are an hour by
default: a listener holding a tenth of a month-long log then puts about
1/7,000 of all rows in one partition, while the summaries stay at one row per
key and active hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.sinks.parquet import TableStore

HOUR_MS = 3_600_000


def latest_rows(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Rows dated at their key's greatest date; ties are all kept."""
    latest = F.max(date_col).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).where(F.col(date_col) == F.col("_latest")).drop("_latest")


def join_previous_day(
    current: DataFrame,
    history: DataFrame,
    keys: list[str],
    date_col: str,
    columns: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Left-join each row to history rows of the same key exactly one day earlier.

    A missing day gives NULL columns (it is not an as-of join); several rows on
    the previous day fan out. History columns come back as ``prefix + name``.
    """
    prev = history.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.date_add(F.col(date_col), 1).alias("_next_day"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = [current[k].eqNullSafe(prev[f"_k_{k}"]) for k in keys] + [
        current[date_col] == prev["_next_day"]
    ]
    joined = current.join(prev, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in keys], "_next_day")


def top_k_with_ties(counts: DataFrame, metric: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``counts`` ranked in the top ``k`` by ``metric``, ties at the boundary kept.

    rank = 1 + number of rows with a greater metric. The cut-off is the smallest
    metric among the top k rows (a distributed top-k); rank comes from a
    histogram of the kept metric values, which has at most k rows because every
    value at or above the cut-off occurs among those k rows.
    """
    top = counts.where(F.col(metric).isNotNull()).orderBy(F.col(metric).desc()).limit(k)
    cutoff = top.select(F.min(metric)).scalar()
    kept = counts.where(F.col(metric) >= cutoff)
    above = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        kept.groupBy(metric)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(rank_col, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int"))
        .drop("_n")
    )
    return kept.join(F.broadcast(ranks), metric)


def previous_in_sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    values: list[str],
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value on the previous row of the key.

    Rows of a key are ordered by ``order``; the first row of a key gets NULL.
    Work is partitioned by (key, bucket) where ``bucket`` must rise with the
    order (a day number, say). The first row of a bucket takes the last row of
    the key's previous non-empty bucket from a one-row-per-bucket summary.
    """
    data = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    with_lag = data.select(
        "*",
        F.lag(F.lit(1)).over(in_bucket).isNull().alias("_first_in_bucket"),
        *[F.lag(v).over(in_bucket).alias(f"_lag_{v}") for v in values],
    )
    last_of_bucket = data.groupBy(*keys, "_bucket").agg(
        F.max(
            F.struct(
                *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)],
            )
        ).alias("_last")
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last_of_bucket.select(
        *keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carried")
    )
    cond = [with_lag[k].eqNullSafe(carried[k]) for k in keys] + [
        with_lag["_bucket"] == carried["_bucket"]
    ]
    joined = with_lag.join(carried, cond, "left").select(
        with_lag["*"], carried["_carried"]
    )
    return joined.select(
        *data.columns,
        *[
            F.when(F.col("_first_in_bucket"), F.col(f"_carried._v{i}"))
            .otherwise(F.col(f"_lag_{v}"))
            .alias(f"prev_{v}")
            for i, v in enumerate(values)
        ],
    )


def number_runs(df: DataFrame, keys: list[str], order: list[str], start_col: str, run_col: str = "run_no") -> DataFrame:
    """Add ``run_col``: how many rows flagged ``start_col`` precede or are the row.

    The running count goes per key in ``order``, inside (key, ``_bucket``)
    partitions; per-bucket counts give each bucket its offset. ``df`` must carry
    the ``_bucket`` column used by :func:`previous_in_sequence`.
    """
    # The default frame (range up to the current row) counts tied rows together,
    # so rows equal in ``order`` always share a run.
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    counted = df.withColumn("_local", F.sum(F.col(start_col).cast("long")).over(in_bucket))
    per_bucket = df.groupBy(*keys, "_bucket").agg(F.sum(F.col(start_col).cast("long")).alias("_starts"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_bucket", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_offset")
    )
    cond = [counted[k].eqNullSafe(offsets[k]) for k in keys] + [counted["_bucket"] == offsets["_bucket"]]
    joined = counted.join(offsets, cond, "left").select(counted["*"], offsets["_offset"])
    return joined.withColumn(run_col, F.col("_offset") + F.col("_local")).drop("_offset", "_local")


def gap_session_spans(df: DataFrame, key: str, ts_ms: str, gap_ms: int) -> DataFrame:
    """One row per session of each key: ``session_start_ms``, ``session_end_ms`` and ``events``.

    A new session starts after a gap above ``gap_ms``. Rows in the same
    half-open bucket of ``gap_ms`` are less than ``gap_ms`` apart and so always
    share a session: they are first reduced to one span per (key, bucket) by
    an aggregate that combines map-side, and only the spans are put in time
    order per key. A key then has at most one span per bucket (48 a day for a
    30-minute gap) however many rows it holds. Rows with a NULL time must be
    removed first.
    """
    spans = df.groupBy(key, F.floor(F.col(ts_ms) / gap_ms).alias("_bucket")).agg(
        F.min(ts_ms).alias("_start"), F.max(ts_ms).alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    # Buckets are disjoint and rise with time, so the previous span ends last.
    by_start = Window.partitionBy(key).orderBy("_start")
    previous_end = F.lag("_end").over(by_start)
    flagged = spans.withColumn(
        "_new", (previous_end.isNull() | (F.col("_start") - previous_end > gap_ms)).cast("long")
    )
    numbered = flagged.withColumn(
        "_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start_ms"),
        F.max("_end").alias("session_end_ms"),
        F.sum("_n").alias("events"),
    ).drop("_session")


def running_totals(rows: DataFrame, order: list[Column], amount: str, store: TableStore, name: str) -> DataFrame:
    """Number all rows in a total order and add up ``amount`` so far; return the stored table, which is in that order.

    Adds ``position`` from 1, ``<amount>_so_far`` and ``share_so_far``. Rows are dealt to ranges of the order, each
    numbered by itself and shifted by the totals of the ranges before it, so no task sees all rows.
    ``order`` must tell any two rows apart.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store.write(f"{name}_ranges", rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "replace")
    totals = ranged.groupBy("_range").agg(F.count("*").alias("rows"), F.sum(amount).alias("amount"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select("_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows"), F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("_amount"), F.sum("amount").over(everything).alias("_all"))
    inside = Window.partitionBy("_range").orderBy(*order)
    so_far = F.col("_amount") + F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.join(F.broadcast(starts), "_range").select(
        (F.col("_rows") + F.row_number().over(inside)).alias("position"), *rows.columns, so_far.alias(f"{amount}_so_far"), (so_far / F.col("_all")).alias("share_so_far")
    )
    return store.write(name, placed.repartitionByRange(ranges, "position").sortWithinPartitions("position"), "replace")
