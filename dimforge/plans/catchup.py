"""Load the warehouse star one delivery day at a time.

A run reads only its own day's log files and keeps what earlier runs stored. Rows whose key a
table already has are duplicates and go, so after each run every table has one row
per key. Fact and time rows are compared only with stored rows of the same time range, which readers find by the
statistics of the files, so a run doesn't take longer the more days are stored. What plays are matched with is
stored in buckets once, so a run moves its own plays and not the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.dedupe import keep_greatest
from dimforge.plans import music as M
from dimforge.plans.jobs import STAGING_EVENTS, STAGING_SONGS, WAREHOUSE_STAR, stage_warehouse_sources
from dimforge.sinks.parquet import TableStore, write_table
from dimforge.sources.files import read_json_by_name, templated_paths
from dimforge.tables import LISTEN_LOG

#: The key of each star table.
STAR_KEYS = {
    "songplays": ["start_time", "user_id", "level", "user_agent"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id", "name"],
    "time": ["start_time"],
}
USER_ORDER = ["ts", "level", "first_name", "last_name", "gender"]


def next_number(table: DataFrame, number: str) -> Column:
    """An identity number above all that a table has; unique for each row of one write."""
    return table.select(F.coalesce(F.max(number), F.lit(-1))).scalar() + 1 + F.monotonically_increasing_id()


def add_new_rows(store: TableStore, name: str, rows: DataFrame, same_range: Column | None = None) -> int:
    """Append the rows whose key the table lacks, with new identity numbers, and return how many.

    `rows` has one row per key. Only stored rows for which `same_range` holds can have one of these keys.
    """
    stored, number = store.read(name), store.schemas[name].names[0]
    known = stored if same_range is None else stored.where(same_range)
    fresh = rows.join(known.select(*STAR_KEYS[name]), STAR_KEYS[name], "left_anti")
    count = Observation()
    store.write(name, fresh.withColumn(number, next_number(stored, number)).observe(count, F.count(F.lit(1)).alias("rows")), "append")
    return count.get["rows"]


def merge_latest_users(store: TableStore, events: DataFrame) -> int:
    """Give every user the attributes of the latest play of all runs, and return how many users are new.

    A late delivery may hold older plays than those stored, so the latest play is kept beside the table.
    Known users keep their record number.
    """
    rows = M.qualifying_warehouse_users(events)
    plays = store.write("latest_user_plays", keep_greatest(rows, ["user_id"], USER_ORDER), "append")
    users = store.read("users")
    latest = keep_greatest(plays, ["user_id"], USER_ORDER).select("user_id", *M.USER_COLUMNS)
    known = users.select("user_id", F.col("record_number").alias("known"))
    number = F.coalesce("known", next_number(users, "record_number"))
    count = Observation()
    merged = latest.join(known, "user_id", "left").observe(count, F.count_if(F.col("known").isNull()).alias("new"))
    store.write("users", merged.withColumn("record_number", number).drop("known"), "replace")
    return count.get["new"]


def start_warehouse(store: TableStore) -> None:
    """Drop and recreate all staging and star tables."""
    store.reset({"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS, **WAREHOUSE_STAR})
    store_song_matches(store)


def store_song_matches(store: TableStore) -> None:
    """Store what the plays of each day are matched with, from the staged catalogue."""
    store.write_bucketed("song_matches", M.greatest_matches(store.read("staging_songs")), ["artist_name", "title"])


def load_warehouse_day(log: DataFrame, catalog: DataFrame | None, store: TableStore) -> dict[str, int]:
    """Stage one day's log rows, and the catalogue if one is given; add them to the star and return the rows added to each table."""
    if catalog is not None:
        store.write("staging_songs", stage_warehouse_sources(log, catalog)[1], "append")
        store_song_matches(store)
    songs = store.read("staging_songs")
    span = Observation()
    staged = stage_warehouse_sources(log, songs)[0].observe(span, F.min("ts").alias("first"), F.max("ts").alias("last"))
    write_table(staged, store.path("staging_events"), "replace")  # has the declared types already
    events = store.read("staging_events").withColumn("userId", F.col("userId").cast("string"))  # the builders read it as text
    same_days = F.col("start_time").between(F.lit(span.get["first"]), F.lit(span.get["last"]))
    loads = {
        "songplays": lambda: add_new_rows(store, "songplays", M.fact_plays_warehouse(events, store.read("song_matches"), distinct_catalog=False), same_days),
        "users": lambda: merge_latest_users(store, events),
        "time": lambda: add_new_rows(store, "time", M.dim_time_warehouse(events), same_days),
    }
    if catalog is not None:
        loads["songs"] = lambda: add_new_rows(store, "songs", M.dim_songs_warehouse(songs))
        loads["artists"] = lambda: add_new_rows(store, "artists", M.dim_artists_warehouse(songs))
    # No table depends on another, and a day's rows don't fill a cluster: the tables are loaded side by side.
    with ThreadPoolExecutor(len(loads)) as pool:
        added = {name: pool.submit(load) for name, load in loads.items()}
    return dict.fromkeys(STAR_KEYS, 0) | {name: done.result() for name, done in added.items()}


def warehouse_catchup(spark: SparkSession, files: str, days: Iterable[date], catalog: DataFrame, store: TableStore) -> DataFrame:
    """Reset the star, load the given days in order, and report (run_date, table_name, rows_added, rows_total).

    `files` is the path of a day's JSON log files with placeholders for the date, see
    :func:`~dimforge.sources.files.templated_paths`. The first run also loads the catalogue.
    """
    start_warehouse(store)
    totals, report = dict.fromkeys(STAR_KEYS, 0), []
    for run, day in enumerate(sorted(days)):
        log = read_json_by_name(spark, templated_paths(files, day), LISTEN_LOG)
        added = load_warehouse_day(log, None if run else catalog, store)
        for name in STAR_KEYS:
            totals[name] += added[name]
            report.append((day, name, added[name], totals[name]))
    return spark.createDataFrame(report, "run_date date, table_name string, rows_added long, rows_total long")
