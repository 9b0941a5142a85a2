"""End-to-end loads: files in, checked tables out.

Each job is a plain function over a :class:`TableStore` (a root folder of
Parquet tables). Tables are written once and read back, so every step after
a write starts from stored data rather than re-running the lineage, and a
lost executor only costs the tasks of the current step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators import quality
from dimforge.plans import epidemic as E
from dimforge.plans import music as M
from dimforge.sinks.declared import column
from dimforge.sinks.parquet import TableStore, replace_partitions, write_clustered
from dimforge.sources.staging import (
    by_name_ignoring_case,
    stage_blank_to_null,
    stage_case_reports,
    stage_tweets,
    union_all,
)
from dimforge.tables import SCHEMAS

# --- Lake ---------------------------------------------------------------------------


def lake_star_build(log: DataFrame, catalog: DataFrame, store: TableStore) -> DataFrame:
    """Build the five lake tables, replace their datasets and return the stored play fact.

    Songs are partitioned by (year, artist_id); time and plays by (year,
    month). Each dataset is replaced on every run.
    """
    songs = M.dim_songs_lake(catalog)
    store.load("songs", songs, "replace", partition_by=["year", "artist_id"], many_folders=True)
    store.load("artists", M.dim_artists_lake(catalog), "replace")
    store.load("users", M.dim_users_lake(log), "replace")
    store.load("time", M.dim_time_lake(log), "replace", partition_by=["year", "month"])
    fact = M.fact_plays_lake(log, catalog)
    dated = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    stored = store.write("songplays", dated, "replace", partition_by=["year", "month"])
    return stored.select(*fact.columns)


# --- Warehouse ----------------------------------------------------------------------

STAGING_EVENTS = T.StructType(
    [T.StructField(f.name, f.dataType if f.name != "userId" else T.IntegerType(), True) for f in SCHEMAS["listen_log"].fields]
)
STAGING_SONGS = SCHEMAS["song_catalog"]

TEXT, INT, LONG = T.StringType(), T.IntegerType(), T.LongType()

#: The star tables with their required columns, which include the key of each table.
WAREHOUSE_STAR = {
    "songplays": T.StructType([
        column("songplay_id", LONG, True), column("start_time", LONG, True), column("user_id", INT, True),
        column("level", TEXT, True), column("song_id", TEXT), column("artist_id", TEXT), column("session_id", LONG),
        column("location", TEXT), column("user_agent", TEXT, True),
    ]),
    "users": T.StructType([
        column("record_number", LONG, True), column("user_id", INT, True), column("first_name", TEXT, True),
        column("last_name", TEXT, True), column("gender", TEXT, True), column("level", TEXT, True),
    ]),
    "songs": T.StructType([
        column("record_number", LONG, True), column("song_id", TEXT, True), column("title", TEXT, True),
        column("artist_id", TEXT, True), column("year", INT, True), column("duration", T.DecimalType(18, 0)),
    ]),
    "artists": T.StructType([
        column("record_number", LONG, True), column("artist_id", TEXT, True), column("name", TEXT, True),
        column("location", TEXT), column("latitude", TEXT), column("longitude", TEXT),
    ]),
    "time": T.StructType([
        column("record_number", LONG, True), column("start_time", LONG, True),
        *(column(part, INT, True) for part in ("hour", "day", "week", "month", "year", "weekday")),
    ]),
}


def stage_warehouse_sources(log: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging copies matched by field name ignoring case; userId becomes an integer.

    Integer staging of userId turns '' and other non-integer text into NULL.
    """
    events = by_name_ignoring_case(log.withColumn("userId", M.integer_user_id("userId")), STAGING_EVENTS)
    return events, by_name_ignoring_case(catalog, STAGING_SONGS)


def warehouse_star_load(log: DataFrame, catalog: DataFrame, store: TableStore) -> DataFrame:
    """Reset, stage, insert, deduplicate by key and key the warehouse star; return the fact."""
    store.reset({"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS, **WAREHOUSE_STAR})
    events, songs = stage_warehouse_sources(log, catalog)
    staged_events = store.write("staging_events", events, "append")
    staged_songs = store.write("staging_songs", songs, "append")
    # The builders read userId as text; staging holds the integer form.
    as_text = staged_events.withColumn("userId", F.col("userId").cast("string"))
    tables = {
        "songplays": M.fact_plays_warehouse(as_text, staged_songs),
        "users": M.dim_users_warehouse(as_text),
        "songs": M.dim_songs_warehouse(staged_songs),
        "artists": M.dim_artists_warehouse(staged_songs),
        "time": M.dim_time_warehouse(as_text),
    }
    for name, df in tables.items():
        store.write(name, df, "append")
    return store.read("songplays")


BATCH_SPLIT = date(2024, 3, 15)


def log_file_date(c: str = "log_file"):
    return F.try_to_date(F.regexp_extract(F.col(c), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def merge_users(existing: DataFrame, later_log: DataFrame) -> DataFrame:
    """Merge a later log batch into a keyed users table: the later batch wins per user.

    Users already in the table keep their record number; new users get
    numbers above the current maximum.
    """
    incoming = M.latest_user_rows(M.qualifying_warehouse_users(later_log))
    kept = existing.join(incoming.select("user_id"), "user_id", "left_anti")
    renumbered = incoming.join(existing.select("user_id", "record_number"), "user_id", "left")
    top = existing.select(F.coalesce(F.max("record_number"), F.lit(-1))).scalar()
    new_numbers = F.coalesce(F.col("record_number"), top + 1 + F.monotonically_increasing_id())
    updated = renumbered.select(new_numbers.alias("record_number"), "user_id", *M.USER_COLUMNS)
    return kept.select("record_number", "user_id", *M.USER_COLUMNS).unionByName(updated)


def users_upsert_merge(log: DataFrame, store: TableStore, split: date = BATCH_SPLIT) -> DataFrame:
    """Write users from the first log batch, then merge the second batch into it.

    The merged rows are written to a new table first and copied back, so the
    table is never read and overwritten in the same job.
    """
    first = log.where(log_file_date() <= F.lit(split))
    later = log.where(~(log_file_date() <= F.lit(split)) | log_file_date().isNull())
    users = store.write("users", M.dim_users_warehouse(first), "replace")
    merged = store.write("users_merged", merge_users(users, later), "replace")
    result = store.write("users", merged, "replace")
    store.drop("users_merged")
    return result


# --- Hourly -------------------------------------------------------------------------


def music_checks(users: DataFrame, songs: DataFrame) -> DataFrame:
    """The hourly star's configured checks: no NULL user ids, no NULL song ids."""
    return quality.run_checks(
        users.sparkSession,
        [
            quality.Check("users_user_id_null", users.where(F.col("user_id").isNull()).agg(F.count(F.lit(1))), 0),
            quality.Check("songs_song_id_null", songs.where(F.col("song_id").isNull()).agg(F.count(F.lit(1))), 0),
        ],
    )


def hourly_star_load(log: DataFrame, catalog: DataFrame, store: TableStore) -> DataFrame:
    """Stage this run's input, append the play fact, replace four dimensions, check.

    Staging is replaced on every run, so a rerun appends this run's rows once
    more, not a square of them. Returns the rows this run appended.
    """
    events = store.write("staging_events", log, "replace")
    songs = store.write("staging_songs", catalog, "replace")
    fact = M.fact_plays_hourly(events, songs)
    appended = store.write("songplays_run", fact, "replace")
    store.write("songplays", appended, "append")
    users = store.write("users", M.dim_users_hourly(events), "replace")
    dim_songs = store.write("songs", M.dim_songs_hourly(songs), "replace")
    store.write("artists", M.dim_artists_hourly(songs), "replace")
    store.write("time", M.dim_time_hourly(appended), "replace")
    quality.enforce(music_checks(users, dim_songs))
    return appended


# --- Epidemic -----------------------------------------------------------------------

EPIDEMIC_TABLES = ["cases_history", "country_hospital_beds", "country_population", "country_tweets", "cases_summary"]


def epidemic_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Per output table: no NULL country, and at least one row."""
    return union_all(
        [quality.table_checks(name, tables[name], ["country"], not_empty=True) for name in EPIDEMIC_TABLES]
    )


def epidemic_mart_build(sources: dict[str, DataFrame], store: TableStore, max_errors: int | None = None) -> DataFrame:
    """Stage the six inputs, build and replace the five tables, check, drop staging.

    ``sources`` maps raw table names to frames. Case rows with unreadable dates
    go to a quarantine table; the load fails before writing when they exceed
    ``max_errors`` (None: no limit). Checks run after all tables are written;
    every check is reported before the run fails.
    """
    staged = {}
    for name in ("country_codes", "population_counts", "bed_rates", "tweet_posts", "geo_places"):
        staged[name] = store.write(f"staging_{name}", stage_blank_to_null(sources[name]), "replace")
    cases = stage_case_reports(sources["case_reports"], max_errors)
    store.write("quarantine_case_reports", cases.rejected, "replace")
    staged_cases = store.write("staging_case_reports", cases.accepted, "replace")
    codes = staged["country_codes"]
    tables = {
        "cases_history": E.cases_history_from_dated(staged_cases, codes),
        "country_population": E.country_population(staged["population_counts"], codes),
        "country_hospital_beds": E.country_hospital_beds(staged["bed_rates"], staged["population_counts"], codes),
        "country_tweets": E.country_tweets(staged["tweet_posts"], staged["geo_places"], codes),
    }
    stored = {name: store.write(name, df, "replace") for name, df in tables.items()}
    summary = E.cases_summary(
        stored["cases_history"], stored["country_population"], stored["country_hospital_beds"], stored["country_tweets"]
    )
    stored["cases_summary"] = store.write("cases_summary", summary, "replace")
    quality.enforce(epidemic_checks(stored))
    for name in list(store.created):
        if name.startswith("staging_"):
            store.drop(name)
    return stored["cases_summary"]


def build_case_history(cases: DataFrame, codes: DataFrame, store: TableStore) -> DataFrame:
    """Store the whole case history, partitioned by day, and return the stored rows."""
    history = E.cases_history(cases, codes)
    replace_partitions(history, store.path("cases_history"), ["reported_date"])
    return stored_case_history(store, history.schema)


def stored_case_history(store: TableStore, schema: T.StructType) -> DataFrame:
    return store.spark.read.schema(schema).parquet(store.path("cases_history")).select(*schema.names)


def refresh_case_interval(
    cases: DataFrame, codes: DataFrame, store: TableStore, first: date, last: date
) -> DataFrame:
    """Replace the days from ``first`` to ``last`` of a stored history; return all stored rows.

    Only case rows of these days are read into the history. A stored day of
    the interval that has no rows any more is emptied; other days stay as they are.
    """
    path = store.path("cases_history")
    inside = F.col("reported_date").between(F.lit(first), F.lit(last))
    fresh = E.cases_history_from_dated(E.dated_case_rows(cases).where(inside), codes)
    kept = stored_case_history(store, fresh.schema)
    days = kept.where(inside).select("reported_date").distinct()
    emptied = days.join(fresh.select("reported_date").distinct(), "reported_date", "left_anti").collect()
    replace_partitions(fresh, path, ["reported_date"])
    for row in emptied:  # at most one for each day of the interval
        fresh.drop("reported_date").limit(0).write.mode("overwrite").parquet(f"{path}/reported_date={row.reported_date}")
    return stored_case_history(store, fresh.schema)


def plays_sorted_layout(fact: DataFrame, store: TableStore, files: int | None = None) -> DataFrame:
    """Write the play fact range-clustered and sorted on start_time; return the stored rows."""
    path = store.path("songplays_by_time")
    write_clustered(fact, path, ["start_time"], files)
    return store.spark.read.schema(fact.schema).parquet(path)


def tweet_stage_merge(tweets: DataFrame, store: TableStore) -> DataFrame:
    """Load all delivery files into one staging table in one pass; return the staged rows."""
    return store.write("staging_tweets", stage_tweets(tweets), "replace")
