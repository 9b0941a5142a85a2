"""Loads, staging, layouts and checks, each a function of (spark, data_dir).

Jobs that write tables do so in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.catalog import epidemic as epidemic_queries
from dimforge.catalog import music as music_queries
from dimforge.operators import discovery, quality
from dimforge.operators.windows import running_totals
from dimforge.plans import audits, jobs, listener_sketches, upkeep
from dimforge.plans import music as M
from dimforge.session import ensure_checkpoint_dir
from dimforge.sinks.parquet import TableStore
from dimforge.sources.staging import stage_case_reports, stage_log_events
from dimforge.tables import SCHEMAS, Sources, read_table

DEFAULT_RUN_DAY = date(2024, 3, 10)
DEFAULT_REFRESH = (date(2021, 3, 1), date(2021, 3, 31))


def _store(spark: SparkSession, purpose: str) -> TableStore:
    ensure_checkpoint_dir(spark)
    return TableStore.for_run(spark, purpose)


def lake_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return jobs.lake_star_build(src.listen_log, src.song_catalog, _store(spark, "lake"))


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return jobs.warehouse_star_load(src.listen_log, src.song_catalog, _store(spark, "warehouse"))


def users_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.users_upsert_merge(Sources(spark, data_dir).listen_log, _store(spark, "users-merge"))


def hourly_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return jobs.hourly_star_load(src.listen_log, src.song_catalog, _store(spark, "hourly"))


def epidemic_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    names = ["country_codes", "population_counts", "bed_rates", "case_reports", "tweet_posts", "geo_places"]
    return jobs.epidemic_mart_build({n: getattr(src, n) for n in names}, _store(spark, "epidemic"))


def case_interval_refresh(
    spark: SparkSession, data_dir: str, first: date = DEFAULT_REFRESH[0], last: date = DEFAULT_REFRESH[1]
) -> DataFrame:
    """Build the stored case history, then rebuild only the days from ``first`` to ``last``."""
    src, store = Sources(spark, data_dir), _store(spark, "history")
    jobs.build_case_history(src.case_reports, src.country_codes, store)
    return jobs.refresh_case_interval(src.case_reports, src.country_codes, store, first, last)


def cancelled_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake star, erase the users who cancelled, and return the stored plays that remain."""
    src, store = Sources(spark, data_dir), _store(spark, "erasure")
    fact = jobs.lake_star_build(src.listen_log, src.song_catalog, store)
    upkeep.erase_users(upkeep.cancelled_users(src.listen_log), store)
    return store.read("songplays").select(*fact.columns)


def late_song_backfill(spark: SparkSession, data_dir: str, later_from: str = "song_data/8") -> DataFrame:
    """Store the play fact with the song files before ``later_from``, then complete it with the others."""
    src, store = Sources(spark, data_dir), _store(spark, "backfill")
    upkeep.start_play_fact(src.listen_log, src.song_catalog.where(F.col("source_file") < later_from), store)
    return upkeep.backfill_songs(src.song_catalog.where(F.col("source_file") >= later_from), store)


def song_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All played songs from most to least played, with the share of all plays that the leading songs make up."""
    log = M.plays(Sources(spark, data_dir).listen_log).where("artist is not null and song is not null")
    counts = log.groupBy("artist", "song").agg(F.count("*").alias("plays"))
    return running_totals(counts, [F.desc("plays"), F.asc("artist"), F.asc("song")], "plays", _store(spark, "concentration"), "songs_by_plays")


def listeners_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and estimated distinct listeners from any day to any other."""
    days = listener_sketches.store_daily_listeners(Sources(spark, data_dir).listen_log, _store(spark, "listeners"))
    return listener_sketches.listeners_in_ranges(days)


def log_events_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "log-stage")
    return store.write("staging_events", stage_log_events(Sources(spark, data_dir).listen_log), "replace")


def case_reports_stage(spark: SparkSession, data_dir: str, max_errors: int | None = None) -> DataFrame:
    """Accepted case rows; rejects go to a quarantine table beside them.

    ``max_errors`` None accepts any number of rejects; with a number the load
    fails before writing when rejects exceed it.
    """
    store = _store(spark, "case-stage")
    load = stage_case_reports(Sources(spark, data_dir).case_reports, max_errors)
    store.write("quarantine_case_reports", load.rejected, "replace")
    return store.write("staging_case_reports", load.accepted, "replace")


def tweets_stage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.tweet_stage_merge(Sources(spark, data_dir).tweet_posts, _store(spark, "tweet-stage"))


def plays_for_run_day(spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY) -> DataFrame:
    """Plays delivered in the run day's file, chosen by the date in the file name."""
    log = Sources(spark, data_dir).listen_log
    return M.plays(log.where(F.col("log_file").contains(run_day.isoformat()))).select(
        "userId", "sessionId", "itemInSession", "ts", "artist", "song", "level", "log_file"
    )


def plays_sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.plays_sorted_layout(music_queries.fact_plays_lake(spark, data_dir), _store(spark, "layout"))


def table_preview(spark: SparkSession, data_dir: str, table: DataFrame | None = None, rows: int = 100) -> DataFrame:
    """Up to ``rows`` rows of a built table (by default the lake play fact)."""
    source = table if table is not None else music_queries.fact_plays_lake(spark, data_dir)
    return source.limit(rows)


def music_null_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    report = jobs.music_checks(
        music_queries.dim_users_hourly(spark, data_dir), music_queries.dim_songs_hourly(spark, data_dir)
    )
    return quality.enforce(report)


def _epidemic_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "cases_history": epidemic_queries.cases_history(spark, data_dir),
        "country_hospital_beds": epidemic_queries.country_hospital_beds(spark, data_dir),
        "country_population": epidemic_queries.country_population(spark, data_dir),
        "country_tweets": epidemic_queries.country_tweets(spark, data_dir),
        "cases_summary": epidemic_queries.cases_summary(spark, data_dir),
    }


def epidemic_null_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.enforce(jobs.epidemic_checks(_epidemic_tables(spark, data_dir)))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _epidemic_tables(spark, data_dir)
    tables = {
        "cases_history": (t["cases_history"], ["country", "reported_date"]),
        "country_population": (t["country_population"], ["country"]),
        "country_hospital_beds": (t["country_hospital_beds"], ["country"]),
        "country_tweets": (t["country_tweets"], ["tweet_id"]),
        "cases_summary": (t["cases_summary"], ["country"]),
        "dim_users_hourly": (music_queries.dim_users_hourly(spark, data_dir), ["user_id"]),
        "dim_songs_hourly": (music_queries.dim_songs_hourly(spark, data_dir), ["song_id"]),
        "dim_time_hourly": (music_queries.dim_time_hourly(spark, data_dir), ["start_time"]),
    }
    return audits.duplicate_key_report(tables)


def join_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of source columns where at least half of one's values occur in the other: what can be joined, and what is lost."""
    return discovery.join_columns({name: read_table(spark, data_dir, name) for name in SCHEMAS})


def minimal_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of the built tables, whose declared keys nothing enforces."""
    music, epidemic = music_queries, epidemic_queries
    tables = [
        music.fact_plays_lake, music.dim_users_lake, music.dim_songs, music.dim_artists, music.dim_time_lake,
        epidemic.cases_history, epidemic.country_population, epidemic.country_hospital_beds, epidemic.country_tweets,
    ]
    return audits.key_report({build.__name__: build(spark, data_dir) for build in tables}, _store(spark, "keys"))


# Checks a team runs after loading the two raw sources: (name, SQL, expected).
SOURCE_CHECKS = [
    ("listen_log_page_null", "SELECT count(*) FROM listen_log WHERE page IS NULL", 0),
    ("listen_log_session_null", "SELECT count(*) FROM listen_log WHERE sessionId IS NULL", 0),
    ("listen_log_not_empty", "SELECT count(*) FROM listen_log", None),
    ("case_reports_position_null", "SELECT count(*) FROM case_reports WHERE lat IS NULL OR long IS NULL", 0),
    ("case_reports_not_empty", "SELECT count(*) FROM case_reports", None),
]


def expected_scalar_checks(
    spark: SparkSession, data_dir: str, checks: list[tuple[str, str, int | None]] | None = None
) -> DataFrame:
    """Run SQL checks over the raw tables (registered as views) and fail once on a mismatch."""
    src = Sources(spark, data_dir)
    src.listen_log.createOrReplaceTempView("listen_log")
    src.case_reports.createOrReplaceTempView("case_reports")
    report = quality.run_checks(spark, [quality.Check(n, q, e) for n, q, e in (checks or SOURCE_CHECKS)])
    return quality.enforce(report)


def tweet_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.text_length_check(Sources(spark, data_dir).tweet_posts, audits.TWEET_TEXT_LIMITS)


# --- The same results in plain SQL -----------------------------------------------

PLAYS_FOR_RUN_DAY_SQL = r"""
SELECT userId, sessionId, itemInSession, ts, artist, song, level, log_file FROM listen_log
WHERE page = 'NextSong' AND contains(log_file, '2024-03-10')"""

SONG_PLAY_CONCENTRATION_SQL = r"""
WITH c AS (SELECT artist, song, count(*) AS plays FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER w AS position, sum(plays) OVER w AS plays_so_far FROM c WINDOW w AS (ORDER BY plays DESC, encode(artist), encode(song)))
SELECT position, artist, song, plays, plays_so_far, plays_so_far / (SELECT sum(plays) FROM c) AS share_so_far FROM o"""

#: With the exact number of listeners.
LISTENERS_ANY_RANGE_SQL = r"""
WITH p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, userId FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
d AS (SELECT DISTINCT day FROM p)
SELECT a.day AS first_day, b.day AS last_day, count(*) AS plays, CAST(count(DISTINCT userId) AS DOUBLE) AS listeners
FROM d a JOIN d b ON a.day <= b.day JOIN p ON p.day BETWEEN a.day AND b.day GROUP BY ALL"""

LOG_EVENTS_STAGE_SQL = r"""
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session, lastName AS last_name,
       length, level, location, method, page, registration, sessionId AS session_id, song, status, ts,
       make_timestamp(ts * 1000) AS event_time, userAgent AS user_agent,
       CASE WHEN regexp_matches(userId, '^[+-]?[0-9]+$') THEN TRY_CAST(userId AS INTEGER) END AS user_id, log_file
FROM listen_log"""

CANCELLED_USER_ERASURE_SQL = (
    r"""WITH remaining AS (
  SELECT * FROM listen_log WHERE userId IS NULL OR userId = '' OR userId NOT IN (
    SELECT userId FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL))
"""
    + music_queries.FACT_PLAYS_LAKE_SQL.replace("listen_log", "remaining")
)

LATE_SONG_BACKFILL_SQL = r"""
WITH c AS (SELECT artist_name, title, song_id, artist_id, source_file >= 'song_data/8' AS late FROM song_catalog),
early AS (SELECT DISTINCT artist_name, title FROM c WHERE NOT late),
usable AS (SELECT c.* FROM c LEFT JOIN early e USING (artist_name, title) WHERE NOT c.late OR e.title IS NULL)
SELECT DISTINCT make_timestamp(l.ts * 1000) AS start_time, l.userId AS user_id, l.level, u.song_id, u.artist_id,
       CAST(l.sessionId AS VARCHAR) AS session_id, l.location, l.userAgent AS user_agent
FROM listen_log l LEFT JOIN usable u ON u.artist_name = l.artist AND u.title = l.song
WHERE l.page = 'NextSong' AND l.ts IS NOT NULL AND l.userId IS NOT NULL AND l.level IS NOT NULL AND l.userAgent IS NOT NULL"""

CASE_REPORTS_STAGE_SQL = r"""
WITH b AS (
  SELECT CASE WHEN regexp_matches(state, '^\s*$') THEN NULL ELSE state END AS state,
         CASE WHEN regexp_matches(country, '^\s*$') THEN NULL ELSE country END AS country,
         lat, long,
         CASE WHEN regexp_matches(date_of_record, '^\s*$') THEN NULL ELSE date_of_record END AS d,
         confirmed, deaths, recovered
  FROM case_reports),
p AS (
  SELECT *, CAST(coalesce(try_strptime(trim(d), '%Y-%m-%d'), try_strptime(trim(d), '%m/%d/%y'),
                          try_strptime(trim(d), '%m/%d/%Y')) AS DATE) AS reported_date
  FROM b)
SELECT state, country, lat, long, reported_date, confirmed, deaths, recovered FROM p
WHERE d IS NULL OR reported_date IS NOT NULL"""

TWEETS_STAGE_MERGE_SQL = r"""
SELECT CASE WHEN regexp_matches(tweet, '^\s*$') THEN NULL ELSE tweet END AS tweet, tweet_id, time, favorited,
       retweeted, ss_favourited, is_retweeted, is_retweet,
       CASE WHEN regexp_matches(retweet_from, '^\s*$') THEN NULL ELSE retweet_from END AS retweet_from,
       CASE WHEN regexp_matches(country, '^\s*$') THEN NULL ELSE country END AS country,
       CASE WHEN regexp_matches(user_name, '^\s*$') THEN NULL ELSE user_name END AS user_name, user_id,
       CASE WHEN regexp_matches(user_description, '^\s*$') THEN NULL ELSE user_description END AS user_description,
       user_creation_time,
       CASE WHEN regexp_matches(user_language, '^\s*$') THEN NULL ELSE user_language END AS user_language,
       CASE WHEN regexp_matches(user_location, '^\s*$') THEN NULL ELSE user_location END AS user_location,
       CASE WHEN regexp_matches(user_time_zone, '^\s*$') THEN NULL ELSE user_time_zone END AS user_time_zone,
       user_statuses, user_followers, user_friends, user_favourites
FROM tweet_posts"""

TWEET_LENGTH_CHECK_SQL = r"""
SELECT 'tweet' AS column_name, 10000 AS byte_limit, CAST(max(octet_length(encode(tweet))) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE octet_length(encode(tweet)) > 10000) AS over_limit FROM tweet_posts
UNION ALL SELECT 'retweet_from', 1024, CAST(max(octet_length(encode(retweet_from))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(retweet_from)) > 1024) FROM tweet_posts
UNION ALL SELECT 'country', 1024, CAST(max(octet_length(encode(country))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(country)) > 1024) FROM tweet_posts
UNION ALL SELECT 'user_name', 1024, CAST(max(octet_length(encode(user_name))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(user_name)) > 1024) FROM tweet_posts
UNION ALL SELECT 'user_description', 1024, CAST(max(octet_length(encode(user_description))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(user_description)) > 1024) FROM tweet_posts
UNION ALL SELECT 'user_language', 1024, CAST(max(octet_length(encode(user_language))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(user_language)) > 1024) FROM tweet_posts
UNION ALL SELECT 'user_location', 1024, CAST(max(octet_length(encode(user_location))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(user_location)) > 1024) FROM tweet_posts
UNION ALL SELECT 'user_time_zone', 1024, CAST(max(octet_length(encode(user_time_zone))) AS INTEGER),
       count(*) FILTER (WHERE octet_length(encode(user_time_zone)) > 1024) FROM tweet_posts"""

_DUPLICATE_KEY_INPUTS = {
    "h": epidemic_queries.CASES_HISTORY_SQL,
    "p": epidemic_queries.COUNTRY_POPULATION_SQL,
    "b": epidemic_queries.COUNTRY_HOSPITAL_BEDS_SQL,
    "t": epidemic_queries.COUNTRY_TWEETS_SQL,
    "s": epidemic_queries.CASES_SUMMARY_SQL,
    "u": music_queries.DIM_USERS_HOURLY_SQL,
    "g": music_queries.DIM_SONGS_HOURLY_SQL,
    "m": music_queries.DIM_TIME_HOURLY_SQL,
}

DUPLICATE_KEY_REPORT_SQL = "WITH " + ", ".join(f"{k} AS ({v})" for k, v in _DUPLICATE_KEY_INPUTS.items()) + r"""
SELECT 'cases_history' AS table_name,
       coalesce(country, '') || '|' || coalesce(strftime(reported_date, '%Y-%m-%d'), '') AS key_text,
       count(*) AS copies
FROM h GROUP BY country, reported_date HAVING count(*) > 1
UNION ALL SELECT 'country_population', coalesce(country, ''), count(*) FROM p GROUP BY country HAVING count(*) > 1
UNION ALL SELECT 'country_hospital_beds', coalesce(country, ''), count(*) FROM b GROUP BY country HAVING count(*) > 1
UNION ALL SELECT 'country_tweets', coalesce(CAST(tweet_id AS VARCHAR), ''), count(*) FROM t
          GROUP BY tweet_id HAVING count(*) > 1
UNION ALL SELECT 'cases_summary', coalesce(country, ''), count(*) FROM s GROUP BY country HAVING count(*) > 1
UNION ALL SELECT 'dim_users_hourly', coalesce(CAST(user_id AS VARCHAR), ''), count(*) FROM u
          GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'dim_songs_hourly', coalesce(song_id, ''), count(*) FROM g GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'dim_time_hourly', coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S'), ''), count(*) FROM m
          GROUP BY start_time HAVING count(*) > 1"""

MUSIC_NULL_KEY_CHECKS_SQL = (
    f"WITH u AS ({music_queries.DIM_USERS_HOURLY_SQL}), g AS ({music_queries.DIM_SONGS_HOURLY_SQL})"
    + r"""
SELECT 'users_user_id_null' AS check_name, CAST(0 AS BIGINT) AS expected,
       count(*) FILTER (WHERE user_id IS NULL) AS actual, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed
FROM u
UNION ALL
SELECT 'songs_song_id_null', 0, count(*) FILTER (WHERE song_id IS NULL), count(*) FILTER (WHERE song_id IS NULL) = 0
FROM g"""
)

_EPIDEMIC_OUTPUTS = {
    "cases_history": epidemic_queries.CASES_HISTORY_SQL,
    "country_hospital_beds": epidemic_queries.COUNTRY_HOSPITAL_BEDS_SQL,
    "country_population": epidemic_queries.COUNTRY_POPULATION_SQL,
    "country_tweets": epidemic_queries.COUNTRY_TWEETS_SQL,
    "cases_summary": epidemic_queries.CASES_SUMMARY_SQL,
}

EPIDEMIC_NULL_KEY_CHECKS_SQL = (
    "WITH "
    + ", ".join(f"{name} AS ({sql})" for name, sql in _EPIDEMIC_OUTPUTS.items())
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}_country_null' AS check_name, CAST(0 AS BIGINT) AS expected,\n"
        f"       count(*) FILTER (WHERE country IS NULL) AS actual,\n"
        f"       count(*) FILTER (WHERE country IS NULL) = 0 AS passed FROM {name}\n"
        f"UNION ALL\n"
        f"SELECT '{name}_not_empty', NULL, count(*), count(*) > 0 FROM {name}"
        for name in _EPIDEMIC_OUTPUTS
    )
)
