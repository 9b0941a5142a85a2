"""Music star and listen-log queries against plain-SQL statements of the same results."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from dimforge.catalog import music as Q
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

EXACT = [
    ("dim_songs", Q.DIM_SONGS_SQL),
    ("dim_artists", Q.DIM_ARTISTS_SQL),
    ("dim_songs_hourly", Q.DIM_SONGS_HOURLY_SQL),
    ("dim_artists_hourly", Q.DIM_ARTISTS_HOURLY_SQL),
    ("fact_plays_lake", Q.FACT_PLAYS_LAKE_SQL),
    ("fact_plays_hourly", Q.FACT_PLAYS_HOURLY_SQL),
    ("dim_users_lake", Q.DIM_USERS_LAKE_SQL),
    ("dim_users_hourly", Q.DIM_USERS_HOURLY_SQL),
    ("dim_time_lake", Q.DIM_TIME_LAKE_SQL),
    ("dim_time_hourly", Q.DIM_TIME_HOURLY_SQL),
    ("top_songs_by_plays", Q.TOP_SONGS_BY_PLAYS_SQL),
    ("top_artists_by_listeners", Q.TOP_ARTISTS_BY_LISTENERS_SQL),
    ("hourly_play_counts", Q.HOURLY_PLAY_COUNTS_SQL),
    ("daily_active_users", Q.DAILY_ACTIVE_USERS_SQL),
    ("level_share_daily", Q.LEVEL_SHARE_DAILY_SQL),
    ("session_summary", Q.SESSION_SUMMARY_SQL),
    ("inactivity_sessions", Q.INACTIVITY_SESSIONS_SQL),
    ("user_level_history", Q.USER_LEVEL_HISTORY_SQL),
    ("user_churn_flags", Q.USER_CHURN_FLAGS_SQL),
    ("weekly_retention_cohorts", Q.WEEKLY_RETENTION_COHORTS_SQL),
    ("song_match_rate_daily", Q.SONG_MATCH_RATE_DAILY_SQL),
    ("listening_time_per_user_day", Q.LISTENING_TIME_PER_USER_DAY_SQL),
    ("song_transition_counts", Q.SONG_TRANSITION_COUNTS_SQL),
    ("late_event_report", Q.LATE_EVENT_REPORT_SQL),
    ("duplicate_event_report", Q.DUPLICATE_EVENT_REPORT_SQL),
    ("song_redelivery_conflicts", Q.SONG_REDELIVERY_CONFLICTS_SQL),
    ("play_duration_match_daily", Q.PLAY_DURATION_MATCH_DAILY_SQL),
    ("user_agent_switches", Q.USER_AGENT_SWITCHES_SQL),
    ("artist_name_variants", Q.ARTIST_NAME_VARIANTS_SQL),
    ("session_length_histogram", Q.SESSION_LENGTH_HISTOGRAM_SQL),
    ("weekly_level_changes", Q.WEEKLY_LEVEL_CHANGES_SQL),
    ("star_activity_cube", Q.STAR_ACTIVITY_CUBE_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[c[0] for c in EXACT])
def test_matches_plain_sql(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), duck001, sql)


KEYED = [
    ("dim_songs_warehouse", "record_number", Q.DIM_SONGS_WAREHOUSE_WITHOUT_KEY_SQL),
    ("fact_plays_warehouse", "songplay_id", Q.FACT_PLAYS_WAREHOUSE_WITHOUT_KEY_SQL),
    ("dim_users_warehouse", "record_number", Q.DIM_USERS_WAREHOUSE_WITHOUT_KEY_SQL),
    ("dim_time_warehouse", "record_number", Q.DIM_TIME_WAREHOUSE_WITHOUT_KEY_SQL),
]


@pytest.mark.parametrize("name,key,sql", KEYED, ids=[c[0] for c in KEYED])
def test_keyed_tables(spark, sf001, duck001, name, key, sql):
    df = getattr(Q, name)(spark, sf001).cache()
    assert df.select(key).distinct().count() == df.count()
    assert df.where(F.col(key).isNull()).count() == 0
    assert_same_rows(df.drop(key), duck001, sql)


def test_artists_coordinates_read_back(spark, sf001, duck001):
    lake = Q.dim_artists(spark, sf001)
    back = lake.select(
        "artist_id", "name", "location",
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
    )
    sql = """SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                    artist_latitude AS latitude, artist_longitude AS longitude
             FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL"""
    assert_same_rows(back, duck001, sql, digits=12)
    keyed = Q.dim_artists_warehouse(spark, sf001)
    assert keyed.count() == keyed.select("artist_id", "name").distinct().count()
    text = [r.latitude for r in lake.where(F.col("latitude").isNotNull()).limit(50).collect()]
    assert all("E" not in t for t in text)


def test_approx_listeners_within_five_percent(spark):
    large = os.path.join(data_root(), "sf0.1")
    approx = {(r.artist, r.song): (r.plays, r.listeners) for r in Q.approx_listeners_per_song(spark, large).collect()}
    exact = duck_for(large).execute(
        """SELECT artist, song, count(*), count(DISTINCT userId) FROM listen_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND userId IS NOT NULL
             AND userId <> '' GROUP BY 1, 2"""
    ).fetchall()
    assert len(approx) == len(exact)
    for artist, song, plays, listeners in exact:
        got_plays, got = approx[(artist, song)]
        assert got_plays == plays
        assert abs(got - listeners) <= 0.05 * listeners


def test_approx_daily_tweeters_within_five_percent(spark, sf001, duck001):
    approx = {r.tweet_date: (r.rows, r.authors) for r in Q.approx_daily_tweeters(spark, sf001).collect()}
    exact = duck001.execute(
        """SELECT CAST(timezone('UTC', time) AS DATE), count(*), count(DISTINCT user_id)
           FROM tweet_posts GROUP BY 1"""
    ).fetchall()
    assert len(approx) == len(exact)
    for day, rows, authors in exact:
        got_rows, got = approx[day]
        assert got_rows == rows and abs(got - authors) <= 0.05 * authors


def test_approx_quantiles_rank_bounds(spark, sf001, duck001):
    result = {r.level: r for r in Q.approx_play_length_quantiles(spark, sf001).collect()}
    levels = duck001.execute(
        "SELECT level, list(length ORDER BY length) FROM listen_log "
        "WHERE page = 'NextSong' AND length IS NOT NULL AND level IS NOT NULL GROUP BY level"
    ).fetchall()
    assert set(result) == {lv for lv, _ in levels}
    for level, lengths in levels:
        n = len(lengths)
        row = result[level]
        assert row.plays == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == got]
            assert ranks, (level, q, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
