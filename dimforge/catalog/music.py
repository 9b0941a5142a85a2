"""Music star and listen-log queries, each a function of (spark, data_dir).

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (written for DuckDB). Tables whose identity numbers are open (any
unique values do) have SQL for their other columns only, named
``*_WITHOUT_KEY_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import music as M
from dimforge.plans import music_reports as R
from dimforge.tables import Sources


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_songs_lake(Sources(spark, data_dir).song_catalog)


def dim_songs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_songs_hourly(Sources(spark, data_dir).song_catalog)


def dim_songs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_songs_warehouse(Sources(spark, data_dir).song_catalog)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_artists_lake(Sources(spark, data_dir).song_catalog)


def dim_artists_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_artists_hourly(Sources(spark, data_dir).song_catalog)


def dim_artists_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_artists_warehouse(Sources(spark, data_dir).song_catalog)


def fact_plays_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return M.fact_plays_lake(src.listen_log, src.song_catalog)


def fact_plays_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return M.fact_plays_warehouse(src.listen_log, src.song_catalog)


def fact_plays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return M.fact_plays_hourly(src.listen_log, src.song_catalog)


def dim_users_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_users_lake(Sources(spark, data_dir).listen_log)


def dim_users_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_users_warehouse(Sources(spark, data_dir).listen_log)


def dim_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_users_hourly(Sources(spark, data_dir).listen_log)


def dim_time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_time_lake(Sources(spark, data_dir).listen_log)


def dim_time_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_time_warehouse(Sources(spark, data_dir).listen_log)


def dim_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_time_hourly(fact_plays_hourly(spark, data_dir))


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_songs_by_plays(Sources(spark, data_dir).listen_log)


def top_artists_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_artists_by_listeners(Sources(spark, data_dir).listen_log)


def hourly_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_play_counts(Sources(spark, data_dir).listen_log)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_active_users(Sources(spark, data_dir).listen_log)


def level_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.level_share_daily(Sources(spark, data_dir).listen_log)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.session_summary(Sources(spark, data_dir).listen_log)


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.inactivity_sessions(Sources(spark, data_dir).listen_log)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_level_history(Sources(spark, data_dir).listen_log)


def user_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_churn_flags(Sources(spark, data_dir).listen_log)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_retention_cohorts(Sources(spark, data_dir).listen_log)


def song_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return R.song_match_rate_daily(src.listen_log, src.song_catalog)


def listening_time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listening_time_per_user_day(Sources(spark, data_dir).listen_log)


def song_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.song_transition_counts(Sources(spark, data_dir).listen_log)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_event_report(Sources(spark, data_dir).listen_log)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_event_report(Sources(spark, data_dir).listen_log)


def song_redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.song_redelivery_conflicts(Sources(spark, data_dir).song_catalog)


def play_duration_match_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return R.play_duration_match_daily(src.listen_log, src.song_catalog)


def user_agent_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_agent_switches(Sources(spark, data_dir).listen_log)


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.artist_name_variants(Sources(spark, data_dir).song_catalog)


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.session_length_histogram(Sources(spark, data_dir).listen_log)


def star_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.star_activity_cube(
        fact_plays_warehouse(spark, data_dir), dim_users_warehouse(spark, data_dir), dim_songs_warehouse(spark, data_dir)
    )


def weekly_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_level_changes(Sources(spark, data_dir).listen_log)


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_listeners_per_song(Sources(spark, data_dir).listen_log)


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_play_length_quantiles(Sources(spark, data_dir).listen_log)


def approx_daily_tweeters(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_tweeters(Sources(spark, data_dir).tweet_posts)


# --- The same results in plain SQL -----------------------------------------------

# Whole-number rounding halves away from zero (DuckDB's round does so on doubles).
# Calendar parts: hour, day, ISO week, month, year; weekday from isodow.

DIM_SONGS_SQL = r"""
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS FLOAT) AS duration
FROM song_catalog
WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL
  AND duration IS NOT NULL"""

DIM_SONGS_HOURLY_SQL = r"""
SELECT DISTINCT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18, 0)) AS duration
FROM song_catalog
WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL
  AND duration IS NOT NULL"""

DIM_SONGS_WAREHOUSE_WITHOUT_KEY_SQL = r"""
WITH s AS (
  SELECT DISTINCT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18, 0)) AS duration
  FROM song_catalog
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL
    AND duration IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title DESC, artist_id DESC, year DESC,
                                   duration DESC) AS rn FROM s)
SELECT song_id, title, artist_id, year, duration FROM r WHERE rn = 1"""

DIM_ARTISTS_HOURLY_SQL = r"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18, 0)) AS latitude,
       CAST(round(artist_longitude) AS DECIMAL(18, 0)) AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL"""

FACT_PLAYS_LAKE_SQL = r"""
SELECT DISTINCT make_timestamp(e.ts * 1000) AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS VARCHAR) AS session_id, e.location, e.userAgent AS user_agent
FROM listen_log e LEFT JOIN song_catalog s ON s.artist_name = e.artist AND s.title = e.song
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL AND e.level IS NOT NULL
  AND e.userAgent IS NOT NULL"""

_INT_USER = r"CASE WHEN regexp_matches(userId, '^[+-]?[0-9]+$') THEN TRY_CAST(userId AS INTEGER) END"

FACT_PLAYS_WAREHOUSE_WITHOUT_KEY_SQL = rf"""
WITH p AS (
  SELECT e.ts AS start_time, {_INT_USER.replace('userId', 'e.userId')} AS user_id, e.level,
         s.song_id, s.artist_id, CAST(e.sessionId AS BIGINT) AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_log e LEFT JOIN song_catalog s ON s.artist_name = e.artist AND s.title = e.song
  WHERE e.page = 'NextSong'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, user_id, level, user_agent
                               ORDER BY song_id DESC NULLS LAST, artist_id DESC NULLS LAST,
                                        session_id DESC NULLS LAST, location DESC NULLS LAST) AS rn
  FROM p WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL AND user_agent IS NOT NULL)
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM r WHERE rn = 1"""

FACT_PLAYS_HOURLY_SQL = rf"""
WITH p AS (
  SELECT *, {_INT_USER} AS user_id FROM listen_log WHERE page = 'NextSong')
SELECT md5(p.level || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_catalog s
  ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration) = round(p.length)
WHERE p.ts IS NOT NULL AND p.level IS NOT NULL AND p.user_id IS NOT NULL"""

DIM_USERS_LAKE_SQL = r"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong' AND userId IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
  AND gender IS NOT NULL AND level IS NOT NULL"""

DIM_USERS_WAREHOUSE_WITHOUT_KEY_SQL = rf"""
WITH u AS (
  SELECT {_INT_USER} AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts
  FROM listen_log WHERE page = 'NextSong'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, level DESC, first_name DESC,
                                                           last_name DESC, gender DESC) AS rn
  FROM u WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL
    AND level IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM r WHERE rn = 1"""

DIM_USERS_HOURLY_SQL = rf"""
SELECT DISTINCT {_INT_USER} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong' AND {_INT_USER} IS NOT NULL AND firstName IS NOT NULL"""

DIM_TIME_LAKE_SQL = r"""
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS ts FROM listen_log WHERE ts IS NOT NULL)
SELECT ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
       CAST(weekofyear(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year, CAST(isodow(ts) - 1 AS INTEGER) AS weekday
FROM t"""

DIM_TIME_WAREHOUSE_WITHOUT_KEY_SQL = r"""
WITH t AS (SELECT DISTINCT ts AS start_time, make_timestamp((ts // 1000) * 1000000) AS s
           FROM listen_log WHERE ts IS NOT NULL)
SELECT start_time, CAST(hour(s) AS INTEGER) AS hour, CAST(day(s) AS INTEGER) AS day,
       CAST(weekofyear(s) AS INTEGER) AS week, CAST(month(s) AS INTEGER) AS month,
       CAST(year(s) AS INTEGER) AS year, CAST(dayofweek(s) AS INTEGER) AS weekday
FROM t"""

DIM_TIME_HOURLY_SQL = rf"""
WITH f AS ({FACT_PLAYS_HOURLY_SQL})
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM f WHERE start_time IS NOT NULL"""

TOP_SONGS_BY_PLAYS_SQL = r"""
WITH c AS (SELECT artist, song, count(*) AS plays FROM listen_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song),
r AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20"""

TOP_ARTISTS_BY_LISTENERS_SQL = r"""
WITH c AS (SELECT artist, count(DISTINCT userId) AS listeners, count(*) AS plays FROM listen_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND userId IS NOT NULL AND userId <> ''
           GROUP BY artist),
r AS (SELECT *, CAST(rank() OVER (ORDER BY listeners DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20"""

HOURLY_PLAY_COUNTS_SQL = r"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

DAILY_ACTIVE_USERS_SQL = r"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId <> '' AND page = 'NextSong' THEN userId END) AS listeners,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1"""

LEVEL_SHARE_DAILY_SQL = r"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL GROUP BY 1"""

SESSION_SUMMARY_SQL = r"""
SELECT userId, sessionId, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(DISTINCT itemInSession) AS events,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN itemInSession END) AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(a := artist, s := song) END) AS songs,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM listen_log GROUP BY userId, sessionId"""

INACTIVITY_SESSIONS_SQL = r"""
WITH e AS (SELECT userId, ts FROM listen_log WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL),
g AS (SELECT userId, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS s
      FROM e),
n AS (SELECT userId, ts, sum(s) OVER (PARTITION BY userId ORDER BY ts
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT userId, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events
FROM n GROUP BY userId, k"""

USER_LEVEL_HISTORY_SQL = r"""
WITH e AS (SELECT userId, ts, level FROM listen_log
           WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(level) OVER w = level THEN 0 ELSE 1 END AS s FROM e
      WINDOW w AS (PARTITION BY userId ORDER BY ts, level)),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts, level) AS k FROM g),
p AS (SELECT userId, k, min(ts) AS f, max(level) AS level FROM n GROUP BY userId, k)
SELECT userId, level, make_timestamp(f * 1000) AS valid_from,
       make_timestamp(lead(f) OVER (PARTITION BY userId ORDER BY k) * 1000) AS valid_to,
       lead(f) OVER (PARTITION BY userId ORDER BY k) IS NULL AS is_current
FROM p"""

USER_CHURN_FLAGS_SQL = r"""
SELECT userId, coalesce(bool_or(page = 'Cancellation Confirmation'), false) AS churned,
       make_timestamp(min(CASE WHEN page = 'Cancellation Confirmation' THEN ts END) * 1000) AS churn_time,
       make_timestamp(max(ts) * 1000) AS last_event, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId"""

WEEKLY_RETENTION_COHORTS_SQL = r"""
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM listen_log WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY userId),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(z.cohort_size) AS cohort_size
FROM a JOIN c USING (userId) JOIN z USING (cohort_week) GROUP BY 1, 2"""

SONG_MATCH_RATE_DAILY_SQL = r"""
WITH p AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date,
         EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = e.artist AND s.title = e.song) AS m
  FROM listen_log e WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT event_date, count(*) AS plays, count(*) FILTER (WHERE m) AS matched_plays,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY event_date"""

LISTENING_TIME_PER_USER_DAY_SQL = r"""
SELECT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS plays, sum(length) AS seconds
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2"""

SONG_TRANSITION_COUNTS_SQL = r"""
WITH p AS (SELECT DISTINCT userId, sessionId, itemInSession, artist, song FROM listen_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
t AS (SELECT artist AS from_artist, song AS from_song,
             lead(artist) OVER w AS to_artist, lead(song) OVER w AS to_song
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession, artist, song))
SELECT from_artist, from_song, to_artist, to_song, count(*) AS transitions
FROM t WHERE to_artist IS NOT NULL GROUP BY ALL"""

LATE_EVENT_REPORT_SQL = r"""
WITH d AS (SELECT log_file, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS ed FROM listen_log)
SELECT log_file, count(*) AS rows, count(*) FILTER (WHERE ed < fd) AS late_rows,
       CAST(max(CASE WHEN ed < fd THEN date_diff('day', ed, fd) END) AS INTEGER) AS max_days_late
FROM d GROUP BY log_file"""

DUPLICATE_EVENT_REPORT_SQL = r"""
SELECT userId, sessionId, itemInSession, ts, page, count(*) AS copies, count(DISTINCT log_file) AS files
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1"""

SONG_REDELIVERY_CONFLICTS_SQL = r"""
WITH v AS (SELECT song_id, title, artist_id, artist_name, duration, year, count(*) AS n
           FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT song_id, count(*) AS versions, sum(n) AS rows FROM v GROUP BY song_id HAVING count(*) > 1"""


PLAY_DURATION_MATCH_DAILY_SQL = r"""
WITH p AS (SELECT ts, artist, song, round(length, 0) AS secs FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
f AS (SELECT p.ts,
             EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist AND c.title = p.song) AS t,
             EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist AND c.title = p.song
                     AND c.duration IS NOT NULL AND round(c.duration, 0) = p.secs) AS d
      FROM p)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS plays,
       count(*) FILTER (WHERE t) AS title_matched_plays, count(*) FILTER (WHERE d) AS duration_matched_plays,
       CAST(count(*) FILTER (WHERE t) - count(*) FILTER (WHERE d) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE t), 0) AS duration_miss_rate
FROM f GROUP BY 1"""

USER_AGENT_SWITCHES_SQL = r"""
WITH a AS (SELECT userId, userAgent, min(ts) AS f, max(ts) AS l, count(*) AS events FROM listen_log
           WHERE userId IS NOT NULL AND userId <> '' AND userAgent IS NOT NULL AND ts IS NOT NULL
           GROUP BY userId, userAgent),
n AS (SELECT *, count(*) OVER (PARTITION BY userId) AS agents FROM a)
SELECT userId, userAgent, make_timestamp(f * 1000) AS first_seen, make_timestamp(l * 1000) AS last_seen,
       events, agents
FROM n WHERE agents > 1"""

ARTIST_NAME_VARIANTS_SQL = r"""
SELECT artist_id, count(DISTINCT artist_name) AS names, min(artist_name) AS least_name,
       max(artist_name) AS greatest_name, count(*) AS rows
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT artist_name) > 1"""

SESSION_LENGTH_HISTOGRAM_SQL = r"""
WITH e AS (SELECT * FROM listen_log WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IS NOT NULL),
s AS (SELECT userId, sessionId, count(DISTINCT itemInSession) AS n, min(ts) AS f, max(ts) AS l FROM e GROUP BY ALL),
v AS (SELECT DISTINCT userId, sessionId,
             first_value(level) OVER (PARTITION BY userId, sessionId ORDER BY ts, level) AS level FROM e)
SELECT v.level, CAST(1 << (length(bin(s.n)) - 1) AS INTEGER) AS events_from, count(*) AS sessions,
       avg((s.l - s.f) / 60000.0) AS avg_minutes
FROM s JOIN v USING (userId, sessionId) GROUP BY 1, 2"""

DIM_ARTISTS_SQL = r"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS VARCHAR) AS latitude, CAST(artist_longitude AS VARCHAR) AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL"""

WEEKLY_LEVEL_CHANGES_SQL = f"""
WITH h AS ({USER_LEVEL_HISTORY_SQL}),
t AS (SELECT level, valid_from, lag(level) OVER (PARTITION BY userId ORDER BY valid_from) AS from_level FROM h)
SELECT CAST(date_trunc('week', valid_from) AS DATE) AS week_start, from_level, level AS to_level, count(*) AS changes
FROM t WHERE from_level IS NOT NULL GROUP BY 1, 2, 3"""

STAR_ACTIVITY_CUBE_SQL = f"""
WITH f AS ({FACT_PLAYS_WAREHOUSE_WITHOUT_KEY_SQL}), u AS ({DIM_USERS_WAREHOUSE_WITHOUT_KEY_SQL}),
s AS ({DIM_SONGS_WAREHOUSE_WITHOUT_KEY_SQL}), t AS ({DIM_TIME_WAREHOUSE_WITHOUT_KEY_SQL}),
p AS (
  SELECT t.weekday, f.level, u.gender, CASE WHEN s.year <> 0 THEN CAST(s.year // 10 * 10 AS INTEGER) END AS song_decade,
         f.user_id, s.duration
  FROM f LEFT JOIN t USING (start_time) LEFT JOIN u ON u.user_id = f.user_id LEFT JOIN s ON s.song_id = f.song_id)
SELECT concat_ws(',', CASE WHEN grouping(weekday) = 0 THEN 'weekday' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(song_decade) = 0 THEN 'song_decade' END) AS grouped_by,
       weekday, level, gender, song_decade, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CAST(sum(duration) AS DECIMAL(28, 0)) AS seconds
FROM p GROUP BY CUBE (weekday, level, gender, song_decade)"""
