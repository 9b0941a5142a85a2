"""Reports over the listen log and the song catalogue.

Every report is an aggregation that Spark combines map-side before the
shuffle, so a listener holding a large share of all events costs no more than
any other key. Sequences per listener (sessions re-derived from gaps, level
periods) go through the bucketed operators in ``operators.windows``, which
never put one listener's whole history into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import epoch_ms_to_timestamp, safe_ratio, utc_date_of_ms, utc_date_of_timestamp, utc_hour_of_ms
from dimforge.operators.windows import (
    HOUR_MS,
    gap_session_spans,
    number_runs,
    previous_in_sequence,
    top_k_with_ties,
)
from dimforge.plans.music import PLAY_PAGE, plays

SESSION_GAP_MS = 30 * 60 * 1000


def _known_user() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def _known_user_id() -> Column:
    """userId when neither NULL nor '' (for distinct counts), else NULL."""
    return F.when(_known_user(), F.col("userId"))


def top_songs_by_plays(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (artist, song) pairs, ties at the boundary kept."""
    counts = (
        plays(log)
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return top_k_with_ties(counts, "plays", k).select("artist", "song", "plays", "rank")


def top_artists_by_listeners(log: DataFrame, k: int = 20) -> DataFrame:
    """The k artists with the most distinct listeners, ties at the boundary kept."""
    counts = (
        plays(log)
        .where(F.col("artist").isNotNull() & _known_user())
        .groupBy("artist")
        .agg(F.countDistinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )
    return top_k_with_ties(counts, "listeners", k).select("artist", "listeners", "plays", "rank")


def hourly_play_counts(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners by UTC hour of day and level."""
    return (
        plays(log)
        .where(F.col("ts").isNotNull())
        .groupBy(utc_hour_of_ms("ts").alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(_known_user_id()).alias("listeners"))
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: active users, listening users, events and plays."""
    is_play = F.col("page") == PLAY_PAGE
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy(utc_date_of_ms("ts").alias("event_date"))
        .agg(
            F.countDistinct(_known_user_id()).alias("active_users"),
            F.countDistinct(F.when(is_play, _known_user_id())).alias("listeners"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_play).alias("plays"),
        )
    )


def level_share_daily(log: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays at the paid level and their share."""
    return (
        plays(log)
        .where(F.col("ts").isNotNull() & F.col("level").isNotNull())
        .groupBy(utc_date_of_ms("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays"))
        .withColumn("paid_share", safe_ratio("paid_plays", "plays"))
    )


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (userId, sessionId) with its span and distinct counts.

    Repeated deliveries count once: events and plays are distinct item
    positions, songs distinct (artist, song) pairs among plays.
    """
    is_play = F.col("page") == PLAY_PAGE
    grouped = log.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.countDistinct("itemInSession").alias("events"),
        F.countDistinct(F.when(is_play, F.col("itemInSession"))).alias("plays"),
        F.countDistinct(F.when(is_play, F.struct("artist", "song"))).alias("songs"),
    )
    return grouped.select(
        "userId",
        "sessionId",
        epoch_ms_to_timestamp("_start").alias("session_start"),
        epoch_ms_to_timestamp("_end").alias("session_end"),
        "events",
        "plays",
        "songs",
        ((F.col("_end") - F.col("_start")) / 1000.0).alias("duration_seconds"),
    )


def _user_events(log: DataFrame) -> DataFrame:
    return log.where(_known_user() & F.col("ts").isNotNull())


def inactivity_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions re-derived from event times: a gap above ``gap_ms`` starts a new one."""
    spans = gap_session_spans(_user_events(log).select("userId", "ts"), "userId", "ts", gap_ms)
    return spans.select(
        "userId",
        epoch_ms_to_timestamp("session_start_ms").alias("session_start"),
        epoch_ms_to_timestamp("session_end_ms").alias("session_end"),
        "events",
    )


def user_level_history(log: DataFrame) -> DataFrame:
    """Periods at one subscription level per user, with validity bounds (type-2 history)."""
    rows = _user_events(log).where(F.col("level").isNotNull()).select("userId", "ts", "level")
    with_prev = previous_in_sequence(rows, ["userId"], ["ts", "level"], F.floor(F.col("ts") / HOUR_MS), ["level"])
    flagged = with_prev.withColumn(
        "_start", F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    )
    numbered = number_runs(flagged, ["userId"], ["ts", "level"], "_start", "_period")
    periods = numbered.groupBy("userId", "_period").agg(
        F.min("ts").alias("_from"), F.max("level").alias("level")
    )
    following = Window.partitionBy("userId").orderBy("_period")
    return periods.select(
        "userId",
        "level",
        epoch_ms_to_timestamp("_from").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("_from").over(following)).alias("valid_to"),
        F.lead("_from").over(following).isNull().alias("is_current"),
    )


def user_churn_flags(log: DataFrame) -> DataFrame:
    """Per user: whether and when they cancelled, last activity and play count."""
    cancelled = F.col("page") == "Cancellation Confirmation"
    grouped = log.where(_known_user()).groupBy("userId").agg(
        F.max(cancelled).alias("churned"),
        F.min(F.when(cancelled, F.col("ts"))).alias("_churn"),
        F.max("ts").alias("_last"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
    )
    return grouped.select(
        "userId",
        F.coalesce("churned", F.lit(False)).alias("churned"),
        epoch_ms_to_timestamp("_churn").alias("churn_time"),
        epoch_ms_to_timestamp("_last").alias("last_event"),
        "plays",
    )


def _week_start(day: Column) -> Column:
    """Monday of the week of a date."""
    return F.date_sub(day, F.weekday(day))


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    """Weekly cohorts by first activity and their active users in each later week."""
    active = (
        _user_events(log)
        .select("userId", _week_start(utc_date_of_ms("ts")).alias("week"))
        .distinct()
    )
    cohorts = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohorts, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "userId")
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return offsets.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def song_match_rate_daily(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays and the share whose (artist, title) is in the catalogue."""
    keys = (
        catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
        .select(F.col("artist_name").alias("_m_artist"), F.col("title").alias("_m_title"))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    cond = (F.col("artist") == F.col("_m_artist")) & (F.col("song") == F.col("_m_title"))
    flagged = (
        plays(log)
        .where(F.col("ts").isNotNull())
        .select("ts", "artist", "song")
        .join(keys, cond, "left")
    )
    return (
        flagged.groupBy(utc_date_of_ms("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_found").isNotNull()).alias("matched_plays"))
        .withColumn("match_rate", safe_ratio("matched_plays", "plays"))
    )


def listening_time_per_user_day(log: DataFrame) -> DataFrame:
    """Per listener and UTC day: plays and seconds listened."""
    return (
        plays(log)
        .where(F.col("ts").isNotNull() & _known_user())
        .groupBy("userId", utc_date_of_ms("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds"))
    )


# Item positions per bucket when a session's plays are put in order.
SESSION_ITEMS_PER_BUCKET = 4096


def song_transitions(log: DataFrame) -> DataFrame:
    """Consecutive play pairs within a (userId, sessionId), repeats counted once.

    Plays are ordered by item position (then artist and song). Sessions are
    usually short, but the pairing runs in (session, position bucket)
    partitions with carried bucket summaries, so even a session holding a
    large share of all plays is spread over many tasks.
    """
    distinct_plays = (
        plays(log)
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .select("userId", "sessionId", "itemInSession", "artist", "song")
        .distinct()
    )
    paired = previous_in_sequence(
        distinct_plays,
        ["userId", "sessionId"],
        ["itemInSession", "artist", "song"],
        F.floor(F.col("itemInSession") / SESSION_ITEMS_PER_BUCKET),
        ["artist", "song"],
    )
    return paired.where(F.col("prev_artist").isNotNull()).select(
        F.col("prev_artist").alias("from_artist"),
        F.col("prev_song").alias("from_song"),
        F.col("artist").alias("to_artist"),
        F.col("song").alias("to_song"),
    )


def song_transition_counts(log: DataFrame) -> DataFrame:
    """How often each song follows each other song within sessions."""
    return (
        song_transitions(log)
        .groupBy("from_artist", "from_song", "to_artist", "to_song")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def _file_date(log_file: Column) -> Column:
    return F.try_to_date(F.regexp_extract(log_file, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_event_report(log: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows whose event day precedes the file's day, and the worst lag."""
    dated = log.select("log_file", _file_date(F.col("log_file")).alias("_file_day"), "ts")
    event_day = utc_date_of_ms("ts")
    late = F.col("ts").isNotNull() & (event_day < F.col("_file_day"))
    return dated.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("_file_day", event_day))).cast("int").alias("max_days_late"),
    )


def duplicate_event_report(log: DataFrame) -> DataFrame:
    """Events delivered more than once (equal in every column but the file)."""
    same = [c for c in log.columns if c != "log_file"]
    return (
        log.groupBy(*same)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("log_file").alias("files"))
        .where(F.col("copies") > 1)
        .select("userId", "sessionId", "itemInSession", "ts", "page", "copies", "files")
    )


def song_redelivery_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose deliveries disagree on title, artist, duration or year."""
    versions = (
        catalog.where(F.col("song_id").isNotNull())
        .groupBy("song_id", "title", "artist_id", "artist_name", "duration", "year")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows"))
        .where(F.col("versions") > 1)
    )


# --- Approximate aggregates ---------------------------------------------------------

# HyperLogLog++ relative standard deviation; 5% bounds are five deviations wide.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


#: Size class of the sketches of listeners. They start small and grow with the number of
#: listeners, so songs with few of them are counted exactly and cost little to shuffle.
LISTENER_SKETCH = 14


def approx_listeners_per_song(log: DataFrame) -> DataFrame:
    """Exact plays and estimated distinct listeners per (artist, song)."""
    return (
        plays(log)
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull() & _known_user())
        .groupBy("artist", "song")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.hll_sketch_estimate(F.hll_sketch_agg("userId", LISTENER_SKETCH)).cast("double").alias("listeners"),
        )
    )


def approx_play_length_quantiles(log: DataFrame) -> DataFrame:
    """Exact plays and approximate 50th, 90th and 99th percentile play length per level."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        plays(log)
        .where(F.col("length").isNotNull() & F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
        .select("level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_daily_tweeters(tweets: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct authors per UTC day of posting."""
    return (
        tweets.groupBy(utc_date_of_timestamp("time").alias("tweet_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("authors"),
        )
    )


def play_duration_match_daily(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays whose artist and title are catalogued, and those whose whole-second length matches too.

    The hourly play fact joins on artist, title and whole-second duration; this
    report shows how many title matches that third key loses each day. Both
    lookups are distinct keys, so neither join multiplies plays.
    """
    named = catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    titles = (
        named.select(F.col("artist_name").alias("_t_artist"), F.col("title").alias("_t_title"))
        .distinct()
        .withColumn("_title_found", F.lit(True))
    )
    timed = (
        named.where(F.col("duration").isNotNull())
        .select(
            F.col("artist_name").alias("_d_artist"),
            F.col("title").alias("_d_title"),
            F.round("duration", 0).alias("_d_seconds"),
        )
        .distinct()
        .withColumn("_duration_found", F.lit(True))
    )
    rows = (
        plays(log)
        .where(F.col("ts").isNotNull())
        .select("ts", "artist", "song", F.round("length", 0).alias("_seconds"))
    )
    by_title = (F.col("artist") == F.col("_t_artist")) & (F.col("song") == F.col("_t_title"))
    by_duration = (
        (F.col("artist") == F.col("_d_artist"))
        & (F.col("song") == F.col("_d_title"))
        & (F.col("_seconds") == F.col("_d_seconds"))
    )
    flagged = rows.join(titles, by_title, "left").join(
        timed, by_duration, "left"
    )
    return (
        flagged.groupBy(utc_date_of_ms("ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("_title_found").isNotNull()).alias("title_matched_plays"),
            F.count_if(F.col("_duration_found").isNotNull()).alias("duration_matched_plays"),
        )
        .withColumn(
            "duration_miss_rate",
            safe_ratio(F.col("title_matched_plays") - F.col("duration_matched_plays"), "title_matched_plays"),
        )
    )


def user_agent_switches(log: DataFrame) -> DataFrame:
    """Users seen with more than one user agent: each agent's first and last use and event count.

    Events are first reduced to one row per (user, agent), so the window that
    counts a user's agents sees a handful of rows even for the busiest user.
    """
    per_agent = (
        log.where(_known_user() & F.col("userAgent").isNotNull() & F.col("ts").isNotNull())
        .groupBy("userId", "userAgent")
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("events"))
    )
    agents = F.count(F.lit(1)).over(Window.partitionBy("userId"))
    return (
        per_agent.withColumn("agents", agents)
        .where(F.col("agents") > 1)
        .select(
            "userId",
            "userAgent",
            epoch_ms_to_timestamp("_first").alias("first_seen"),
            epoch_ms_to_timestamp("_last").alias("last_seen"),
            "events",
            "agents",
        )
    )


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids delivered under more than one name, with the least and greatest name and row count."""
    return (
        catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count_distinct("artist_name").alias("names"),
            F.min("artist_name").alias("least_name"),
            F.max("artist_name").alias("greatest_name"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("names") > 1)
    )


def session_length_histogram(log: DataFrame) -> DataFrame:
    """Sessions per subscription level and size class, with their average length in minutes.

    A session is a known listener's (userId, sessionId); its size is the number
    of distinct item positions (repeated deliveries count once) and its level
    is that of its earliest event (the lesser level on a tie). Sizes are
    grouped in powers of two: ``events_from`` 1, 2, 4, 8, ... holds sizes up to
    twice that value less one. Rows without ts or level are left out.
    """
    rows = log.where(_known_user() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    sessions = rows.groupBy("userId", "sessionId").agg(
        F.countDistinct("itemInSession").alias("_events"),
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.min(F.struct("ts", "level")).alias("_first"),
    )
    # The largest power of two not above the size, from its count of binary digits.
    size_class = F.pow(F.lit(2.0), F.length(F.bin("_events")) - 1)
    return (
        sessions.groupBy(F.col("_first.level").alias("level"), size_class.cast("int").alias("events_from"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg((F.col("_end") - F.col("_start")) / 60000.0).alias("avg_minutes"),
        )
    )


def weekly_level_changes(log: DataFrame) -> DataFrame:
    """Per week (Monday, UTC) and pair of levels, how many listeners changed subscription level.

    A change is the start of any level period but a listener's first, as
    :func:`user_level_history` defines the periods; it is counted in the week
    the new period starts. Periods are a handful of rows per listener, so the
    window that pairs each period with the previous one is small.
    """
    periods = user_level_history(log).select("userId", "level", "valid_from")
    previous = F.lag("level").over(Window.partitionBy("userId").orderBy("valid_from"))
    return (
        periods.withColumn("from_level", previous)
        .where(F.col("from_level").isNotNull())
        .groupBy(
            F.to_date(F.date_trunc("week", "valid_from")).alias("week_start"),
            "from_level",
            F.col("level").alias("to_level"),
        )
        .agg(F.count(F.lit(1)).alias("changes"))
    )


ACTIVITY = ["weekday", "level", "gender", "song_decade"]


def star_activity_cube(plays_fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays, listeners and seconds of the warehouse star by every subset of weekday, level, gender and song decade.

    Plays are summed per listener first, so the subtotals are built from few rows.
    """
    weekday = (F.dayofweek(utc_date_of_ms("start_time")) - 1).alias("weekday")
    decade = F.when(F.col("year") != 0, (F.floor(F.col("year") / 10) * 10).cast("int")).alias("song_decade")
    rows = (
        plays_fact.join(users.select("user_id", "gender"), "user_id", "left")
        .join(songs.select("song_id", "year", "duration"), "song_id", "left")
        .select(weekday, "level", "gender", decade, "user_id", "duration")
    )
    listeners = rows.groupBy(*ACTIVITY, "user_id").agg(F.count(F.lit(1)).alias("_plays"), F.sum("duration").alias("_seconds"))
    subset = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in ACTIVITY))
    cube = listeners.cube(*ACTIVITY).agg(
        subset.alias("grouped_by"),
        F.sum("_plays").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("_seconds").cast("decimal(28,0)").alias("seconds"),
    )
    return cube.select("grouped_by", *ACTIVITY, "plays", "listeners", "seconds")
