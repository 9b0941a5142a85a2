"""Music-listening star schema in three loading profiles.

The same five tables (play fact; song, artist, user and time dimensions) are
built under three conventions a team may have to serve side by side:

* lake: distinct rows, timestamps keeping milliseconds, coordinates as text,
  Monday as weekday 0;
* warehouse: one row per declared key (the greatest candidate wins) with a
  unique identity number, raw epoch milliseconds, Sunday as weekday 0;
* hourly: rows appended per run, a play matched on title, artist and whole
  seconds of duration, an MD5 key of level and second, whole-number
  decimals, Sunday as weekday 0.

"Plays" are log events with page 'NextSong'. The play-to-song match is an
equi-join on (artist, title): Spark broadcasts a small catalogue, else both sides
shuffle on the match key and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import (
    calendar_parts,
    coordinate_text,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    md5_level_second_key,
    whole_decimal,
)
from dimforge.operators.dedupe import keep_greatest, with_identity

PLAY_PAGE = "NextSong"



def plays(log: DataFrame) -> DataFrame:
    """Log events that are plays."""
    return log.where(F.col("page") == PLAY_PAGE)


def integer_user_id(c: Column | str = "userId") -> Column:
    """userId text as an integer; '' and any non-integer text give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.regexp_like(c, F.lit(r"\A[+-]?[0-9]+\z")), c.try_cast("int"))


def _all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- Song and artist dimensions -----------------------------------------------------

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]


def dim_songs_lake(catalog: DataFrame) -> DataFrame:
    """Distinct songs with all five attributes; duration as a 32-bit float."""
    return (
        catalog.where(_all_present(*SONG_COLUMNS))
        .select("song_id", "title", "artist_id", "year", F.col("duration").cast("float").alias("duration"))
        .distinct()
    )


def _whole_second_songs(catalog: DataFrame) -> DataFrame:
    return catalog.where(_all_present(*SONG_COLUMNS)).select(
        "song_id", "title", "artist_id", "year", whole_decimal("duration").alias("duration")
    )


def dim_songs_hourly(catalog: DataFrame) -> DataFrame:
    """Distinct songs with durations as whole seconds (decimal(18,0))."""
    return _whole_second_songs(catalog).distinct()


def dim_songs_warehouse(catalog: DataFrame) -> DataFrame:
    """One row per song_id: the greatest (title, artist_id, year, duration), keyed."""
    best = keep_greatest(_whole_second_songs(catalog), ["song_id"], ["title", "artist_id", "year", "duration"])
    return with_identity(best, "record_number")


def _artists(catalog: DataFrame) -> DataFrame:
    return catalog.where(_all_present("artist_id", "artist_name")).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_artists_lake(catalog: DataFrame) -> DataFrame:
    """Distinct artists with id and name; coordinates as round-tripping text."""
    return _artists(catalog).select(
        "artist_id",
        "name",
        "location",
        coordinate_text("latitude").alias("latitude"),
        coordinate_text("longitude").alias("longitude"),
    ).distinct()


def dim_artists_hourly(catalog: DataFrame) -> DataFrame:
    """Distinct artists with coordinates rounded to whole degrees."""
    return _artists(catalog).select(
        "artist_id",
        "name",
        "location",
        whole_decimal("latitude").alias("latitude"),
        whole_decimal("longitude").alias("longitude"),
    ).distinct()


def dim_artists_warehouse(catalog: DataFrame) -> DataFrame:
    """One row per (artist_id, name): the greatest (location, latitude, longitude), keyed."""
    best = keep_greatest(_artists(catalog), ["artist_id", "name"], ["location", "latitude", "longitude"])
    texted = best.select(
        "artist_id",
        "name",
        "location",
        coordinate_text("latitude").alias("latitude"),
        coordinate_text("longitude").alias("longitude"),
    )
    return with_identity(texted, "record_number")


# --- Play facts ---------------------------------------------------------------------

def _song_keys(catalog: DataFrame, distinct: bool) -> DataFrame:
    keys = catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()).select(
        F.col("artist_name").alias("_m_artist"),
        F.col("title").alias("_m_title"),
        "song_id",
        "artist_id",
    )
    return keys.distinct() if distinct else keys


def match_songs(
    play_rows: DataFrame, catalog: DataFrame, distinct_catalog: bool = True, matched: str | None = None
) -> DataFrame:
    """Left-match plays to catalogue rows on exact artist name and title.

    A play matching several rows fans out; a play matching none keeps one row
    with NULL song_id and artist_id. With ``distinct_catalog`` repeated
    catalogue rows count once (callers that remove duplicates anyway).
    ``matched`` names a column that is true for matches, even those with NULL ids, and else NULL.
    """
    keys = _song_keys(catalog, distinct_catalog)
    if matched:
        keys = keys.withColumn(matched, F.lit(True))
    cond = (F.col("artist") == F.col("_m_artist")) & (F.col("song") == F.col("_m_title"))
    return play_rows.join(keys, cond, "left").drop("_m_artist", "_m_title")


def lake_plays(log: DataFrame) -> DataFrame:
    """Qualifying plays in the columns of the lake fact, with the artist and title they name."""
    return plays(log).where(_all_present("ts", "userId", "level", "userAgent")).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist",
        "song",
    )


def fact_plays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays left-matched on artist and title; start_time keeps milliseconds."""
    return match_songs(lake_plays(log), catalog).select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    ).distinct()


def greatest_matches(catalog: DataFrame) -> DataFrame:
    """Per artist name and title the greatest (song_id, artist_id): all that the warehouse fact can take of a catalogue."""
    named = catalog.where(_all_present("artist_name", "title")).select("artist_name", "title", "song_id", "artist_id")
    return keep_greatest(named, ["artist_name", "title"], ["song_id", "artist_id"])


def fact_plays_warehouse(log: DataFrame, catalog: DataFrame, distinct_catalog: bool = True) -> DataFrame:
    """Matched plays reduced to one row per (start_time, user_id, level, user_agent)."""
    rows = plays(log).select(
        F.col("ts").alias("start_time"),
        integer_user_id().alias("user_id"),
        "level",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist",
        "song",
    ).where(_all_present("start_time", "user_id", "level", "user_agent"))
    matched = match_songs(rows, catalog, distinct_catalog).drop("artist", "song")
    best = keep_greatest(
        matched,
        ["start_time", "user_id", "level", "user_agent"],
        ["song_id", "artist_id", "session_id", "location"],
    )
    ordered = best.select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )
    return with_identity(ordered, "songplay_id")


def fact_plays_hourly(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every qualifying play joined on title, artist and whole-second duration.

    Repeated log or catalogue rows multiply; nothing is deduplicated. The key
    is the MD5 of level and the UTC second, so simultaneous plays share it.
    """
    rows = plays(log).select(
        "ts",
        integer_user_id().alias("user_id"),
        "level",
        "sessionId",
        "location",
        "userAgent",
        "artist",
        "song",
        F.round("length", 0).alias("_whole_length"),
    ).where(_all_present("ts", "level", "user_id"))
    songs = catalog.where(
        _all_present("artist_name", "title", "duration")
    ).select(
        F.col("artist_name").alias("_m_artist"),
        F.col("title").alias("_m_title"),
        F.round("duration", 0).alias("_m_duration"),
        "song_id",
        "artist_id",
    )
    cond = (
        (F.col("song") == F.col("_m_title"))
        & (F.col("artist") == F.col("_m_artist"))
        & (F.col("_whole_length") == F.col("_m_duration"))
    )
    matched = rows.join(songs, cond, "left")
    return matched.select(
        md5_level_second_key("level", "ts").alias("songplay_id"),
        epoch_ms_to_second("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


# --- User dimensions ----------------------------------------------------------------

USER_COLUMNS = ["first_name", "last_name", "gender", "level"]


def _users(log: DataFrame, user_id: Column) -> DataFrame:
    return plays(log).select(
        user_id.alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )


def dim_users_lake(log: DataFrame) -> DataFrame:
    """Distinct user rows from plays with all five attributes present ('' counts)."""
    return (
        _users(log, F.col("userId"))
        .where(_all_present("user_id", *USER_COLUMNS))
        .select("user_id", *USER_COLUMNS)
        .distinct()
    )


def qualifying_warehouse_users(log: DataFrame) -> DataFrame:
    """Plays with an integer user id and all four user attributes present."""
    return _users(log, integer_user_id()).where(_all_present("user_id", *USER_COLUMNS))


def latest_user_rows(rows: DataFrame) -> DataFrame:
    """One row per user: the play with the greatest ts, then (level, names, gender)."""
    best = keep_greatest(rows, ["user_id"], ["ts", "level", "first_name", "last_name", "gender"])
    return best.select("user_id", *USER_COLUMNS)


def dim_users_warehouse(log: DataFrame) -> DataFrame:
    """One row per user carrying the attributes of the user's latest play, keyed."""
    return with_identity(latest_user_rows(qualifying_warehouse_users(log)), "record_number")


def dim_users_hourly(log: DataFrame) -> DataFrame:
    """Distinct user rows from plays requiring only an integer id and a first name."""
    return (
        _users(log, integer_user_id())
        .where(_all_present("user_id", "first_name"))
        .select("user_id", *USER_COLUMNS)
        .distinct()
    )


# --- Time dimensions ----------------------------------------------------------------

def dim_time_lake(log: DataFrame) -> DataFrame:
    """One row per distinct event instant (any page); Monday is weekday 0."""
    instants = log.select("ts").where(F.col("ts").isNotNull()).distinct()
    return instants.select(epoch_ms_to_timestamp("ts").alias("ts"), *calendar_parts("ts", sunday_first=False))


def dim_time_warehouse(log: DataFrame) -> DataFrame:
    """One row per distinct raw millisecond value; Sunday is weekday 0; keyed."""
    instants = log.select(F.col("ts").alias("start_time")).where(F.col("start_time").isNotNull()).distinct()
    seconds = F.floor(F.col("start_time") / 1000) * 1000
    parts = instants.select("start_time", *calendar_parts(seconds, sunday_first=True))
    return with_identity(parts, "record_number")


def dim_time_hourly(fact_hourly: DataFrame) -> DataFrame:
    """One row per hourly fact row with a start time (repeats kept); Sunday is 0."""
    rows = fact_hourly.where(F.col("start_time").isNotNull()).select("start_time")
    return rows.select("start_time", *calendar_parts(F.unix_millis("start_time"), sunday_first=True))
