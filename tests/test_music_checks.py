"""Catalogue and log checks over small hand-built rows, including odd ones."""

from __future__ import annotations

from dimforge.plans import music_reports as R
from dimforge.tables import LISTEN_LOG, SONG_CATALOG

DAY = 1_709_251_200_000  # 2024-03-01 00:00:00 UTC in epoch milliseconds


def _event(user, agent, ts, artist=None, song=None, length=None, page="NextSong"):
    row = dict.fromkeys(LISTEN_LOG.fieldNames())
    row.update(
        userId=user, userAgent=agent, ts=ts, artist=artist, song=song, length=length, page=page,
        auth="Logged In", itemInSession=0, sessionId=1, status=200, method="PUT", log_file="f",
    )
    return tuple(row[n] for n in LISTEN_LOG.fieldNames())


def _song(artist_id, name, title, duration):
    row = dict.fromkeys(SONG_CATALOG.fieldNames())
    row.update(artist_id=artist_id, artist_name=name, title=title, duration=duration, num_songs=1,
               artist_location="", source_file="s")
    return tuple(row[n] for n in SONG_CATALOG.fieldNames())


def test_user_agent_switches_keeps_only_users_with_two_agents(spark):
    log = spark.createDataFrame(
        [
            _event("1", "A", DAY),
            _event("1", "A", DAY + 5),
            _event("1", "B", DAY + 9),
            _event("1", None, DAY + 10),   # no agent: ignored
            _event("2", "A", DAY),
            _event("2", "A", None),        # no time: ignored
            _event("", "A", DAY),          # logged-out events share '' as user
            _event("", "B", DAY),
        ],
        LISTEN_LOG,
    )
    got = {(r.userId, r.userAgent): (r.events, r.agents) for r in R.user_agent_switches(log).collect()}
    assert got == {("1", "A"): (2, 2), ("1", "B"): (1, 2)}


def test_play_duration_match_counts_title_and_second_matches(spark):
    catalog = spark.createDataFrame(
        [
            _song("AR1", "Band", "Tune", 200.4),
            _song("AR1", "Band", "Tune", 200.4),   # repeated delivery must not double plays
            _song("AR1", "Band", "Tune", 300.0),   # second version of the same title
            _song("AR2", None, "Tune", 100.0),     # no artist name: never matches
        ],
        SONG_CATALOG,
    )
    log = spark.createDataFrame(
        [
            _event("1", "A", DAY, "Band", "Tune", 199.6),   # rounds to 200: matches
            _event("1", "A", DAY + 1, "Band", "Tune", 250.0),  # title only
            _event("1", "A", DAY + 2, "Band", "Other", 200.0),  # not catalogued
            _event("1", "A", DAY + 3, None, "Tune", 100.0),   # NULL artist never matches
            _event("1", "A", DAY + 4, "Band", "Tune", 300.0, page="Home"),  # not a play
        ],
        LISTEN_LOG,
    )
    (row,) = R.play_duration_match_daily(log, catalog).collect()
    assert (row.plays, row.title_matched_plays, row.duration_matched_plays) == (4, 2, 1)
    assert row.duration_miss_rate == 0.5


def test_artist_name_variants(spark):
    catalog = spark.createDataFrame(
        [
            _song("AR1", "Band", "a", 1.0),
            _song("AR1", "Band feat. Guest", "b", 1.0),
            _song("AR1", None, "c", 1.0),
            _song("AR2", "Solo", "d", 1.0),
            _song(None, "Nobody", "e", 1.0),
        ],
        SONG_CATALOG,
    )
    rows = [tuple(r) for r in R.artist_name_variants(catalog).collect()]
    assert rows == [("AR1", 2, "Band", "Band feat. Guest", 2)]


def test_session_length_histogram_size_classes(spark):
    rows = []
    for n, level in [(1, "free"), (3, "free"), (4, "paid"), (8, "paid")]:
        for item in range(n):
            event = list(_event(str(n), "A", DAY + item * 60_000))
            event[LISTEN_LOG.fieldNames().index("sessionId")] = n
            event[LISTEN_LOG.fieldNames().index("itemInSession")] = item
            event[LISTEN_LOG.fieldNames().index("level")] = level
            rows.append(tuple(event))
    rows.append(rows[-1])  # a repeated delivery counts once
    log = spark.createDataFrame(rows, LISTEN_LOG)
    got = {(r.level, r.events_from): (r.sessions, r.avg_minutes) for r in R.session_length_histogram(log).collect()}
    assert got == {("free", 1): (1, 0.0), ("free", 2): (1, 2.0), ("paid", 4): (1, 3.0), ("paid", 8): (1, 7.0)}


def test_weekly_level_changes_count_each_new_period(spark):
    week = 7 * 86_400_000
    rows = [
        _event("1", "A", DAY),                 # 2024-03-01, a Friday: week of 2024-02-26
        _event("1", "A", DAY + week),          # up to paid in the week of 2024-03-04
        _event("1", "A", DAY + 2 * week),      # back to free a week later
        _event("2", "A", DAY + week),          # paid from the start: no change
    ]
    levels = ["free", "paid", "free", "paid"]
    log = spark.createDataFrame(
        [tuple(level if n == "level" else v for n, v in zip(LISTEN_LOG.fieldNames(), r)) for r, level in zip(rows, levels)],
        LISTEN_LOG,
    )
    got = sorted((str(r.week_start), r.from_level, r.to_level, r.changes) for r in R.weekly_level_changes(log).collect())
    assert got == [("2024-03-04", "free", "paid", 1), ("2024-03-11", "paid", "free", 1)]


def test_inactivity_sessions_across_bucket_borders(spark):
    minute = 60_000
    times = [0, 29 * minute, 59 * minute, 90 * minute, 90 * minute]  # gaps 29, 30 (continues), 31, 0
    log = spark.createDataFrame([_event("1", "A", DAY + t) for t in times] + [_event("", "A", DAY)], LISTEN_LOG)
    got = sorted(
        ((r.session_end - r.session_start).total_seconds() / 60, r.events) for r in R.inactivity_sessions(log).collect()
    )
    assert got == [(0.0, 2), (59.0, 3)]
