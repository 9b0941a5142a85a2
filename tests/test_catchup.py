"""Daily warehouse loads, running totals and stored daily listeners."""

from __future__ import annotations

from dimforge.catalog import loads
from dimforge.plans.catchup import STAR_KEYS, load_warehouse_day, start_warehouse
from dimforge.plans.music import fact_plays_warehouse
from dimforge.sinks.parquet import TableStore
from dimforge.tables import LISTEN_LOG, SONG_CATALOG
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

DAY = 86_400_000


def play(ts, user, level, name="Ann"):
    values = {"artist": "A", "song": "S", "page": "NextSong", "ts": ts, "userId": user, "level": level, "firstName": name, "lastName": "L", "gender": "F", "userAgent": "x", "sessionId": 1, "itemInSession": 0, "length": 10.0}
    return tuple(values.get(f) for f in LISTEN_LOG.names)


def test_each_day_adds_to_what_is_stored(spark):
    # Made-up deliveries: the second repeats a play of the first and brings an older one.
    days = [
        [play(5 * DAY, "1", "free"), play(5 * DAY + 1, "2", "free"), play(5 * DAY + 1, "2", "free"), play(5 * DAY + 2, "", "free")],
        [play(5 * DAY, "1", "free"), play(3 * DAY, "2", "paid", "Old"), play(6 * DAY, "1", "paid"), play(6 * DAY, "3", "free")],
        [],
    ]
    song = {"artist_id": "a", "artist_name": "A", "song_id": "s", "title": "S", "duration": 10.0, "year": 2000, "artist_location": ""}
    catalog = spark.createDataFrame([tuple(song.get(f) for f in SONG_CATALOG.names)] * 2, SONG_CATALOG)
    store = TableStore.for_run(spark, "days")
    start_warehouse(store)
    added, numbers = [], {}
    for i, rows in enumerate(days):
        added.append(load_warehouse_day(spark.createDataFrame(rows, LISTEN_LOG), None if i else catalog, store))
        for name, keys in STAR_KEYS.items():
            stored = {tuple(r[k] for k in keys): r[0] for r in store.read(name).collect()}
            assert len(set(stored.values())) == len(stored) == sum(a[name] for a in added)
            assert stored.items() >= numbers.get(name, {}).items()  # rows keep their numbers
            numbers[name] = stored
    assert added[0] == {"songplays": 2, "users": 2, "songs": 1, "artists": 1, "time": 3}
    assert added[1] == {"songplays": 3, "users": 1, "songs": 0, "artists": 0, "time": 2}
    assert set(added[2].values()) == {0}
    assert {(r.user_id, r.first_name, r.level) for r in store.read("users").collect()} == {(1, "Ann", "paid"), (2, "Ann", "free"), (3, "Ann", "free")}
    assert {r.song_id for r in store.read("songplays").collect()} == {"s"}


def test_a_day_moves_its_plays_and_not_the_catalogue(spark):
    store = TableStore.for_run(spark, "matches")
    start_warehouse(store)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large catalogue
        log = spark.createDataFrame([play(5 * DAY, "1", "free")], LISTEN_LOG)
        fact = fact_plays_warehouse(log, store.read("song_matches"), distinct_catalog=False)
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Plays move to their songs, and then to their keys.
    assert plan.count("Exchange hashpartitioning") == 2


def test_songs_are_numbered_in_order_of_plays(spark, sf001, duck001):
    found = loads.song_play_concentration(spark, sf001)
    assert_same_rows(found, duck001, loads.SONG_PLAY_CONCENTRATION_SQL)


def test_listeners_of_every_range_are_close(spark, sf001, duck001):
    found, exact = sorted(rows_of_spark(loads.listeners_any_range(spark, sf001))), sorted(rows_of_duck(duck001, loads.LISTENERS_ANY_RANGE_SQL)[1])
    assert [r[:3] for r in found] == [r[:3] for r in exact]
    assert all(abs(a[3] - b[3]) <= 0.05 * b[3] for a, b in zip(found, exact, strict=True))
