"""Small hand-built cases with known answers for the star and mart builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dimforge.plans import epidemic as E
from dimforge.plans import epidemic_reports as R
from dimforge.plans import music as M
from dimforge.tables import BED_RATES, CASE_REPORTS, COUNTRY_CODES, GEO_PLACES, LISTEN_LOG, POPULATION_COUNTS
from dimforge.tables import SONG_CATALOG, TWEET_POSTS

TS = 1_541_105_830_796  # 2018-11-01 20:57:10.796 UTC, a Thursday


def _frame(spark, schema: T.StructType, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _play(**kw) -> dict:
    row = dict(page="NextSong", auth="Logged In", method="PUT", status=200, itemInSession=0, sessionId=1,
               log_file="2018-11-01-events.json", userId="7", firstName="Ann", lastName="Lee", gender="F",
               level="free", userAgent="agent", location="Town", ts=TS)
    row.update(kw)
    return row


def _song(**kw) -> dict:
    row = dict(num_songs=1, artist_location="", source_file="s.json", year=2000)
    row.update(kw)
    return row


def test_time_parts_and_weekday_conventions(spark):
    log = _frame(spark, LISTEN_LOG, [_play()])
    (lake,) = M.dim_time_lake(log).collect()
    assert (lake.hour, lake.day, lake.week, lake.month, lake.year, lake.weekday) == (20, 1, 44, 11, 2018, 3)
    assert lake.ts == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
    (warehouse,) = M.dim_time_warehouse(log).collect()
    assert warehouse.weekday == 4


def test_last_day_of_year_is_in_week_one(spark):
    ts = int(dt.datetime(2018, 12, 31, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    (row,) = M.dim_time_lake(_frame(spark, LISTEN_LOG, [_play(ts=ts)])).collect()
    assert (row.week, row.year) == (1, 2018)


def test_hashed_key_is_shared_by_simultaneous_plays(spark):
    log = _frame(spark, LISTEN_LOG, [_play(userId="7"), _play(userId="8", ts=TS + 100)])
    keys = {r.songplay_id for r in M.fact_plays_hourly(log, _frame(spark, SONG_CATALOG, [])).collect()}
    assert keys == {"11a02a43c267d440e283ba3cbee91552"}


def test_duration_join_compares_whole_seconds(spark):
    catalog = _frame(
        spark,
        SONG_CATALOG,
        [
            _song(song_id="S1", artist_id="A", artist_name="Band", title="Tune", duration=219.4),
            _song(song_id="S2", artist_id="A", artist_name="Band", title="Tune", duration=218.4),
        ],
    )
    log = _frame(spark, LISTEN_LOG, [_play(artist="Band", song="Tune", length=218.6)])
    assert [r.song_id for r in M.fact_plays_hourly(log, catalog).collect()] == ["S1"]


def test_plays_without_agent_or_song_match(spark):
    catalog = _frame(
        spark,
        SONG_CATALOG,
        [
            _song(song_id="S1", artist_id="A", artist_name="Band", title="Tune", duration=200.0),
            _song(song_id="S2", artist_id="A", artist_name="Band", title="Tune", duration=201.0),
        ],
    )
    log = _frame(
        spark,
        LISTEN_LOG,
        [
            _play(artist="Band", song="Tune", length=200.0),
            _play(artist="Nobody", song="Nothing", ts=TS + 5000),
            _play(artist="Band", song="Other", ts=TS + 9000, userAgent=None),
        ],
    )
    lake = M.fact_plays_lake(log, catalog).collect()
    assert sorted((r.song_id or "") for r in lake) == ["", "S1", "S2"]
    assert len(M.fact_plays_warehouse(log, catalog).collect()) == 2
    assert len(M.fact_plays_hourly(log, catalog).collect()) == 3


def test_user_level_change(spark):
    log = _frame(spark, LISTEN_LOG, [_play(level="free"), _play(level="paid", ts=TS + 60_000)])
    assert len(M.dim_users_lake(log).collect()) == 2
    assert len(M.dim_users_hourly(log).collect()) == 2
    assert [r.level for r in M.dim_users_warehouse(log).collect()] == ["paid"]


def _codes(spark) -> DataFrame:
    return _frame(
        spark,
        COUNTRY_CODES,
        [
            dict(index=0, country="United States", alpha_2_code="US", alpha_3_code="USA", numeric_code=840),
            dict(index=1, country="Niger", alpha_2_code="NE", alpha_3_code="NER", numeric_code=562),
            dict(index=2, country="Nigeria", alpha_2_code="NG", alpha_3_code="NGA", numeric_code=566),
            dict(index=3, country="France", alpha_2_code="FR", alpha_3_code="FRA", numeric_code=250),
        ],
    )


def test_history_sums_aliases_of_one_country(spark):
    cases = _frame(
        spark,
        CASE_REPORTS,
        [
            dict(country="US", date_of_record="5/1/20", confirmed=60, deaths=3, recovered=7, lat=0.0, long=0.0),
            dict(country="United States", date_of_record="2020-05-01", confirmed=40, deaths=2, recovered=3,
                 lat=0.0, long=0.0),
            dict(country="Atlantis", date_of_record="5/1/2020", confirmed=1, deaths=0, recovered=0,
                 lat=0.0, long=0.0),
        ],
    )
    rows = {r.country: r for r in E.cases_history(cases, _codes(spark)).collect()}
    us = rows["United States"]
    assert (us.country_code, us.confirmed_cases, us.deaths, us.recovered, us.active_cases) == ("USA", 100, 5, 10, 85)
    assert rows["Atlantis"].country_code is None


def test_beds_round_the_rate_before_scaling(spark):
    population = _frame(
        spark,
        POPULATION_COUNTS,
        [dict(index=0, country="United States", alpha_3_code="USA", indicator_name="p", indicator_code="p",
              population=3_000_000)],
    )
    beds = _frame(
        spark,
        BED_RATES,
        [dict(country_code="USA", indicator="b", subject="TOT", measure="m", frequency="A", year=2018,
              hospital_beds_per_1000=2.77)],
    )
    (row,) = E.country_hospital_beds(beds, population, _codes(spark)).collect()
    assert (row.hospital_beds_per_1000, row.total_beds) == (3, 9000)


def _places(spark) -> DataFrame:
    return _frame(
        spark,
        GEO_PLACES,
        [
            dict(city="Paris", city_ascii="Paris", lat=0.0, lng=0.0, country="France", iso2="FR", iso3="FRA", id=1),
            dict(city="Niamey", city_ascii="Niamey", lat=0.0, lng=0.0, country="Niger", iso2="NE", iso3="NER", id=2),
            dict(city="Lagos", city_ascii="Lagos", lat=0.0, lng=0.0, country="Nigeria", iso2="NG", iso3="NGA", id=3),
        ],
    )


def _post(tweet_id: int, location: str | None, country: str | None = None) -> dict:
    return dict(tweet=f"post {tweet_id}", tweet_id=tweet_id, time=dt.datetime(2021, 3, 1), favorited=0,
                retweeted=0, ss_favourited=0, is_retweeted=0, is_retweet=0, country=country, user_name="u",
                user_id=tweet_id, user_creation_time=dt.datetime(2020, 1, 1), user_location=location,
                user_statuses=0, user_followers=0, user_friends=0, user_favourites=0, source_file="a.csv")


def test_post_rules_are_exact_and_may_give_several_countries(spark):
    posts = _frame(
        spark,
        TWEET_POSTS,
        [
            _post(1, "Paris,France"),   # no space after the comma: one token only
            _post(2, "paris"),          # case differs
            _post(3, "FRA"),            # a code is only matched as the second token
            _post(4, "a, b, France"),   # the third token is never read
            _post(5, None, "in Nigeria!"),  # contains both Niger and Nigeria
            _post(6, "Paris, FRA"),
        ],
    )
    got = sorted((r.tweet_id, r.country) for r in E.country_tweets(posts, _places(spark), _codes(spark)).collect())
    assert got == [(5, "Niger"), (5, "Nigeria"), (6, "France")]


def test_summary_deltas_ratios_and_share(spark):
    cases = _frame(
        spark,
        CASE_REPORTS,
        [
            dict(country="USA", date_of_record="5/1/20", confirmed=100, deaths=5, recovered=10, lat=0.0, long=0.0),
            dict(country="USA", date_of_record="5/2/20", confirmed=150, deaths=8, recovered=12, lat=0.0, long=0.0),
            dict(country="NER", date_of_record="5/1/20", confirmed=10, deaths=1, recovered=1, lat=0.0, long=0.0),
            dict(country="NER", date_of_record="5/3/20", confirmed=20, deaths=1, recovered=1, lat=0.0, long=0.0),
        ],
    )
    codes = _codes(spark)
    population = _frame(
        spark,
        POPULATION_COUNTS,
        [dict(index=0, country="United States", alpha_3_code="USA", indicator_name="p", indicator_code="p",
              population=3_000_000)],
    )
    posts = _frame(spark, TWEET_POSTS, [_post(1, "Niamey"), _post(2, "Paris, France"), _post(3, "Paris, FRA")])
    summary = E.cases_summary(
        E.cases_history(cases, codes),
        E.country_population(population, codes),
        E.country_hospital_beds(_frame(spark, BED_RATES, []), population, codes),
        E.country_tweets(posts, _places(spark), codes),
    )
    rows = {r.country: r for r in summary.collect()}
    us = rows["United States"]
    assert us.active_cases == 130
    assert (
        us.new_confirmed_cases_from_previous_day,
        us.new_deaths_from_previous_day,
        us.new_recovered_from_previous_day,
        us.new_active_cases_from_previous_day,
    ) == (50, 3, 2, 45)
    assert (us.active_cases_per_1_million, us.approx_cases_needing_hospital_beds) == (43, 7)
    assert us.percentage_tweets_per_sample is None
    niger = rows["Niger"]  # reports on 5/1 and 5/3 only: no previous day
    assert niger.new_confirmed_cases_from_previous_day is None
    assert niger.percentage_tweets_per_sample == 33.0
    assert (us.rank_by_confirmed_cases, niger.rank_by_confirmed_cases) == (1, 2)


def test_region_dropouts_report_regions_that_stop_early(spark):
    def case(state, day, confirmed):
        return dict(state=state, country="USA", date_of_record=day, confirmed=confirmed, deaths=0, recovered=0,
                    lat=0.0, long=0.0)

    cases = _frame(
        spark,
        CASE_REPORTS,
        [
            case("North", "5/1/20", 10),
            case("North", "5/2/20", 12),
            case("North", "5/2/20", 12),   # repeated delivery
            case("North", "5/2/20", 11),   # restated lower: the greatest counts
            case("South", "5/1/20", 5),
            case("South", "5/3/20", 9),
            case("  ", "5/3/20", 1),       # blank state: the country-level region
        ],
    )
    rows = [(r.region, r.last_reported_date, r.country_last_date, r.confirmed)
            for r in R.case_region_dropouts(cases, _codes(spark)).collect()]
    assert rows == [("North", dt.date(2020, 5, 2), dt.date(2020, 5, 3), 12)]
