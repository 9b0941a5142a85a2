"""Loads, staging, layouts and checks over the sf0.01 tables."""

from __future__ import annotations

import glob
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from dimforge.catalog import loads as Q
from dimforge.catalog import music as MQ
from dimforge.operators.quality import ChecksFailed
from dimforge.plans import jobs
from dimforge.sinks.parquet import TableStore
from dimforge.sources.files import ErrorBudgetExceeded
from dimforge.tables import Sources, read_table
from tests.compare import assert_same_rows, rows_of_spark

SQL_CASES = [
    ("plays_for_run_day", Q.PLAYS_FOR_RUN_DAY_SQL),
    ("log_events_stage", Q.LOG_EVENTS_STAGE_SQL),
    ("case_reports_stage", Q.CASE_REPORTS_STAGE_SQL),
    ("tweets_stage_merge", Q.TWEETS_STAGE_MERGE_SQL),
    ("tweet_length_check", Q.TWEET_LENGTH_CHECK_SQL),
    ("duplicate_key_report", Q.DUPLICATE_KEY_REPORT_SQL),
    ("music_null_key_checks", Q.MUSIC_NULL_KEY_CHECKS_SQL),
    ("epidemic_null_key_checks", Q.EPIDEMIC_NULL_KEY_CHECKS_SQL),
    ("lake_star_build", MQ.FACT_PLAYS_LAKE_SQL),
    ("hourly_star_load", MQ.FACT_PLAYS_HOURLY_SQL),
    ("cancelled_user_erasure", Q.CANCELLED_USER_ERASURE_SQL),
    ("late_song_backfill", Q.LATE_SONG_BACKFILL_SQL),
    ("plays_sorted_layout", MQ.FACT_PLAYS_LAKE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_plain_sql(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), duck001, sql)


def test_warehouse_load_matches_without_keys(spark, sf001, duck001):
    fact = Q.warehouse_star_load(spark, sf001)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_same_rows(fact.drop("songplay_id"), duck001, MQ.FACT_PLAYS_WAREHOUSE_WITHOUT_KEY_SQL)


USERS_MERGE_SQL = r"""
WITH u AS (
  SELECT CASE WHEN regexp_matches(userId, '^[+-]?[0-9]+$') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level, ts,
         CASE WHEN CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) <= DATE '2024-03-15'
              THEN 1 ELSE 2 END AS batch
  FROM listen_log WHERE page = 'NextSong'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch DESC, ts DESC NULLS LAST, level DESC,
                                                           first_name DESC, last_name DESC, gender DESC) AS rn
  FROM u WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL
    AND level IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM r WHERE rn = 1"""


def test_users_merge_later_batch_wins_and_is_idempotent(spark, sf001, duck001):
    from dimforge.catalog.loads import _store
    from dimforge.plans import jobs
    from dimforge.tables import Sources

    merged = Q.users_upsert_merge(spark, sf001)
    assert merged.select("record_number").distinct().count() == merged.count()
    assert_same_rows(merged.drop("record_number"), duck001, USERS_MERGE_SQL)
    log = Sources(spark, sf001).listen_log
    later = log.where(jobs.log_file_date() > F.lit(date(2024, 3, 15)))
    store = _store(spark, "merge-again")
    once = store.write("u1", merged, "replace")
    again = jobs.merge_users(once, later)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(once))


def test_hourly_rerun_appends_rows_once_more(spark, sf001):
    from dimforge.catalog.loads import _store
    from dimforge.plans import jobs
    from dimforge.tables import Sources

    src = Sources(spark, sf001)
    store = _store(spark, "hourly-rerun")
    first = jobs.hourly_star_load(src.listen_log, src.song_catalog, store).count()
    jobs.hourly_star_load(src.listen_log, src.song_catalog, store)
    assert store.read("songplays").count() == 2 * first


def test_case_stage_budget_fails_before_writing(spark, sf001):
    from dimforge.session import checkpoint_root
    from dimforge.sources.staging import stage_case_reports
    from dimforge.tables import Sources

    rejects = stage_case_reports(Sources(spark, sf001).case_reports, None).rejects
    assert rejects >= 1
    assert Q.case_reports_stage(spark, sf001, max_errors=rejects).count() > 0
    before = set(glob.glob(f"{checkpoint_root(spark)}/dimforge/case-stage-*"))
    with pytest.raises(ErrorBudgetExceeded):
        Q.case_reports_stage(spark, sf001, max_errors=rejects - 1)
    after = set(glob.glob(f"{checkpoint_root(spark)}/dimforge/case-stage-*"))
    for folder in after - before:
        assert not os.path.exists(os.path.join(folder, "staging_case_reports"))


def test_case_stage_accepted_plus_rejected_is_input(spark, sf001):
    from dimforge.sources.staging import stage_case_reports
    from dimforge.tables import Sources

    cases = Sources(spark, sf001).case_reports
    load = stage_case_reports(cases, None)
    assert load.accepted.count() + load.rejected.count() == cases.count()
    assert load.rejects == load.rejected.count() > 0
    assert load.rejected.where(F.col("_reject_reason").isNull()).count() == 0


def test_sorted_layout_files_do_not_overlap(spark, sf001):
    from dimforge.session import checkpoint_root

    Q.plays_sorted_layout(spark, sf001)
    folders = sorted(glob.glob(f"{checkpoint_root(spark)}/dimforge/layout-*/songplays_by_time"), key=os.path.getmtime)
    files = glob.glob(os.path.join(folders[-1], "*.parquet"))
    ranges = []
    for f in files:
        times = pq.read_table(f, columns=["start_time"]).column(0).to_pylist()
        if not times:
            continue
        assert times == sorted(times)
        ranges.append((times[0], times[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_lake_build_writes_partitioned_datasets_and_reruns(spark, sf001):
    from dimforge.catalog.loads import _store
    from dimforge.plans import jobs
    from dimforge.tables import Sources

    src = Sources(spark, sf001)
    store = _store(spark, "lake-rerun")
    first = rows_of_spark(jobs.lake_star_build(src.listen_log, src.song_catalog, store))
    second = rows_of_spark(jobs.lake_star_build(src.listen_log, src.song_catalog, store))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(first, key=key) == sorted(second, key=key)
    assert glob.glob(os.path.join(store.path("songs"), "year=*", "artist_id=*"))
    assert glob.glob(os.path.join(store.path("songplays"), "year=*", "month=*"))
    assert glob.glob(os.path.join(store.path("time"), "year=*", "month=*"))


def test_table_preview_rows_come_from_the_table(spark, sf001):
    preview = rows_of_spark(Q.table_preview(spark, sf001))
    table = rows_of_spark(MQ.fact_plays_lake(spark, sf001))
    assert len(preview) == min(100, len(table))
    remaining = list(table)
    for row in preview:
        remaining.remove(row)


def test_null_key_checks_report_every_check(spark, sf001):
    music = {r.check_name: r for r in Q.music_null_key_checks(spark, sf001).collect()}
    assert set(music) == {"users_user_id_null", "songs_song_id_null"}
    assert all(r.passed and r.actual == 0 and r.expected == 0 for r in music.values())
    epi = {r.check_name: r for r in Q.epidemic_null_key_checks(spark, sf001).collect()}
    assert len(epi) == 10
    assert epi["cases_summary_not_empty"].expected is None and epi["cases_summary_not_empty"].actual > 0


def test_expected_scalar_checks_report_all_then_fail_once(spark, sf001):
    checks = [
        ("seeded_failure", "SELECT count(*) FROM listen_log", 0),
        ("passes", "SELECT count(*) FROM case_reports WHERE lat IS NULL", 0),
    ]
    with pytest.raises(ChecksFailed) as err:
        Q.expected_scalar_checks(spark, sf001, checks)
    assert "1 of 2 checks failed" in str(err.value) and "seeded_failure" in str(err.value)
    assert Q.expected_scalar_checks(spark, sf001).count() == len(Q.SOURCE_CHECKS)


def test_duplicate_key_report_finds_repeated_keys(spark, sf001):
    report = Q.duplicate_key_report(spark, sf001)
    rows = report.collect()
    assert {r.table_name for r in rows} >= {"dim_time_hourly", "dim_users_hourly"}
    users = MQ.dim_users_hourly(spark, sf001)
    expected = users.groupBy("user_id").count().where("count > 1").count()
    assert len([r for r in rows if r.table_name == "dim_users_hourly"]) == expected


def test_store_loads_sql_text_in_both_modes(spark, sf001):
    read_table(spark, sf001, "bed_rates").createOrReplaceTempView("bed_rates_view")
    store = TableStore.for_run(spark, "sql-load")
    sql = "SELECT country_code, year FROM bed_rates_view WHERE year = 2018"
    first = store.write("beds_2018", sql, "replace").count()
    assert store.write("beds_2018", sql, "append").count() == 2 * first
    assert store.write("beds_2018", sql, "replace").count() == first
    with pytest.raises(ValueError):
        store.write("beds_2018", sql, "upsert")


def test_refresh_changes_only_days_of_the_interval(spark, sf0001):
    src = Sources(spark, sf0001)
    store = Q._store(spark, "refresh-test")
    built = {r.reported_date: r for r in jobs.build_case_history(src.case_reports, src.country_codes, store).groupBy("reported_date").agg(F.sum("confirmed_cases").alias("n")).collect()}
    days = sorted(built)
    first, last, gone = days[3], days[8], days[5]
    # The new input doubles all counts and lacks a day inside the interval and one outside.
    dated = F.coalesce(*(F.try_to_date(F.trim("date_of_record"), f) for f in ("yyyy-MM-dd", "M/d/yy", "M/d/yyyy")))
    changed = src.case_reports.where(~dated.isin(gone, days[10]) | dated.isNull()).withColumn("confirmed", F.col("confirmed") * 2)
    for _ in range(2):
        after = jobs.refresh_case_interval(changed, src.country_codes, store, first, last)
        found = {r.reported_date: r.n for r in after.groupBy("reported_date").agg(F.sum("confirmed_cases").alias("n")).collect()}
        assert found == {d: r.n * 2 if first <= d <= last and r.n is not None else r.n for d, r in built.items() if d != gone}
