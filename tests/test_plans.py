"""Plan shape and partition independence of the main queries."""

from __future__ import annotations

import pytest
from dimforge.catalog import music as MQ
from tests.compare import rows_of_spark

# Queries over the fact-sized inputs (listen log, case reports, posts).
FACT_QUERIES = {
    "fact_plays_lake": MQ.fact_plays_lake,
    "fact_plays_warehouse": MQ.fact_plays_warehouse,
    "fact_plays_hourly": MQ.fact_plays_hourly,
    "dim_users_warehouse": MQ.dim_users_warehouse,
    "session_summary": MQ.session_summary,
    "inactivity_sessions": MQ.inactivity_sessions,
    "user_level_history": MQ.user_level_history,
    "song_transition_counts": MQ.song_transition_counts,
    "duplicate_event_report": MQ.duplicate_event_report,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_fact_queries_stay_distributed_and_in_the_jvm(spark, sf0001, name):
    plan = _plan(FACT_QUERIES[name](spark, sf0001))
    assert "SinglePartition" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(MQ.hourly_play_counts(spark, sf0001))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "userAgent" not in schema and "artist" not in schema
    assert "PushedFilters" in plan and "NextSong" in plan


@pytest.mark.parametrize("name", ["inactivity_sessions", "user_level_history", "song_transition_counts"])
def test_results_do_not_depend_on_partition_count(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(rows_of_spark(FACT_QUERIES[name](spark, sf0001)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
