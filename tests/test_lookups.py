"""Lookups are read anew for every query and joined without relying on a broadcast."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from dimforge.catalog import music
from dimforge.operators.matching import substring_pairs
from dimforge.operators.quality import Check, ChecksFailed, enforce, run_checks


@pytest.mark.parametrize("query", [music.fact_plays_lake, music.fact_plays_hourly])
def test_same_rows_without_broadcasts(spark, sf0001, query):
    expected = query(spark, sf0001).toPandas()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = query(spark, sf0001)
        assert "NestedLoop" not in shuffled._jdf.queryExecution().executedPlan().toString()
        found = shuffled.toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rows = lambda frame: sorted(map(str, frame.drop(columns=[c for c in frame if c == "play_id"]).itertuples(index=False)))
    assert rows(found) == rows(expected)


def test_substring_pairs_match_every_contained_name(spark):
    texts = [None, "", "a", "in Xia!", "Xi", "Nordé X", "aaa"]
    names = [None, "", "X", "Xia", "a", "aa", "aaaa", "é X", "in Xia!"]
    found = substring_pairs(spark.createDataFrame([(t,) for t in texts], "t string"), "t", spark.createDataFrame([(n,) for n in names], "n string"), "n")
    expected = {(t, n) for t in texts for n in names if t is not None and n is not None and n in t}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_checks_compare_values_in_their_own_type(spark):
    good = [Check("count", "select count(*) * 0.5 from range(4)", 2), Check("text", "select 'ok'", "ok"), Check("some", spark.range(3).agg(F.count("*")), None)]
    assert [r.passed for r in enforce(run_checks(spark, good)).collect()] == [True] * 3
    bad = [*good, Check("fraction", "select 0.9D", 0), Check("word", "select 'x'", 0), Check("none", "select 1 where false", 0)]
    with pytest.raises(ChecksFailed) as err:
        enforce(run_checks(spark, bad))
    assert [(r.check_name, r.passed) for r in err.value.report.collect()] == [("count", True), ("text", True), ("some", True), ("fraction", False), ("word", False), ("none", False)]
