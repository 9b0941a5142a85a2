"""Parquet writers: partition replacement keeps other days; the store drops only its own tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from dimforge.sinks.parquet import TableStore, replace_partitions, write_table


def test_replace_partitions_keeps_days_without_new_rows(spark, scratch):
    path = os.path.join(scratch, f"days-{uuid.uuid4().hex[:8]}")
    day = [dt.date(2021, 3, d) for d in range(1, 5)]
    schema = "reported_date date, value int"
    replace_partitions(spark.createDataFrame([(day[0], 1), (day[1], 1), (day[2], 1)], schema), path, ["reported_date"])
    replace_partitions(spark.createDataFrame([(day[1], 2), (day[1], 3), (day[3], 2)], schema), path, ["reported_date"])
    got = sorted((r.reported_date, r.value) for r in spark.read.parquet(path).collect())
    assert got == [(day[0], 1), (day[1], 2), (day[1], 3), (day[2], 1), (day[3], 2)]


def test_store_drops_only_tables_it_created(spark):
    store = TableStore.for_run(spark, "drop-check")
    store.write("mine", spark.createDataFrame([(1,)], "n int"), "replace")
    with pytest.raises(ValueError):
        store.drop("someone_elses")
    store.drop("mine")
    with pytest.raises(ValueError):
        store.drop("mine")


def test_many_folders_hold_the_same_rows_as_few(spark, tmp_path):
    """Whatever the folder names hold, and without the checksum files of the slow local writer."""
    names = ["a", "é=ß/%", "x y", "{[^]}", "'\"#*:?\\", "tab\t", None] + [f"artist {i}" for i in range(8)]
    rows = spark.createDataFrame([(f"song {i}", 1990 + i % 3, name, i / 2) for i, name in enumerate(names * 2)], "song string, year int, artist string, seconds double")
    many, few = f"file:{tmp_path}/many", f"{tmp_path}/few"
    for part in (rows.limit(5), rows):  # the second write replaces the first
        write_table(part, many, "replace", ["year", "artist"], many_folders=True)
        write_table(part, few, "replace", ["year", "artist"])
    stored = [spark.read.schema(rows.schema).parquet(path).select(rows.columns) for path in (many, few)]
    assert sorted(map(str, stored[0].collect())) == sorted(map(str, stored[1].collect())) == sorted(map(str, rows.collect()))
    folders = [{str(f.parent.relative_to(tmp_path / root)) for f in (tmp_path / root).rglob("*.parquet")} for root in ("many", "few")]
    assert folders[0] == folders[1]
    assert not [f for f in (tmp_path / "many").rglob("*") if f.name.startswith(("_unfinished", ".part", ".crc")) or f.name.endswith(".parquet.crc")]
