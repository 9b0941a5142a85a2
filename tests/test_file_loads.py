"""Declared tables and loads of raw files, on small made-up rows."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import types as T

from dimforge.plans.file_loads import ingest_song_files
from dimforge.sinks.declared import column
from dimforge.sinks.parquet import TableStore

PEOPLE = T.StructType([column("id", T.IntegerType(), True), column("name", T.StringType(), max_bytes=4)])


def test_declared_table_converts_and_keeps_its_rows_when_a_load_fails(spark):
    store = TableStore.for_run(spark, "declared")
    store.create("people", PEOPLE)
    store.write("people", spark.createDataFrame([("ab", 2.5)], "name string, id double"), "append")
    for mode in ("append", "replace"):
        for row in [(None, "ab"), (1, "abcde"), (1, "äöü")]:
            with pytest.raises(Exception, match="id missing|name too long"):
                store.write("people", spark.createDataFrame([row], "id int, name string"), mode)
        with pytest.raises(ValueError, match="do not fit"):
            store.write("people", spark.createDataFrame([(1,)], "id int"), mode)
    assert [tuple(r) for r in store.read("people").collect()] == [(3, "ab")]
    store.write("people", spark.createDataFrame([(7, None)], "id int, name string"), "replace")
    assert [tuple(r) for r in store.read("people").collect()] == [(7, None)]


def test_song_files_report_every_breach(spark, scratch):
    good = {"SOURCE_FILE": "a", "Song_ID": "s", "title": "", "artist_id": "x", "year": 0, "duration": 2.5}
    rows = [good, good | {"duration": "NaN", "title": "é" * 129}, {"source_file": "b", "duration": 1e18}, good | {"duration": -0.5}]
    folder = os.path.join(scratch, f"songs-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as out:
        out.writelines(json.dumps(row) + "\n" for row in rows)
    store = TableStore.for_run(spark, "songs")
    got = {(r.source_file, None if r.duration is None else int(r.duration)): r.reasons for r in ingest_song_files(spark, folder, store).collect()}
    assert got == {
        ("a", 3): [],
        ("a", -1): [],
        ("a", None): ["title too long", "duration invalid"],
        ("b", None): ["song_id missing", "title missing", "artist_id missing", "year missing", "duration invalid"],
    }
    assert store.read("songs").count() == 2


def files_of(store: TableStore, name: str) -> set[str]:
    """The data files of a stored table; every write gives its files new names."""
    return {os.path.join(folder, f) for folder, _, files in os.walk(store.path(name)) for f in files if f.endswith(".parquet")}
