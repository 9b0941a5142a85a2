"""File loaders: raw tables written out as JSON or CSV by Spark load back unchanged."""

from __future__ import annotations

import os
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import blank_to_null
from dimforge.sources.files import (
    ErrorBudgetExceeded,
    normalise_text,
    read_csv_text,
    read_json_by_name,
    read_json_by_paths,
    read_json_inferred,
    split_by_budget,
    stage_typed,
    templated_paths,
)
from dimforge.tables import LISTEN_LOG, SONG_CATALOG, TWEET_POSTS, read_table
from tests.compare import rows_of_spark


def _folder(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _row_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def _same(a, b) -> None:
    assert sorted(rows_of_spark(a), key=_row_key) == sorted(rows_of_spark(b), key=_row_key)


def test_json_by_name_matches_keys_ignoring_case(spark, sf001, scratch):
    songs = read_table(spark, sf001, "song_catalog")
    folder = _folder(scratch, "songs-json")
    # Keys arrive in another case than the declared columns, as delivered files often do.
    songs.toDF(*[c.upper() for c in songs.columns]).write.json(folder)
    loaded = read_json_by_name(spark, folder, SONG_CATALOG)
    assert loaded.columns == songs.columns
    _same(loaded, songs)


def test_json_by_paths_binds_each_path_to_its_column(spark, sf001, scratch):
    log = read_table(spark, sf001, "listen_log")
    folder = _folder(scratch, "log-json")
    log.write.json(folder)
    loaded = read_json_by_paths(spark, folder, LISTEN_LOG, [f"$.{c}" for c in LISTEN_LOG.fieldNames()])
    _same(loaded, log)


def test_json_inferred_reads_every_row(spark, sf001, scratch):
    songs = read_table(spark, sf001, "song_catalog")
    folder = _folder(scratch, "songs-inferred")
    songs.write.json(folder)
    inferred = read_json_inferred(spark, f"{folder}/*.json")
    assert inferred.count() == songs.count()
    assert set(inferred.columns) == set(songs.columns)


def test_csv_round_trip_keeps_quotes_commas_and_newlines(spark, sf001, scratch):
    posts = read_table(spark, sf001, "tweet_posts")
    folder = _folder(scratch, "posts-csv")
    (
        posts.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(folder)
    )
    raw = read_csv_text(spark, folder, TWEET_POSTS.fieldNames(), multiline=True)
    staged = stage_typed(raw, TWEET_POSTS)
    load = split_by_budget(staged, max_errors=0)
    assert load.rejects == 0
    expected = posts.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in TWEET_POSTS.fields
        ]
    )
    _same(load.accepted, expected)


def test_stage_typed_rejects_unreadable_values_with_a_reason(spark):
    # A made-up CSV line with an unreadable number.
    raw = spark.createDataFrame(
        [("5", "ok", None), ("x", "bad number", None), ("  ", "blank number", None)],
        "n string, label string, _corrupt_record string",
    )
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("label", T.StringType())])
    rows = {r.label: (r.n, r._reject_reason) for r in stage_typed(raw, schema).collect()}
    assert rows == {"ok": (5, None), "bad number": (None, "unreadable n"), "blank number": (None, None)}


def test_normalise_text_markers_blanks_and_bad_bytes(spark):
    df = spark.createDataFrame([("\\N",), ("   ",), ("a�b",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(normalise_text(F.col("v"))).collect()] == [None, None, "a�b", "x", None]


def test_templated_paths_fill_each_day():
    got = templated_paths("log/{year}/{month}/{ds}-events.json", date(2024, 2, 28), date(2024, 3, 1))
    assert got == [
        "log/2024/02/2024-02-28-events.json",
        "log/2024/02/2024-02-29-events.json",
        "log/2024/03/2024-03-01-events.json",
    ]


def test_csv_dirty_fields(spark, scratch):
    folder = _folder(scratch, "dirty-csv")
    os.makedirs(folder)
    # A made-up export: quoted newline, doubled quote, blank line, empty quoted
    # field, spaces only, a NUL marker, bytes that are not UTF-8, a replacement
    # character that belongs to the text, and a line separator.
    content = (
        b'id,text\n'
        b'1,"two\nlines"\n'
        b'2,"say ""hi"""\n'
        b'\n'
        b'3,""\n'
        b'4,"   "\n'
        b'5,\\N\n'
        b'6,caf\xff\n'
        b'7,"\xef\xbf\xbd \xc3\xa9\xe2\x82"\n'
        b'8,"\xe2\x80\xa8"\n'
    )
    with open(os.path.join(folder, "part.csv"), "wb") as f:
        f.write(content)
    raw = read_csv_text(spark, folder, ["id", "text"], multiline=True)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())])
    rows = {r.id: (r.text, r._reject_reason) for r in stage_typed(raw, schema).collect()}
    assert rows == {
        1: ("two\nlines", None),
        2: ('say "hi"', None),
        3: (None, None),
        4: (None, None),
        5: (None, None),
        6: ("caf?", None),
        7: ("\ufffd é?", None),
        8: ("\u2028", None),
    }


def test_error_budget_allows_up_to_the_limit(spark, scratch):
    # Made-up rows with unreadable numbers.
    raw = spark.createDataFrame([("1",), ("x",), ("2",), ("y",)], "n string")
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    one_bad = split_by_budget(stage_typed(raw.where("n != 'y'"), schema), max_errors=1)
    assert (one_bad.rejects, one_bad.accepted.count()) == (1, 2)
    with pytest.raises(ErrorBudgetExceeded):
        split_by_budget(stage_typed(raw, schema), max_errors=1)
