"""Loads from raw files into declared tables, with rows that can't be loaded set aside or counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions import round_half_away
from dimforge.plans.audits import column_profile
from dimforge.sinks.declared import breaches, column
from dimforge.sinks.parquet import TableStore
from dimforge.plans.music import integer_user_id
from dimforge.sources.files import json_fields, read_csv_text, read_json_by_name, read_json_by_paths, read_json_fields, split_by_budget, stage_typed
from dimforge.sources.staging import snake_case
from dimforge.tables import SCHEMAS

SONG_TEXT_BYTES = 256

SONGS = T.StructType([
    column("source_file", T.StringType()),
    column("song_id", T.StringType(), True, SONG_TEXT_BYTES),
    column("title", T.StringType(), True, SONG_TEXT_BYTES),
    column("artist_id", T.StringType(), True, SONG_TEXT_BYTES),
    column("year", T.IntegerType(), True),
    column("duration", T.DecimalType(18, 0), True),
])


def ingest_song_files(spark: SparkSession, paths: str | list[str], store: TableStore) -> DataFrame:
    """Load song files (one JSON object per line) into the declared table ``songs``.

    Keys match columns whatever their case. Rows that break the declaration go to
    ``rejected_songs`` with every reason. Returns the rows of both tables; accepted ones have no reasons.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "duration" else f.dataType) for f in SONGS.fields])
    rows = read_json_by_name(spark, paths, as_text)
    whole = F.col("duration").try_cast("double").try_cast("decimal(18,0)")
    reasons = []
    for field in SONGS.fields:
        reasons += [F.when(broken, F.lit(reason)) for broken, reason in breaches(field, F.col(field.name))]
    reasons.append(F.when(F.col("duration").isNotNull() & whole.isNull(), F.lit("duration invalid")))
    flagged = rows.select(
        *(whole.alias("duration") if name == "duration" else F.col(name) for name in SONGS.names),
        F.array_compact(F.array(*reasons)).alias("reasons"),
    )
    store.create("songs", SONGS)
    accepted = store.write("songs", flagged.where(F.size("reasons") == 0).drop("reasons"), "append")
    rejected = store.write("rejected_songs", flagged.where(F.size("reasons") > 0), "replace")
    return accepted.withColumn("reasons", F.array().cast("array<string>")).unionByName(rejected)


def without_file_name(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "source_file"])


EPIDEMIC_FILES = ("country_codes", "population_counts", "bed_rates", "case_reports", "tweet_posts", "geo_places")


def load_epidemic_csv(spark: SparkSession, folders: dict[str, str], store: TableStore, max_errors: int = 1) -> DataFrame:
    """Load each source's CSV files into a typed staging table; return a profile of every loaded column.

    ``folders`` maps the names in :data:`EPIDEMIC_FILES` to their files, whose fields are
    bound by position. A source with more than ``max_errors`` unreadable rows fails and stores nothing.
    Hospital beds are stored as whole numbers.
    """
    loaded = {}
    for name in EPIDEMIC_FILES:
        schema = without_file_name(SCHEMAS[name])
        raw = read_csv_text(spark, folders[name], schema.names, multiline=True)
        rows = split_by_budget(stage_typed(raw, schema, markers=("\u0000",)), max_errors).accepted
        if name == "bed_rates":
            rows = rows.withColumn("hospital_beds_per_1000", round_half_away("hospital_beds_per_1000").cast("int"))
        loaded[name] = store.write(f"staging_{name}", rows, "replace")
    return column_profile(loaded)


#: Staged log events; lengths and registration times are whole numbers.
LOG_EVENTS = T.StructType([
    column(snake_case(f.name), {"length": T.DecimalType(18, 0), "registration": T.DecimalType(18, 0), "userId": T.IntegerType()}.get(f.name, f.dataType))
    for f in SCHEMAS["listen_log"].fields if f.name != "log_file"
])


def read_path_list(spark: SparkSession, path: str) -> list[str]:
    """The list of JSON paths in a file that holds one object with the field `jsonpaths`."""
    return spark.read.json(path).select("jsonpaths").first()[0]


def load_events_by_paths(spark: SparkSession, files: str, path_list: str, store: TableStore) -> DataFrame:
    """Load JSON event logs into the declared table ``staging_events``; the nth path of a list fills the nth column.

    A path that leads nowhere gives NULL, and fields without a path are ignored. Numbers that don't fit their
    column become NULL, as do user ids that aren't whole numbers. Text stays as it is, and repeated rows stay.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "user_id" else f.dataType) for f in LOG_EVENTS.fields])
    rows = read_json_by_paths(spark, files, as_text, read_path_list(spark, path_list))
    store.create("staging_events", LOG_EVENTS)
    return store.write("staging_events", rows.withColumn("user_id", integer_user_id("user_id")), "append")


def load_drifting_logs(spark: SparkSession, deliveries: str, delivery: str, store: TableStore) -> DataFrame:
    """Load JSON deliveries whose fields change over time into one table, and report how each differs from the one before.

    `deliveries` holds a folder ``<delivery>=<name>`` for each delivery. No schema is declared: one aggregate over all rows finds
    the fields of every delivery. A field is a number if all its values are, else text. The table ``events`` has
    all fields of all deliveries; where the type of a field differs between them, it holds text. Returns rows (delivery, field, change,
    old_type, new_type) for fields that are new, gone or retyped against the delivery before in the order of
    names; the first is compared with nothing.
    """
    rows = read_json_fields(spark, deliveries, delivery)
    fields = store.write("fields", json_fields(rows, delivery), "replace")
    merged = fields.groupBy("field").agg(F.when(F.bool_and("is_number"), F.when(F.bool_and("is_whole"), "bigint").otherwise("double")).otherwise("string").alias("type"))
    columns = sorted((r["field"], r["type"]) for r in merged.collect())  # one for each field
    escaped = lambda name: name.replace("\\", "\\\\").replace("'", "\\'")
    store.write("events", rows.select(delivery, *(F.try_variant_get("row", f"$['{escaped(name)}']", kind).alias(name) for name, kind in columns)), "replace")

    # One row for each delivery.
    order = fields.select(delivery).distinct().withColumn("number", F.row_number().over(Window.orderBy(delivery)))
    kind = F.when(F.col("is_number"), "number").otherwise("text")
    numbered = fields.join(order, delivery).select("number", "field", kind.alias("type"))
    before = numbered.select((F.col("number") + 1).alias("number"), "field", F.col("type").alias("old_type"))
    both = numbered.withColumnRenamed("type", "new_type").join(before, ["number", "field"], "full").where(~F.col("old_type").eqNullSafe(F.col("new_type")))
    change = F.when(F.col("old_type").isNull(), "new").when(F.col("new_type").isNull(), "gone").otherwise("retyped")
    return both.join(order, "number").select(delivery, "field", change.alias("change"), "old_type", "new_type")
