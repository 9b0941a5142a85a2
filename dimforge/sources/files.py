"""Typed loading of raw JSON and CSV files, tolerant of dirty input.

Raw text is read as strings and converted with ``try_cast``, so one bad field
never fails a job: it becomes NULL, or marks its row as rejected when the
value was present but unreadable. Readers accept any Hadoop-compatible URI.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import blank_to_null

CORRUPT = "_corrupt_record"


def read_json_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON lines under a glob (or several) and infer the schema."""
    return spark.read.json(paths)


def _typed(value: Column, dtype: T.DataType) -> Column:
    """Convert text to ``dtype``; unreadable text gives NULL.

    Integral text such as '39.0' is read through a decimal first, as a plain
    integer cast rejects it.
    """
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        whole = value.try_cast("decimal(38,6)")
        return F.when(whole == F.floor(whole), whole.try_cast(dtype))
    return value.try_cast(dtype)


def read_json_by_name(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Load JSON lines into ``schema``, matching keys to columns case-insensitively.

    Each line is parsed to a text map with lower-cased keys; each column takes
    the value of its lower-cased name converted with ``try_cast``. Files are
    found recursively under each path. One JSON object per line is expected.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    as_map = F.transform_keys(
        F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType())), lambda k, v: F.lower(k)
    )
    parsed = lines.select(as_map.alias("_m"))
    return parsed.select(
        *[_typed(F.col("_m")[f.name.lower()], f.dataType).alias(f.name) for f in schema.fields]
    )


def read_json_by_paths(
    spark: SparkSession, paths: str | list[str], schema: T.StructType, json_paths: list[str]
) -> DataFrame:
    """Load JSON lines binding the i-th path expression (e.g. '$.userId') to the i-th column."""
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSON path per column is required")
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    parsed = lines.select(F.try_parse_json("value").alias("_v"))
    return parsed.select(
        *[
            F.try_variant_get("_v", path, "string").alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else _typed(F.try_variant_get("_v", path, "string"), f.dataType).alias(f.name)
            for path, f in zip(json_paths, schema.fields)
        ]
    )


def read_json_fields(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """JSON lines as rows (partition text, row variant), from folders ``<partition>=<value>``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(partition, T.StringType())])
    return spark.read.schema(schema).text(path).select(partition, F.try_parse_json("value").alias("row"))


def json_fields(rows: DataFrame, partition: str) -> DataFrame:
    """The fields that any row of a partition has: (partition, field, is_number, is_whole). Nulls are no values."""
    values = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("row").outer()))
    kind = F.schema_of_variant("value")
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | F.startswith(kind, F.lit("DECIMAL"))
    return values.where(kind != "VOID").groupBy(partition, F.col("key").alias("field")).agg(F.bool_and(number).alias("is_number"), F.bool_and(kind == "BIGINT").alias("is_whole"))


def templated_paths(template: str, start: date, end: date | None = None) -> list[str]:
    """Fill ``{ds}``, ``{year}``, ``{month}``, ``{day}`` for each day of a run interval."""
    end = end or start
    out = []
    day = start
    while day <= end:
        out.append(
            template.format(ds=day.isoformat(), year=f"{day.year:04d}", month=f"{day.month:02d}", day=f"{day.day:02d}")
        )
        day = date.fromordinal(day.toordinal() + 1)
    return out


@dataclass
class StagedLoad:
    """Rows that loaded, rows that did not (with a reason), and the reject count."""

    accepted: DataFrame
    rejected: DataFrame
    rejects: int


class ErrorBudgetExceeded(RuntimeError):
    """Raised before anything is written when rejects exceed the budget."""


#: An encoding that has a character for every byte, so that reading loses nothing.
BYTEWISE = "ISO-8859-1"


def decode_utf8(c: Column) -> Column:
    """Decode text that was read byte by byte as UTF-8. Each invalid sequence becomes '?'; a replacement character of the source stays."""
    decoded = lambda x: F.translate(F.make_valid_utf8(F.encode(x, BYTEWISE).cast("string")), "\ufffd", "?")
    genuine = "\ufffd".encode().decode(BYTEWISE)
    whole = F.array_join(F.transform(F.split(c, genuine), decoded), "\ufffd")
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(whole)  # ASCII is the same in both


def read_csv_text(
    spark: SparkSession,
    paths: str | list[str],
    columns: list[str],
    sep: str = ",",
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text by position into string columns plus the raw corrupt record.

    Quoted fields may hold the separator, doubled quotes and (with
    ``multiline``) newlines. ``multiline`` files cannot be split, so callers
    repartition afterwards. Texts are UTF-8; see :func:`decode_utf8` for bytes that aren't.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    raw = (
        spark.read.schema(schema)
        .option("encoding", BYTEWISE)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(paths)
    )
    return raw.select(*(decode_utf8(F.col(c)).alias(c) for c in schema.names))


NUL_MARKERS = ("\\N", "\u0000")


def normalise_text(c: Column, markers: tuple[str, ...] = NUL_MARKERS) -> Column:
    """Blank fields and those that are one of ``markers`` become NULL; other text stays as it is."""
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(blank_to_null(c))


def stage_typed(
    raw: DataFrame,
    schema: T.StructType,
    extra_rules: dict[str, Column] | None = None,
    markers: tuple[str, ...] = NUL_MARKERS,
) -> DataFrame:
    """Normalise string columns, convert to ``schema`` and give each row a reject reason.

    A row is rejected when it is malformed (corrupt record), when a present
    value does not convert, or when an ``extra_rules`` predicate (name to
    Column true when bad) holds. ``_reject_reason`` is NULL for good rows.
    """
    norm = {f.name: normalise_text(F.col(f.name), markers) for f in schema.fields}
    typed = {f.name: _typed(norm[f.name], f.dataType) for f in schema.fields}
    reasons = []
    if CORRUPT in raw.columns:
        reasons.append(F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed row")))
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            bad = norm[f.name].isNotNull() & typed[f.name].isNull()
            reasons.append(F.when(bad, F.lit(f"unreadable {f.name}")))
    for name, rule in (extra_rules or {}).items():
        reasons.append(F.when(rule, F.lit(name)))
    reason = F.concat_ws("; ", *reasons) if reasons else F.lit("")
    out = raw.select(*[typed[f.name].alias(f.name) for f in schema.fields], reason.alias("_reason"))
    return out.withColumn(
        "_reject_reason", F.when(F.col("_reason") != "", F.col("_reason"))
    ).drop("_reason")


def split_by_budget(flagged: DataFrame, max_errors: int | None) -> StagedLoad:
    """Split flagged rows into accepted and rejected; fail when rejects exceed the budget.

    Rejects are counted in a pass of its own before anything is written, so no
    copy of the input is stored for it; files must not change in between.
    """
    rejected = flagged.where(F.col("_reject_reason").isNotNull())
    rejects = rejected.count()
    if max_errors is not None and rejects > max_errors:
        raise ErrorBudgetExceeded(f"{rejects} rejected rows exceed the budget of {max_errors}")
    accepted = flagged.where(F.col("_reject_reason").isNull()).drop("_reject_reason")
    return StagedLoad(accepted=accepted, rejected=rejected, rejects=rejects)
