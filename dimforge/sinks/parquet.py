"""Parquet writers for the load modes a model needs.

* replace: the table's previous contents are replaced;
* append: rows are added;
* replace_partitions: only the partitions present in the new rows are
  replaced (dynamic partition overwrite); others stay;
* clustered: rows are range-partitioned and sorted on a key, so each file
  covers its own key range and readers skip files by their statistics.

Writes of partitioned tables are rebalanced on the partition columns first
(adaptive execution sizes the partitions), so each directory gets a few
well-sized files instead of one file per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimforge.session import run_folder
from dimforge.sinks.declared import conform
from dimforge.sinks.folders import local_path, replace_folders

MODES = ("append", "replace")

#: The folder name that stands for NULL in a partition column.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _prepare(df: DataFrame, partition_by: list[str] | None, many_folders: bool = False) -> DataFrame:
    if not partition_by:
        return df
    if many_folders:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    return df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None, many_folders: bool = False
) -> None:
    """Write ``df`` to ``path`` in ``mode`` ('append' or 'replace'); any other mode raises.

    ``many_folders`` says that the partition columns have so many values that creating
    files takes longer than writing rows. The folders are then dealt over all shuffle
    partitions, which adaptive execution would merge by their size in bytes. On a local
    or mounted file system, see :func:`~dimforge.sinks.folders.replace_folders`.
    """
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {MODES}")
    if many_folders and partition_by and mode == "replace" and (local := local_path(df.sparkSession, path)):
        replace_folders(_prepare(df, partition_by, many_folders), local, partition_by)
        return
    writer = _prepare(df, partition_by, many_folders).write.mode("append" if mode == "append" else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (
        _prepare(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_clustered(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> None:
    """Write files that each hold one sorted, non-overlapping range of ``keys``.

    ``files`` defaults to the shuffle partition count; range boundaries come
    from a sample of the keys.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Adaptive coalescing would merge ranges after the fact, which is fine for
    # order but not needed here; the range exchange decides the file count.
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


class TableStore:
    """Named Parquet tables under one root folder, with declared schemas.

    ``create`` writes an empty table and declares its schema: later loads are
    converted to it, and fail before the table changes if a row breaks it. Tables that
    are only written take the schema of their rows. ``drop`` removes only tables this
    store created during the current run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.created: set[str] = set()
        self.schemas: dict[str, T.StructType] = {}
        self.declared: set[str] = set()
        self.bucketed: dict[str, str] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """A store in a fresh folder under the session's shared checkpoint folder."""
        return cls(spark, run_folder(spark, purpose))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, name: str, schema: T.StructType) -> None:
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(name))
        self.created.add(name)
        self.declared.add(name)
        self.schemas[name] = schema

    def reset(self, schemas: dict[str, T.StructType]) -> None:
        """Drop what this run has written of a set of tables, and create all of them empty."""
        for name, schema in schemas.items():
            if name in self.created:
                self.drop(name)
            self.create(name, schema)

    def write(
        self, name: str, df: DataFrame | str, mode: str, partition_by: list[str] | None = None, many_folders: bool = False
    ) -> DataFrame:
        """Load ``df`` (a DataFrame, or Spark SQL text over the session's views) into table ``name``, and return all its rows."""
        self.load(name, df, mode, partition_by, many_folders)
        return self.read(name)

    def load(
        self, name: str, df: DataFrame | str, mode: str, partition_by: list[str] | None = None, many_folders: bool = False
    ) -> None:
        """Like ``write``, for tables that the job doesn't read: opening a table lists all its folders."""
        if isinstance(df, str):
            df = self.spark.sql(df)
        if name in self.declared:
            df = conform(df, self.schemas[name])
            if mode == "replace":
                # Checked in a table of its own, so that a bad row leaves the old contents in place.
                incoming = self.write(f"{name}_incoming", df, "replace")
                write_table(incoming, self.path(name), mode, partition_by, many_folders)
                self.drop(f"{name}_incoming")
                return
        write_table(df, self.path(name), mode, partition_by, many_folders)
        self.created.add(name)
        if name not in self.declared:
            self.schemas[name] = df.schema

    def write_bucketed(self, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        """Store rows dealt into buckets by ``keys`` and return them. Joins on these keys move only their other side.

        The session's catalogue gets a table of a new name over the files, since Spark reads buckets only by tables.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{name}_{uuid.uuid4().hex}"
        dealt = df.repartition(buckets, *keys)
        dealt.write.format("parquet").bucketBy(buckets, *keys).option("path", self.path(table)).saveAsTable(table)
        self.created.add(name)
        self.schemas[name] = df.schema
        self.bucketed[name] = table
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str], touched: list[tuple]) -> None:
        """Replace the partitions with the values ``touched`` by the rows of ``df``; all others keep their files.

        A touched partition without new rows is overwritten with an empty file, since an
        overwrite by rows only reaches the partitions that it has rows for.
        """
        filled = {tuple(row) for row in df.select(*partition_by).distinct().collect()}
        if filled:
            replace_partitions(df, self.path(name), partition_by)
        nothing = self.spark.createDataFrame([], df.drop(*partition_by).schema)
        for values in set(touched) - filled:
            folders = (f"{c}={NULL_FOLDER if v is None else v}" for c, v in zip(partition_by, values))
            write_table(nothing, "/".join([self.path(name), *folders]), "replace")

    def read(self, name: str) -> DataFrame:
        if name in self.bucketed:
            return self.spark.table(self.bucketed[name])
        schema = self.schemas.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table this store created in this run; other paths are refused."""
        if name not in self.created:
            raise ValueError(f"table {name!r} was not created by this run")
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(self.bucketed.get(name, name)))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)
        self.created.discard(name)
        self.declared.discard(name)
        self.schemas.pop(name, None)
        self.bucketed.pop(name, None)
