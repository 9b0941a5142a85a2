"""Keep an intermediate result in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimforge.session import run_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` as Parquet under ``spark.checkpoint.dir`` and read them back.

    Later steps then neither repeat the work nor depend on executors that made it.
    """
    spark = rows.sparkSession
    path = run_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
