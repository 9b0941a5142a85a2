"""Replace a Parquet table that has a very large number of partition folders.

Hadoop's client for local file systems starts a `chmod` process for each folder and file that it
creates, which takes far longer than writing a small file. Here the tasks write their
files with Arrow instead. The layout is the one of Spark's own writer, so readers see no difference.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, if it is on a disk that this machine and all executors have mounted."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop_path.toUri().getPath() if file_system.getUri().getScheme() == "file" else None


def replace_folders(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Replace the table at the local path ``root`` by ``df``, whose rows of one folder must be in one Spark partition.

    Files are written to a folder that readers skip and moved to their place once all are complete. A
    repeated task replaces the files of its first attempt.
    """
    spark = df.sparkSession
    unfinished = f"{root}/_unfinished-{uuid.uuid4().hex[:12]}"
    folders = [f"_folder_{i}" for i in range(len(partition_by))]
    # Spark's own writer clears the table; without rows it adds no file.
    spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(*partition_by).parquet(f"file:{root}")

    def write(batches):
        # Imported here, and nothing taken from this module: executors needn't have the package.
        import os
        import re
        from itertools import groupby

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        name, attempt = f"part-{task.partitionId():05d}.snappy.parquet", task.taskAttemptId()
        special = re.compile(r"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]")
        at = writer = None

        def folder(values):
            texts = (special.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in values)
            return "/".join([unfinished, *(f"{c}={text}" for c, text in zip(partition_by, texts))])

        def finish():
            if writer:
                writer.close()
                os.replace(f"{at}/.{attempt}-{name}", f"{at}/{name}")

        for batch in batches:
            data, start = batch.drop_columns(folders), 0
            for values, rows in groupby(zip(*(batch[c].to_pylist() for c in folders))):
                count = sum(1 for _ in rows)
                if folder(values) != at:
                    finish()
                    at = folder(values)
                    os.makedirs(at, exist_ok=True)
                    writer = pq.ParquetWriter(f"{at}/.{attempt}-{name}", data.schema)
                writer.write_batch(data.slice(start, count))
                start += count
        finish()
        yield pa.RecordBatch.from_pydict({"done": pa.array([True])})

    named = df.withColumns({f: F.col(c).cast("string") for f, c in zip(folders, partition_by)}).drop(*partition_by)
    named.sortWithinPartitions(*folders).mapInArrow(write, "done boolean").count()
    if os.path.isdir(unfinished):
        for top in os.listdir(unfinished):
            os.rename(f"{unfinished}/{top}", f"{root}/{top}")
        os.rmdir(unfinished)
