"""Session settings and the shared working folder.

Results must not depend on the machine's time zone, so the builder pins the
session to UTC. Adaptive query execution re-plans joins and shuffle sizes from
runtime statistics and splits skewed shuffle partitions. Its coalescing floor
is kept small: a partitioned write of a small table that fans out to many
directories is bound by file count, not bytes, and a 1 MB floor would squeeze
it into one task that creates every file in turn.

Jobs that write intermediate tables (staging, checkpoints, stream progress)
place them under the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so runs
never clean up or overwrite each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",  # a value that doesn't fit a declared column fails the load
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dimforge", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the models rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-changeable settings to an existing session."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Folders taken for sessions in local mode that name no checkpoint folder, by application.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a machine-local fallback would lose data
    when an executor goes away, so the call raises. In local mode, where this
    machine is the whole cluster, a session without the setting gets a fresh
    temporary folder of its own.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="run-")
        root = _local_roots[app]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/dimforge/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/dimforge/rdd")
    return spark.sparkContext.getCheckpointDir()
