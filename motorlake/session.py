"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that must cut lineage or stage data write below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is read from the session and
is expected to be on shared storage; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "motorlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs are tuned for.

    AQE stays on so that joins can switch to broadcast at runtime, skewed
    shuffle partitions are split and small partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session that names none gets one below its warehouse folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir() or found
    if not found:
        # The warehouse is the other folder that all executors share.
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/motorlake-{purpose}-{uuid.uuid4().hex}"
