"""Session settings and the shared working folder of sync runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="martsync-"))
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's landing tables, logs and checkpoints."""
    return f"{checkpoint_root(spark)}/martsync-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a table in the shared working folder and reads it back.

    What follows starts from the table: it isn't computed twice, and a lost
    executor costs no earlier work.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
