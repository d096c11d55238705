"""Session settings the pipeline relies on.

``configure`` sets only what the jobs need for correct results (duplicate JSON
keys resolve to the last value, UTC timestamps) plus adaptive execution; it
never overrides cluster sizing that is already set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED = {
    # A JSON object that repeats a key keeps its last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

PREFERRED = {
    # Record rewrites are large expressions; keep rendered plan text bounded.
    "spark.sql.maxPlanStringLength": "200000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session."""
    for key, value in REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and written intermediate tables.

    Taken from ``spark.checkpoint.dir``, which the cluster names.  Only a
    single-machine session (master ``local``) with no setting gets a fresh
    scratch folder; on a cluster a missing setting is an error rather than a
    silent fall-back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="cardwright-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Cuts the lineage like a checkpoint does, but by columns and compressed,
    which takes a fraction of the space for long tables of numbers.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
