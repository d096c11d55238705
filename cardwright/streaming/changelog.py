"""Keyed change logs written by ``foreachBatch`` sinks.

Each micro-batch writes the rows whose state changed to
``<root>/batch_id=<n>``, overwriting that folder, so a micro-batch replayed
after a restart writes the same rows again instead of adding copies.  The
current table is the row of the greatest batch id per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def current(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """Latest row per key across all written micro-batches."""
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in key and c != "batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("row"))
    return latest.select(*key, *[F.col("row")[c].alias(c) for c in values])
