"""Loading the catalogue tables and sizing lookups before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup lists (insert sets, position phrases, vocabulary) are configuration:
# they are broadcast only after their row count is checked against this bound.
LOOKUP_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One catalogue table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows.

    Larger inputs are returned unmarked, so the join falls back to a shuffle
    join that adaptive execution may still convert at run time.
    """
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df
