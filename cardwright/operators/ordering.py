"""Sorted ranges: order over a whole table without a single-task sort.

A table is split into ranges of its sort key, so that each range holds a
similar number of rows and a key with very many rows spans several ranges.
Work on neighbouring rows is done inside each range; what passes from one
range into the next is a table of a few rows per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.session import stored

RANGE = "range_no"


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` plus ``range_no``: rows of a lower range sort before those of a higher one.

    The rows are stored, because the ranges come from a sample and would differ in another run.
    """
    return stored(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()))


def with_position(df: DataFrame, *order: str, out: str = "position") -> DataFrame:
    """``df`` plus the 1-based rank of each row in the order of the whole table; equal rows share a rank."""
    ranged = in_ranges(df, *order)
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(RANGE).agg(F.count(F.lit(1)).alias("rows")).select(
        RANGE, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset_rows"))
    place = F.rank().over(Window.partitionBy(RANGE).orderBy(*order))
    return ranged.join(F.broadcast(offsets), RANGE).withColumn(out, place + F.col("offset_rows")).drop(RANGE, "offset_rows")
