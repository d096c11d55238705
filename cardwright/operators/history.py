"""Versions of every card record over time, so the catalogue can be read as of any moment.

Deliveries are put in order of item and time in sorted ranges.  A delivery
that differs from the one before it starts a version.  The last delivery of each
range is carried into the next one, and so are the number of versions of an item
that spans ranges and the start of its next version.  An item delivered very
often is therefore spread over many tasks.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions import json as J
from cardwright.functions.text import is_blank
from cardwright.operators.ordering import RANGE, in_ranges
from cardwright.operators.validate import is_valid
from cardwright.sources.batches import MERGEABLE_FILE, STATUS_OK, body_status, with_parsed


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """One row per item and moment of delivery: the last valid record of mergeable files.

    ``content`` is a digest of the record as a JSON value, equal whatever its key order, spacing and escapes.
    """
    rows = with_parsed(raw.where(F.col("file_name").rlike(MERGEABLE_FILE) & F.col("record_no").isNotNull()))
    item_id = J.as_string(J.get(F.col("doc"), "item_id"))
    valid = rows.where((body_status(F.col("body"), F.col("doc")) == STATUS_OK) & ~is_blank(item_id) & is_valid(raw.sparkSession))
    last = F.max(F.struct("file_name", "record_no", "body", F.sha2(F.to_json("doc"), 256).alias("content")))
    return valid.groupBy(item_id.alias("item_id"), "delivered_at").agg(last.alias("last")).select("item_id", "delivered_at", "last.*")


def build_item_history(raw: DataFrame) -> DataFrame:
    """Every version of each item with the time it held; ``valid_to`` is null for the current one.

    Delivering the same content again adds no version, and neither do repeated rows.
    """
    rows = in_ranges(valid_deliveries(raw), "item_id", "delivered_at")
    delivery = F.struct("item_id", "delivered_at", "content")
    edges = rows.groupBy(RANGE).agg(F.min("item_id").alias("first_id"), F.max(delivery).alias("last"))
    carried = edges.select(RANGE, "first_id", F.lag("last").over(Window.orderBy(RANGE)).alias("carried"))

    in_order = Window.partitionBy(RANGE).orderBy("item_id", "delivered_at")
    before = F.coalesce(F.lag(delivery).over(in_order), F.col("carried"))
    starts = rows.join(F.broadcast(carried.drop("first_id")), RANGE).withColumn("before", before).where(
        F.col("before").isNull() | (F.col("before.item_id") != F.col("item_id")) | (F.col("before.content") != F.col("content")))

    # Items that go on from one range into the next: at most one for each range.
    spanning = carried.where(F.col("first_id") == F.col("carried.item_id")).select(F.col("first_id").alias("item_id")).distinct()
    by_range = Window.partitionBy("item_id").orderBy(RANGE)
    parts = starts.join(F.broadcast(spanning), "item_id", "left_semi").groupBy("item_id", RANGE).agg(
        F.count(F.lit(1)).alias("versions"), F.min("delivered_at").alias("starts_at")
    ).select("item_id", RANGE, F.sum("versions").over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
             F.lead("starts_at").over(by_range).alias("continues_at"))

    of_item = Window.partitionBy(RANGE, "item_id").orderBy("delivered_at")
    return starts.join(F.broadcast(parts), ["item_id", RANGE], "left").select(
        "item_id",
        (F.row_number().over(of_item) + F.coalesce("earlier", F.lit(0))).cast("bigint").alias("version"),
        F.col("delivered_at").alias("valid_from"),
        F.coalesce(F.lead("delivered_at").over(of_item), F.col("continues_at")).alias("valid_to"),
        "file_name", "record_no", "body",
    )


def as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The version of each item that held at ``moment``."""
    return history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
