"""Approved listings and their value at the end of every month.

The last decision of an item in a month holds until the next month with one.
Only the changes are summed up by sport and month; running totals over them
give the state at every month's end, so the work doesn't grow with the months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.operators.listings import DECISIVE_STATUSES, strip_key

MEASURES = ["listings", "priced", "asking_total"]


def report_listing_value(inventory: DataFrame, approvals: DataFrame) -> DataFrame:
    """Approved listings, those with a price, and what they ask in total, by month and sport.

    Decisions count from when they were made, not from when they arrived, so a
    late one corrects the months in between.
    """
    month = F.trunc("decided_at", "month")
    last_month = approvals.agg(F.max(month)).first()[0]
    decided = approvals.where(F.col("status").isin(*DECISIVE_STATUSES)).groupBy(strip_key(F.col("item_id")).alias("key"), month.alias("month")).agg(
        F.max(F.struct("decided_at", "approval_id", "status", "approved_price")).alias("last"))
    approved = F.col("last.status") == "approved"
    price = F.when(approved, F.coalesce("last.approved_price", F.lit(0))).otherwise(F.lit(0)).cast("decimal(20,2)")
    states = decided.select("key", "month", approved.cast("bigint").alias("listings"), (price != 0).cast("bigint").alias("priced"), price.alias("asking_total"))
    by_month = Window.partitionBy("key").orderBy("month")
    changes = states.select("key", "month", *[(F.col(m) - F.coalesce(F.lag(m).over(by_month), F.lit(0))).alias(m) for m in MEASURES])

    items = inventory.groupBy(strip_key(F.col("item_id")).alias("key"), F.col("entity.sport").alias("sport")).agg(F.count(F.lit(1)).alias("items"))
    by_sport = Window.partitionBy("sport").orderBy("month")
    totals = changes.join(items, "key").groupBy("sport", "month").agg(*[F.sum(F.col(m) * F.col("items")).alias(m) for m in MEASURES])
    running = totals.select("sport", "month", F.add_months(F.lead("month").over(by_sport), -1).alias("until"), *[F.sum(m).over(by_sport).alias(m) for m in MEASURES])
    every = F.sequence("month", F.coalesce("until", F.lit(last_month).cast("date")), F.expr("interval 1 month"))
    return running.where("listings > 0").select(
        F.explode(every).alias("month"), "sport", "listings", "priced", F.col("asking_total").cast("decimal(20,2)").alias("asking_total"))
