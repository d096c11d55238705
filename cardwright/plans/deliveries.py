"""Keeps an inventory up to date by merging only what was delivered since the last run.

Below its folder the inventory keeps, for every batch file merged so far, the
last copy of each record and the valid cards among them.  A run folds new
deliveries into the files that they touch.  Items are then decided anew only
where such a file names or named them, among all that still stands for them:
the inventory as first given and the cards of all files.  So a corrected record no
longer counts, and what it had replaced comes back.

The last copy of a record does not depend on the order in which deliveries are
folded in, and folding one in again changes nothing.  A run that finds that
another one has published first therefore repeats its work on top of that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators import merge
from cardwright.session import stored
from cardwright.sources import batches, versions

# Once the current records lie in this many folders, a run gathers them in one.
GATHER_FOLDERS = 50


def _current(spark: SparkSession, root: str, kind: str, files: DataFrame, file_column: str) -> DataFrame | None:
    """Rows of ``kind`` that the given files have now; None without any file."""
    folders = [row["folder"] for row in files.select("folder").distinct().collect()]
    if not folders:
        return None
    rows = spark.read.parquet(*(f"{root}/{folder}/{kind}" for folder in folders))
    return rows.join(files.select(F.col("file_name").alias(file_column), "folder"), [file_column, "folder"], "left_semi")


def _merged(inventory: DataFrame, deliveries: DataFrame, root: str, last: str | None) -> str:
    """Writes the next state of the inventory, based on folder ``last``; returns its folder."""
    spark, folder = inventory.sparkSession, uuid.uuid4().hex
    here = f"{root}/{folder}"
    files = spark.read.parquet(f"{root}/{last}/files") if last else spark.createDataFrame([], "file_name string, folder string, state string")
    touched = deliveries.select("file_name").distinct()
    if files.select("folder").distinct().count() > GATHER_FOLDERS:
        touched = touched.union(files.select("file_name")).distinct()
    touched = stored(touched)
    known, others = stored(files.join(touched, "file_name", "left_semi")), files.join(touched, "file_name", "left_anti")

    rows = deliveries.where("record_no is not null").select("file_name", "record_no", "delivered_at", "body", F.lit(False).alias("merged"))
    merged = _current(spark, root, "records", known, "file_name")
    if merged is not None:
        rows = rows.unionByName(merged.select("file_name", "record_no", "delivered_at", "body", F.lit(True).alias("merged")))
    text = F.struct("body")  # tells a null body from no record
    rows.groupBy("file_name", "record_no").agg(
        F.max(F.struct("delivered_at", "body")).alias("last"), F.max(F.when(F.col("merged"), text)).alias("was")
    ).select("file_name", "record_no", "last.*", (F.col("was").isNull() | ~F.col("was.body").eqNullSafe(F.col("last.body"))).alias("changed"),
             F.lit(folder).alias("folder")).write.parquet(f"{here}/records")
    records = spark.read.parquet(f"{here}/records")
    merge.upsert_candidates(batches.parsed_records(records)).withColumn("folder", F.lit(folder)).write.parquet(f"{here}/cards")
    cards = spark.read.parquet(f"{here}/cards")

    replaced, standing = (_current(spark, root, "cards", part, "source_file") for part in (known, others))
    decided = cards.select("item_id") if replaced is None else cards.select("item_id").union(replaced.select("item_id"))
    decided = stored(decided.distinct())
    claims = merge.carried_items(inventory).unionByName(cards.drop("folder"))
    if standing is not None:
        claims = claims.unionByName(standing.drop("folder"))
    before = spark.read.parquet(f"{root}/{last}/inventory") if last else merge.carried_items(inventory).drop("__priority")
    before.join(decided, "item_id", "left_anti").unionByName(
        merge.fold_latest(claims.join(decided, "item_id", "left_semi"))).write.parquet(f"{here}/inventory")

    changes = records.groupBy("file_name").agg(F.bool_or("changed").alias("changed"))
    state = F.when(F.col("was_here").isNull(), F.lit("new")).when(F.col("changed"), F.lit("changed")).otherwise(F.lit("unchanged"))
    touched.join(changes, "file_name", "left").join(known.select("file_name", F.lit(True).alias("was_here")), "file_name", "left").select(
        "file_name", F.lit(folder).alias("folder"), state.alias("state")
    ).unionByName(others.withColumn("state", F.lit("unchanged"))).write.parquet(f"{here}/files")
    return folder


def merge_deliveries(inventory: DataFrame, deliveries: DataFrame, root: str) -> str:
    """Folds newly delivered rows into the inventory kept below ``root`` and returns its new folder.

    ``inventory`` is what stood before the first run and must be the same in
    every run.  ``deliveries`` holds the rows since the last run; rows merged
    before do no harm.  Only files that a merge picks up count.  Readers see the
    result once it is complete, and of two runs at the same time neither loses anything.
    """
    spark, root = inventory.sparkSession, root.rstrip("/")
    new = deliveries.where(F.col("file_name").rlike(batches.MERGEABLE_FILE))
    while True:
        number, last = versions.latest(spark, root)
        folder = _merged(inventory, new, root, last)
        if versions.publish(spark, root, number + 1, folder):
            return f"{root}/{folder}"


def current_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory after the last complete run."""
    return spark.read.parquet(f"{root}/{versions.latest(spark, root)[1]}/inventory")


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """Every merged file, whether the last run found it new, changed or unchanged, and how many items come from it."""
    files = spark.read.parquet(f"{root}/{versions.latest(spark, root)[1]}/files")
    items = current_inventory(spark, root).groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("items"))
    return files.join(items, "file_name", "left").select("file_name", "state", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))
