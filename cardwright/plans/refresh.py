"""Delivery to feed in one job: ingest, migrate, normalize, validate, merge, list, export.

Every delivered record is brought to the canonical layout by its generation
(flat records are migrated, early ones upgraded, raw extraction records
normalized, canonical ones taken as they are), validated against the closed
schema, and the valid records with a usable id are applied to the current
inventory, the last delivery of an id winning.  Listings are built from the
refreshed inventory and the decision feed, and the upload feed is returned.
The plan is a handful of keyed shuffles; the parsed and the canonical records
are checkpointed to the shared folder because several branches read them.
Nothing is collected on the driver except the small lookup lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions import json as J
from cardwright.functions.text import ustrip
from cardwright.operators import listings, merge, migrate_early, migrate_flat, normalize, validate
from cardwright.session import checkpoint_dir, configure
from cardwright.sources import batches, snapshots
from cardwright.sources.tables import read_table

KEY = ["file_name", "record_no"]

# Batches of any generation; backups, archived copies and unfinished files are not taken in.
ACCEPTED_FILE = r"^batch[0-9]{4}(_raw|_legacy)?\.json$"


def canonical_records(records: DataFrame, insert_sets: DataFrame, position_terms: DataFrame) -> DataFrame:
    """Every readable record in the canonical layout: (file_name, record_no, doc)."""
    flat = migrate_flat.migrate_flat_batches(migrate_flat.flat_records(records), insert_sets, position_terms)
    early = migrate_early.migrate_early_canonical_batches(migrate_early.early_records(records))
    raw = normalize.normalize_extraction_batches(normalize.normalizable_records(records), insert_sets,
                                                 position_terms)
    as_is = records.where(
        (F.col("status") == "ok") & (F.col("generation") == "canonical") & ~F.col("file_name").contains("_raw")
    ).select(*KEY, "doc")
    rewritten = flat.select(*KEY, "record").unionByName(early).unionByName(raw)
    return batches.with_parsed(rewritten, "record", "doc").select(*KEY, "doc").unionByName(as_is)


def refreshed_inventory(inventory: DataFrame, canonical: DataFrame) -> DataFrame:
    """Inventory with valid canonical records applied; later (file, position) wins per id."""
    docs = canonical.withColumn("status", F.lit("ok"))
    value = J.get(F.col("doc"), "item_id")
    valid = docs.where(J.is_string(value) & (ustrip(J.as_string(value)) != "") & validate.is_valid(docs.sparkSession))
    candidates = valid.select(
        *merge.typed_record(F.col("doc")),
        F.col("file_name").alias("source_file"),
        F.col("record_no").alias("source_record_no"),
        F.struct(F.lit(1).alias("p"), F.col("file_name").alias("f"), F.col("record_no").alias("r")).alias("__priority"),
    )
    carried = inventory.select(
        *merge.INVENTORY_COLUMNS,
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("source_record_no"),
        F.struct(F.lit(0).alias("p"), F.lit("").alias("f"), F.lit(0).cast("bigint").alias("r")).alias("__priority"),
    )
    return merge.fold_latest(carried.unionByName(candidates))


def rejected_records(records: DataFrame, canonical: DataFrame) -> DataFrame:
    """Delivered records that the refresh leaves out, each with the first reason: where it could not go on."""
    value = J.get(F.col("doc"), "item_id")
    named = J.is_string(value) & (ustrip(J.as_string(value)) != "")
    found = canonical.select(*KEY, F.when(~F.coalesce(named, F.lit(False)), F.lit("missing_id")).when(~validate.is_valid(records.sparkSession), F.lit("schema")).otherwise(F.lit("")).alias("found"))
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(F.coalesce("found", F.lit("structure")))
    return records.join(found, KEY, "left").select(*KEY, reason.alias("reason"), "body").where("reason <> ''")


def refresh_catalogue_end_to_end(spark: SparkSession, data_dir: str, base: str = listings.DEFAULT_IMAGE_BASE,
                                 feed_root: str | None = None, quarantine_root: str | None = None) -> DataFrame:
    """The upload feed of the inventory refreshed from every delivered record.

    With ``feed_root`` the feed is written there too, and with
    ``quarantine_root`` the records left out of it, with their reason.
    """
    configure(spark)
    checkpoint_dir(spark)
    raw = read_table(spark, data_dir, "raw_records")
    # Parsed records feed four rewrites and canonical records feed validation
    # and the merge: both are written once to the shared checkpoint folder so
    # neither is recomputed, and a lost executor does not replay the parse.
    records = batches.parsed_records(raw.where(F.col("file_name").rlike(ACCEPTED_FILE))).checkpoint()
    canonical = canonical_records(records, read_table(spark, data_dir, "insert_sets"),
                                  read_table(spark, data_dir, "position_terms")).checkpoint()
    inventory = refreshed_inventory(read_table(spark, data_dir, "card_inventory"), canonical)
    inventory = inventory.select(*merge.INVENTORY_COLUMNS)
    feed = listings.export_upload_feed(inventory, read_table(spark, data_dir, "price_approvals"), base)
    if quarantine_root:
        snapshots.write_snapshot(rejected_records(records, canonical), quarantine_root)
    if feed_root:
        listings.write_upload_feed(feed, feed_root)
    return feed
