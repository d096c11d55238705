"""Scan files: pairing fronts and backs by stem, and image coverage of the inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.operators.listings import webp_name

FRONT_SUFFIX = "_a"
BACK_SUFFIX = "_b"


def scan_stem(file_name: Column) -> Column:
    """File name without its extension (from the last '.' on)."""
    return F.when(file_name.contains("."), F.regexp_replace(file_name, r"\.[^.]*$", "")).otherwise(file_name)


def with_sides(scans: DataFrame) -> DataFrame:
    """Adds ``side`` (front, back or null) and ``item_stem`` (the stem without its side suffix)."""
    stem = scan_stem(F.col("file_name"))
    side = F.when(stem.endswith(FRONT_SUFFIX), F.lit("front")).when(stem.endswith(BACK_SUFFIX), F.lit("back"))
    item_stem = F.when(side.isNotNull(), F.regexp_replace(stem, "_[ab]$", ""))
    return scans.withColumn("side", side).withColumn("item_stem", item_stem)


def latest_sides(scans: DataFrame) -> DataFrame:
    """Per item stem its latest front ``f`` and back ``b`` (ties by greatest scan id), each null if missing."""
    sided = with_sides(scans).where(F.col("side").isNotNull())

    def latest(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct("scanned_at", "scan_id", "file_name")))

    return sided.groupBy("item_stem").agg(latest("front").alias("f"), latest("back").alias("b"))


def pair_scan_images(scans: DataFrame) -> DataFrame:
    """One row per item stem: its latest front and back scan."""
    return latest_sides(scans).select(
        "item_stem",
        F.col("f.file_name").alias("front_file"),
        F.col("f.scan_id").alias("front_scan_id"),
        F.col("b.file_name").alias("back_file"),
        F.col("b.scan_id").alias("back_scan_id"),
    )


def scans_without_side(scans: DataFrame) -> DataFrame:
    """Scan rows whose stem ends with neither side suffix; they are not paired."""
    return with_sides(scans).where(F.col("side").isNull()).drop("side", "item_stem")


def scan_coverage_report(inventory: DataFrame, scans: DataFrame) -> DataFrame:
    """Items whose recorded front or back image file was never scanned with content."""
    expected = inventory.select(
        "item_id",
        F.explode(F.array(
            F.struct(F.lit(0).alias("o"), F.lit("front").alias("side"), F.col("images.front.filename").alias("f")),
            F.struct(F.lit(1).alias("o"), F.lit("back").alias("side"), F.col("images.back.filename").alias("f")),
        )).alias("e"),
    ).where(F.col("e.f").isNotNull() & (F.col("e.f") != ""))
    covered = scans.where(F.col("byte_size") > 0).select(F.col("file_name").alias("f")).distinct()
    uncovered = expected.join(covered, expected["e.f"] == covered["f"], "left_anti")
    return uncovered.groupBy("item_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("e.o", "e.side"))), lambda x: x["side"]).alias("missing")
    )


def plan_picture_uploads(inventory: DataFrame, scans: DataFrame, base: str) -> DataFrame:
    """The scan to publish under each picture URL that listings use.

    ``status`` is 'ready', 'missing' (no scan with content has that file name)
    or 'conflict' (different files would replace each other under one URL).
    """
    names = F.filter(F.array("images.front.filename", "images.back.filename"), lambda n: n != "")
    needed = inventory.select("item_id", F.explode(names).alias("name")).select(
        "item_id", "name", F.concat(F.lit(base.rstrip("/") + "/"), webp_name(F.col("name"))).alias("picture_url"))
    urls = needed.groupBy("picture_url").agg(
        F.count_distinct("item_id").alias("items"), F.array_sort(F.collect_set("name")).alias("file_names"))
    usable = scans.where("byte_size > 0").groupBy(F.col("file_name").alias("only")).agg(
        F.max(F.struct("scanned_at", "scan_id", "folder")).alias("scan"))
    status = F.when(F.size("file_names") > 1, F.lit("conflict")).when(F.col("scan").isNull(), F.lit("missing")).otherwise(F.lit("ready"))
    return (
        urls.withColumn("only", F.when(F.size("file_names") == 1, F.col("file_names")[0])).join(usable, "only", "left")
        .select("picture_url", "items", "file_names", status.alias("status"), "scan.scan_id", "scan.folder")
    )


# Reference SQL (DuckDB, tables registered as views) for pairing and coverage.
PAIR_SCAN_IMAGES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN regexp_replace(file_name, '\\.[^.]*$', '') ELSE file_name END AS stem
  FROM scan_images),
t AS (
  SELECT *, CASE WHEN suffix(stem, '_a') THEN 'front' WHEN suffix(stem, '_b') THEN 'back' END AS side,
         stem[1:length(stem) - 2] AS item_stem FROM s)
SELECT item_stem,
       arg_max(file_name, (scanned_at, scan_id)) FILTER (WHERE side = 'front') AS front_file,
       arg_max(scan_id, (scanned_at, scan_id)) FILTER (WHERE side = 'front') AS front_scan_id,
       arg_max(file_name, (scanned_at, scan_id)) FILTER (WHERE side = 'back') AS back_file,
       arg_max(scan_id, (scanned_at, scan_id)) FILTER (WHERE side = 'back') AS back_scan_id
FROM t WHERE side IS NOT NULL GROUP BY item_stem
"""

SCAN_COVERAGE_REPORT_SQL = """
WITH covered AS (SELECT DISTINCT file_name FROM scan_images WHERE byte_size > 0),
e AS (
  SELECT item_id, 0 AS o, 'front' AS side, images.front.filename AS f FROM card_inventory
  UNION ALL SELECT item_id, 1, 'back', images.back.filename FROM card_inventory)
SELECT item_id, list(side ORDER BY o) AS missing FROM e
WHERE f IS NOT NULL AND f <> '' AND f NOT IN (SELECT file_name FROM covered)
GROUP BY item_id
"""
