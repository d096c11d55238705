"""Proposes which unpaired front and back scans belong together, the closest in time first.

Taking the closest pair of all again and again is the same as taking, in every
round, all pairs whose two scans each prefer the other.  Such a pair never has
to wait for any other, so each round settles many at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.operators.scans import latest_sides
from cardwright.session import stored

WINDOW = "1 day"


def open_scans(scans: DataFrame) -> DataFrame:
    """Front scans without a back and back scans without a front: ``is_front``, ``at`` (microseconds), ``scan_id`` and ``file_name``."""
    scan = F.coalesce("f", "b")
    return latest_sides(scans).where("f is null or b is null").select(
        F.col("f").isNotNull().alias("is_front"), F.unix_micros(scan["scanned_at"]).alias("at"), scan["scan_id"].alias("scan_id"), scan["file_name"].alias("file_name"))


def _preferred(left: DataFrame, window: int) -> DataFrame:
    """For each scan the closest one of the other side within ``window``: (is_front, scan_id, other_id, gap).

    Of scans of one side at the same instant only that with the least id is
    offered; the others have their turn once it is taken.  Time is cut into
    cells as long as the window, and each scan is offered in its own cell and both neighbours.
    """
    first = left.groupBy("is_front", "at").agg(F.min("scan_id").alias("scan_id"))
    cell = F.floor(F.col("at") / window)
    shown = first.withColumn("shift", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("cell", cell + F.col("shift"))
    in_cell = Window.partitionBy("cell").orderBy("at", "is_front")
    up_to, from_here = in_cell.rowsBetween(Window.unboundedPreceding, 0), in_cell.rowsBetween(0, Window.unboundedFollowing)

    def nearest(side: bool) -> Column:
        offered = F.when(F.col("is_front") == side, F.struct("at", "scan_id"))
        return F.array(F.last(offered, ignorenulls=True).over(up_to), F.first(offered, ignorenulls=True).over(from_here))

    near = shown.withColumns({"fronts": nearest(True), "backs": nearest(False)}).where("shift = 0")
    gaps = F.transform(F.array_compact(F.when(F.col("is_front"), F.col("backs")).otherwise(F.col("fronts"))),
                       lambda o: F.struct(F.abs(o["at"] - F.col("at")).alias("gap"), o["scan_id"].alias("other_id")))
    return near.select("is_front", "scan_id", F.array_min(gaps).alias("best")).where(F.col("best.gap") <= window).select("is_front", "scan_id", "best.other_id", "best.gap")


def match_scans(scans: DataFrame, window: str = WINDOW) -> tuple[DataFrame, DataFrame]:
    """(front_scan_id, back_scan_id, gap_us) of all proposals, and the open scans left without one."""
    micros = scans.sparkSession.range(1).select(F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"interval {window}"))).first()[0]
    left, pairs = stored(open_scans(scans)), None
    while True:
        preferred = stored(_preferred(left, micros))
        fronts = preferred.where("is_front").select(F.col("scan_id").alias("front_scan_id"), F.col("other_id").alias("back_scan_id"), F.col("gap").alias("gap_us"))
        backs = preferred.where("not is_front").select(F.col("other_id").alias("front_scan_id"), F.col("scan_id").alias("back_scan_id"))
        found = stored(fronts.join(backs, ["front_scan_id", "back_scan_id"], "left_semi"))
        if pairs is not None and found.isEmpty():
            return pairs, left
        pairs = found if pairs is None else pairs.unionByName(found)
        taken = found.select(F.lit(True).alias("is_front"), F.col("front_scan_id").alias("scan_id")).union(found.select(F.lit(False), "back_scan_id"))
        left = stored(left.join(taken, ["is_front", "scan_id"], "left_anti").select("is_front", "at", "scan_id", "file_name"))


def propose_scan_partners(scans: DataFrame, window: str = WINDOW) -> DataFrame:
    """Front and back scans that may belong together, each used once, for an editor to confirm."""
    pairs, _ = match_scans(scans, window)
    name = lambda side, is_front: open_scans(scans).where(F.col("is_front") == is_front).select(F.col("scan_id").alias(f"{side}_scan_id"), F.col("file_name").alias(f"{side}_file"))
    return pairs.join(name("front", True), "front_scan_id").join(name("back", False), "back_scan_id").select(
        "front_scan_id", "front_file", "back_scan_id", "back_file", "gap_us")


def scans_without_proposal(scans: DataFrame, window: str = WINDOW) -> DataFrame:
    """Open scans for which no partner could be proposed."""
    return match_scans(scans, window)[1].select("scan_id", "file_name", F.when(F.col("is_front"), F.lit("front")).otherwise(F.lit("back")).alias("side"))
