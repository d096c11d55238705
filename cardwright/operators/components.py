"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every id that some link names; the component is its least id.

    Links are rewired into stars around ever smaller ids (alternating large
    and small stars), so a chain of n ids needs about log n rounds, and there
    is no limit on rounds.  A round is two keyed aggregations; its result is
    stored, so plans stay short and lost executors cost one round.
    Null ids and links from an id to itself only name the id.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    edges = stored(_downward(pairs))
    before = _print(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)))
        now = _print(edges)
        if now == before:
            break
        before = now
    leaves = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    # An id that is the least of its component, or has only a link to itself, is on no edge's upper end.
    roots = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct().join(leaves, "id", "left_anti")
    return leaves.unionByName(roots.select("id", F.col("id").alias("component")))


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links written from the larger to the smaller id."""
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of an id to the least of the id and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u", "left").select(
        F.col("w").alias("u"), F.coalesce("least", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links an id and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    joined = edges.join(least, "u")
    return _downward(joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")))


def _print(edges: DataFrame) -> tuple:
    """Number of links and an order-free fingerprint, to see whether a round changed anything."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
