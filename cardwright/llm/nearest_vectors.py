"""Nearest vectors by inner product, found by collision counting.

Vectors get one more component so that all have the same norm; the largest
inner product is then the smallest distance.  Each block of vectors keeps, for
every random projection, its values in sorted order.  A query opens a window
around its own value in each of them and widens all windows step by step
(virtual rehashing); a vector inside enough windows is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.session import checkpoint_dir
from cardwright.sources.tables import read_table

NEIGHBOURS = 20
PROJECTIONS = 120
# A vector is verified once it lies in this share of the windows; windows grow until this many are.
COLLISION_SHARE = 0.7
VERIFIED_SHARE, VERIFIED_LEAST = 0.15, 1000
FIRST_WIDTH, WIDER = 1.3, 1.05  # of the spread of the projected values
# Vectors whose places are compared at a time; their arrays fit the processor's cache.
CACHED_VECTORS = 1024
# Each block of vectors is copied and indexed once for each block of queries, so those hold many.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 16_384


def _pack(table: pa.Table) -> pa.Table:
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids)
    vectors = table.column("embedding").combine_chunks()
    flat = vectors.flatten().to_numpy().astype("<f8").reshape(len(ids), -1)[order]
    return pa.table({"size": table.column("size")[:1], "grp": table.column("grp")[:1], "ids": [ids[order].astype("<i8").tobytes()], "vectors": [flat.tobytes()]})


class SortedProjections:
    """Index of one block: for each projection, the order of the vectors along it."""

    def __init__(self, vectors: np.ndarray, norm: float) -> None:
        self.vectors = vectors
        n, d = vectors.shape
        self.lines = np.random.default_rng(11).standard_normal((d + 1, PROJECTIONS))
        rest = np.sqrt(np.maximum(norm * norm - (vectors * vectors).sum(axis=1), 0))
        values = np.column_stack([vectors, rest]) @ self.lines
        order = np.argsort(values, axis=0).T
        self.values = np.take_along_axis(values.T, order, axis=1)
        # Place of each vector in each sorted array.
        places = np.empty(order.shape, np.uint16)
        np.put_along_axis(places, order, np.arange(n, dtype=np.uint16)[None, :], axis=1)
        self.places = [np.ascontiguousarray(places[:, i : i + CACHED_VECTORS]) for i in range(0, n, CACHED_VECTORS)]
        self.width = FIRST_WIDTH * float(values.std()) or 1.0

    def candidates(self, queries: np.ndarray, norm: float, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """(query, vectors that collide with it often enough): at least ``least`` vectors, if there are so many."""
        n = len(self.vectors)
        if n <= least:
            yield from ((i, np.arange(n)) for i in range(len(queries)))
            return
        # Scaled to the common norm, which does not change the order of inner products.
        scaled = queries * (norm / np.sqrt((queries * queries).sum(axis=1)))[:, None]
        at = (np.column_stack([scaled, np.zeros(len(scaled))]) @ self.lines).T
        active, width = np.arange(len(queries)), self.width
        while len(active):
            lows, highs = (np.array([np.searchsorted(v, a[active] + w) for v, a in zip(self.values, at)]) for w in (-width, width))
            again = []
            for i, query in enumerate(active.tolist()):
                low, size = lows[:, i, None].astype(np.uint16), (highs[:, i, None] - lows[:, i, None]).astype(np.uint16)
                counts = [np.add.reduce((places - low < size).view(np.uint8), axis=0, dtype=np.uint8) for places in self.places]
                found = np.flatnonzero(np.concatenate(counts) >= np.uint8(COLLISION_SHARE * PROJECTIONS))
                if len(found) >= least:
                    yield query, found
                else:
                    again.append(query)
            active, width = np.array(again, np.int64), width * WIDER


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                norm = row["norm"]
                ids, query_ids = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
                vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"], "<f8").reshape(len(query_ids), -1)
                index = SortedProjections(vectors, norm)
                least = max(VERIFIED_LEAST, k + 1, int(VERIFIED_SHARE * len(ids)))
                out = []
                for i, found in index.candidates(queries, norm, least):
                    query_id, query = query_ids[i], queries[i]
                    found = found[ids[found] != query_id]
                    close = vectors[found] @ query
                    if len(found) > k:  # rounding differs by row in a matrix product, so near ties are summed again alike
                        found = found[close >= np.partition(close, -k)[-k] - 1e-9 * norm * norm]
                    scores = (vectors[found] * query).sum(axis=1)
                    best = np.lexsort((ids[found], -scores))[:k]
                    out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query, nearest first.

    Both tables have ``vec_id`` (unique) and ``embedding`` (array of floats).
    A vector never is its own neighbour.  Null and zero vectors, and vectors
    with a null, NaN or infinite component or without an id, take no part.  Vectors of different
    lengths have no inner product, so each length is searched by itself.  Equal
    scores are ranked by ``vec_id``.  Every query block meets every vector block
    of its length in a task of its own, so memory stays the same however large
    the tables are.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``.
    """
    checkpoint_dir(vectors.sparkSession)
    good = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    both = [t.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(good).withColumn("size", F.size("embedding"))
            for t in (vectors, queries)]
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    blocks = lambda rows: F.ceil(F.count(F.lit(1)) / rows).cast("int")
    lengths = both[0].groupBy("size").agg(F.sqrt(F.max(square)).alias("norm"), blocks(BLOCK_VECTORS).alias("groups")).join(
        both[1].groupBy("size").agg(blocks(BLOCK_QUERIES).alias("query_groups")), "size").toArrow()
    tasks = sum(a * b for a, b in zip(*(lengths.column(c).to_pylist() for c in ("groups", "query_groups"))))
    lengths = F.broadcast(vectors.sparkSession.createDataFrame(lengths))
    stored, asked = (
        table.join(lengths.select("size", groups), "size").withColumn("grp", F.pmod(F.xxhash64("vec_id"), F.col(groups))).drop(groups)
        .groupBy("size", "grp").applyInArrow(_pack, "size int, grp bigint, ids binary, vectors binary")
        for table, groups in zip(both, ("groups", "query_groups")))
    pairs = stored.join(lengths, "size").withColumn("asked", F.explode(F.sequence(F.lit(0), F.col("query_groups") - 1))).join(
        asked.select("size", F.col("grp").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), ["size", "asked"])
    found = pairs.select("norm", "ids", "vectors", "query_ids", "queries").repartition(
        max(1, min(10_000, tasks))).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
