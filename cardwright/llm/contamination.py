"""Benchmark passages inside documents, by Wu-Manber multi-pattern search over words.

A pattern is a window of 13 consecutive words of a benchmark item, or a shorter
item as a whole.  A shift table over pairs of words tells how far the next
possible end of a pattern is, so most words of clean text are never looked at;
where the shift is zero, the window's hash selects a pattern and its words are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.text_arrays import U, mix, text_blocks, words
from cardwright.sources.tables import read_table

WINDOW_WORDS = 13
# Patterns searched in one pass over the documents; a larger benchmark takes more passes.
PATTERNS_PER_PASS = 200_000
# A document is contaminated if at least one word in 20 lies in a benchmark window.
LEAST_SHARE = 20
_SHIFT_BITS = 20
_LANE = 512


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of a benchmark item: its words' hashes."""
    for batch in batches:
        items, windows = [], []
        for row, end, data, offsets in text_blocks(batch.column(1)):
            owner, _, hashes = words(data, offsets)
            edges = np.searchsorted(owner, np.arange(end - row + 1))
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                for at in range(a, max(a + 1, b - WINDOW_WORDS + 1) if b > a else a):
                    items.append(row + i)
                    windows.append(hashes[at : min(b, at + WINDOW_WORDS)].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(items, pa.int64())), pa.array(windows, pa.list_(pa.int64()))], ["item_id", "window"])


def _window_hash(columns: list[np.ndarray]) -> np.ndarray:
    total = np.full(len(columns[0]), len(columns), U)
    for c in columns:
        total = total * U(0x9E3779B97F4A7C15) + c
    return mix(total)


class PatternSet:
    """Shift table and window buckets for patterns of one length."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.length = m = patterns.shape[1]
        self.block = min(2, m)
        keys = _window_hash(list(patterns.T))
        order = np.argsort(keys)
        self.keys, self.patterns, self.order = keys[order], patterns[order], order
        self.shift = np.full(1 << _SHIFT_BITS, m - self.block + 1, np.uint8)
        for end in range(self.block, m + 1):
            np.minimum.at(self.shift, self._block_hash(patterns[:, end - self.block : end].T), m - end)

    def _block_hash(self, columns: np.ndarray) -> np.ndarray:
        return (_window_hash(list(columns)) >> U(64 - _SHIFT_BITS)).astype(np.int64)

    def find(self, owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence inside one text."""
        n, m = len(hashes), self.length
        if n < m:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # Lanes of words are searched side by side; each jumps by its own shifts.
        at = np.arange(m - 1, n, _LANE)
        stop = np.minimum(at + _LANE, n)
        stops = []
        while len(at):
            shift = self.shift[self._block_hash(np.stack([hashes[at - j] for j in range(self.block - 1, -1, -1)]))]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        start = np.sort(np.concatenate(stops)) - m + 1
        start = start[owner[start] == owner[start + m - 1]]
        keys = _window_hash([hashes[start + j] for j in range(m)])
        slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[slot] == keys
        for j in range(m):
            hit &= self.patterns[slot, j] == hashes[start + j]
        return start[hit], self.order[slot[hit]]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """Per document: ``n_words``, the positions of words inside benchmark windows, and the items found.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``.  Null texts have no words; items without words match
    nothing; items that share a window are all found.  An item without id still
    marks words but is not listed.
    """
    windows = benchmark.select("item_id", "text").mapInArrow(_window_rows, "item_id bigint, window array<bigint>").groupBy(
        "window").agg(F.array_sort(F.collect_set("item_id")).alias("items")).withColumn("key", F.xxhash64("window")).checkpoint()
    passes = max(1, -(-windows.count() // patterns_per_pass))
    found = None
    for i in range(passes):
        part = windows.where(F.pmod("key", F.lit(passes)) == i).select("window", "items").collect()
        hits = _search(documents, [r[0] for r in part], [r[1] for r in part])
        found = hits if found is None else found.unionByName(hits)
    if passes == 1:
        return found
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit_words", "items")]
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *merged)


def _search(documents: DataFrame, windows: list[list[int]], items: list[list[int]]) -> DataFrame:
    by_length: dict[int, list[int]] = {}
    for i, w in enumerate(windows):
        by_length.setdefault(len(w), []).append(i)
    sets = [(PatternSet(np.array([windows[i] for i in ids], np.int64).view(U)), np.array(ids)) for ids in by_length.values()]
    shared = documents.sparkSession.sparkContext.broadcast((sets, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, items = shared.value
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                owner, _, hashes = words(data, offsets)
                n = end - row
                edges = np.searchsorted(owner, np.arange(n + 1))
                hit, listed = np.zeros(len(hashes) + 1, np.int64), [set() for _ in range(n)]
                for patterns, ids in sets:
                    start, which = patterns.find(owner, hashes)
                    np.add.at(hit, start, 1)
                    np.add.at(hit, start + patterns.length, -1)
                    for doc, window in set(zip(owner[start].tolist(), ids[which].tolist())):
                        listed[doc].update(items[window])
                at = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
                doc = owner[at]
                places = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)), pa.array(at - edges[doc]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(np.diff(edges)), places,
                     pa.array([sorted(x) for x in listed], pa.list_(pa.int64()))],
                    ["doc_id", "n_words", "hit_words", "items"])

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, n_words bigint, hit_words array<bigint>, items array<bigint>")


def _contaminated() -> Column:
    n_hit = F.size("hit_words")
    return (n_hit > 0) & (LEAST_SHARE * n_hit >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), _contaminated().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those in which benchmark windows cover a twentieth of the words or more."""
    hits = benchmark_hits(documents, benchmark).where(_contaminated()).select("doc_id")
    return documents.join(hits, "doc_id", "left_anti")
