"""Compresses vectors to short codes: one codebook index for each part of a vector.

Codebooks are fitted by repeated assignment and averaging over all vectors.
The nearest entry is found by slicing: every dimension keeps its entries'
coordinates in sorted order, with a bit mask of the entries before each place.
The distance to some entry is the first radius; in each dimension it selects a
range of places, whose two prefix masks give the entries inside.  Only entries
left after ANDing the masks of all dimensions can be nearer, so comparing just
those is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.vector_arrays import integer_matrices, scaled_vectors
from cardwright.session import stored
from cardwright.sources.tables import bounded_broadcast, read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096.0
# Squared distances between integers up to this bound fit 64 bits for vectors of 127 components.
LARGEST = 1 << 27
MASK_BITS = 64


class Slices:
    """Up to 64 codebook entries, indexed by the sorted coordinates of each dimension."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.places = np.take_along_axis(entries.T, self.order, axis=1)
        self.before = np.zeros((entries.shape[1], len(entries) + 1), np.uint64)
        np.bitwise_or.accumulate(np.uint64(1) << self.order.astype(np.uint64), axis=1, out=self.before[:, 1:])
        self.widest = int(np.argmax(self.places[:, -1] - self.places[:, 0]))

    def some_entry(self, x: np.ndarray) -> np.ndarray:
        """An entry close to each vector in the dimension where the entries differ most."""
        at = np.searchsorted(self.places[self.widest], x[:, self.widest])
        return self.order[self.widest][np.minimum(at, len(self.entries) - 1)]

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries that differ from each vector by at most ``radius`` in every dimension."""
        masks = np.full(len(x), ~np.uint64(0))
        for places, before, values in zip(self.places, self.before, x.T):
            low, high = np.searchsorted(places, values - radius), np.searchsorted(places, values + radius, "right")
            masks &= before[high] ^ before[low]
        return masks


def nearest_entries(entries: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each vector, ties to the lower index, and the squared distance."""
    if not x.shape[1]:
        return np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    blocks = [(first, Slices(entries[first : first + MASK_BITS])) for first in range(0, len(entries), MASK_BITS)]
    index = blocks[0][1].some_entry(x)
    distance = np.square(x - entries[index]).sum(axis=1)
    for first, block in blocks:
        masks = block.within(x, np.sqrt(distance).astype(np.int64) + 1)
        for i, entry in enumerate(block.entries):
            rows = np.flatnonzero(masks >> np.uint64(i) & np.uint64(1))
            found = np.square(x[rows] - entry).sum(axis=1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (first + i < index[rows]))
            index[rows[better]], distance[rows[better]] = first + i, found[better]
    return index, distance


def _parts(x: np.ndarray, parts: int) -> np.ndarray:
    """(part, vector, place): equal consecutive parts, the last one filled up with zeros."""
    width = -(-x.shape[1] // parts)
    full = np.zeros((len(x), parts * width), np.int64)
    full[:, : x.shape[1]] = x
    return np.ascontiguousarray(full.reshape(len(x), parts, width).transpose(1, 0, 2))


def _first_codebooks(scaled: DataFrame, parts: int, entries: int) -> dict[int, np.ndarray]:
    """For each length of vector: the parts of the vectors with the smallest ids."""
    books = {}
    for row in scaled.select("size").distinct().collect():
        first = scaled.where(F.col("size") == row["size"]).orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries)
        x = [np.frombuffer(r["x"], f"<i{len(r['x']) // r['size']}" if r["size"] else "<i1") for r in first.select("size", "x").collect()]
        books[row["size"]] = _parts(np.array(x, np.int64).reshape(len(x), row["size"]), parts)
    return books


def _sums(books: dict[int, np.ndarray]):
    """Per task: number and component sums of the parts that each entry is nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros((*book.shape[:2], book.shape[2] + 1), np.int64) for size, book in books.items()}
        for batch in batches:
            for size, _, x in integer_matrices(batch):
                for part, (book, values) in enumerate(zip(books[size], _parts(x, len(books[size])))):
                    index, _ = nearest_entries(book, values)
                    for entry in np.unique(index):
                        mine = values[index == entry]
                        totals[size][part, entry] += np.append(mine.sum(axis=0), len(mine))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, np.int32)), pa.array(at), pa.array(total.reshape(-1)[at])], ["size", "slot", "total"])

    return run


def _averaged(scaled: DataFrame, books: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Codebooks with every used entry replaced by the mean of its parts, rounded down."""
    sums = scaled.select("size", "x").mapInArrow(_sums(books), "size int, slot bigint, total bigint")
    rows = sums.groupBy("size", "slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {size: np.zeros(book.shape[0] * book.shape[1] * (book.shape[2] + 1), object) for size, book in books.items()}
    for row in rows:
        totals[row["size"]][row["slot"]] = int(row["total"])
    out = {}
    for size, book in books.items():
        total = totals[size].reshape(*book.shape[:2], -1)
        used = total[:, :, -1] > 0
        out[size] = book.copy()
        out[size][used] = total[used][:, :-1] // total[used][:, -1:]
    return out


def _codes(books: dict[int, np.ndarray], keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in integer_matrices(batch):
                found = [nearest_entries(*pair) for pair in zip(books[size], _parts(x, len(books[size])))]
                code = np.column_stack([index for index, _ in found]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * code.shape[1]), pa.array(code.reshape(-1)))
                kept = [batch.column(c).take(pa.array(rows)) for c in keep]
                error = pa.array(sum(distance for _, distance in found))
                yield pa.RecordBatch.from_arrays([*kept, batch.column("size").take(pa.array(rows)), lists, error], [*keep, "size", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: float = SCALE, keep: tuple[str, ...] = ()) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors`` has ``vec_id`` and ``embedding``; ``keep`` names further
    columns to carry along.  The codes have ``vec_id``, ``size`` (components of
    the vector), ``code`` (a codebook index for each part) and ``error`` (the
    squared distance to the decoded vector, in units of 1 / scale).  The
    codebooks are integer arrays (part, entry, place) by vector length.

    Null vectors and those with a null, NaN or infinite component have no code.
    Vectors of different lengths share no codebook.  A length that ``parts``
    does not divide is filled up with zeros.  Every row is coded, also where
    ids are null or repeated; such rows come last, or in order of their vectors,
    when the first entries are chosen.  An empty table gives no codes and no codebooks.
    Integers beyond 2**27 count as 2**27.
    """
    carried = ["vec_id", *keep]
    scaled = stored(scaled_vectors(vectors, scale, LARGEST, *carried))
    books = _first_codebooks(scaled, parts, entries)
    for _ in range(rounds):
        books = _averaged(scaled, books)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in scaled.select(*carried).schema), "size int", "code array<int>", "error bigint"])
    return scaled.mapInArrow(_codes(books, carried), schema), books


def codebook_digest(book: np.ndarray) -> str:
    """SHA-256 of all components of a codebook, written as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, book.reshape(-1).tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding as hex digits, with its error and that of all rows with the same label."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"), keep=("label",))
    codes = stored(codes)
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(None).cast("string")
    for size, book in books.items():
        digest = F.when(F.col("size") == size, F.lit(codebook_digest(book))).otherwise(digest)
    return codes.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"), "error", "label_error",
        digest.alias("codebooks_sha256"))
