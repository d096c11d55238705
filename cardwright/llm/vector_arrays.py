"""Embedding columns as integer matrices inside tasks.

Vectors are scaled, rounded down and packed, each with the smallest integer
width that holds it.  Equal vectors therefore have equal bytes, which makes
the packed form a key for grouping as well as a compact one for storing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

USABLE = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their vectors as a matrix of doubles) for every length in the column."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield rows, values[starts[rows, None] + np.arange(size)]


def scaled_vectors(vectors: DataFrame, scale: float, largest: int, *keep: str) -> DataFrame:
    """``keep`` columns, ``size`` and ``x``: the integers floor(scale * component), packed.

    Rows whose ``embedding`` is null or has a null, NaN or infinite component
    are left out.  Integers beyond ``largest`` count as ``largest``, so that
    sums over many rows stay within 64 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch.column("embedding")):
                x = np.clip(np.floor(matrix * scale), -largest, largest).astype(np.int64)
                reach = np.maximum(x.max(axis=1, initial=0), -1 - x.min(axis=1, initial=0))
                widths = np.select([reach < 1 << 7, reach < 1 << 15, reach < 1 << 31], [1, 2, 4], 8)
                for width in np.unique(widths):
                    chosen = np.flatnonzero(widths == width)
                    packed = np.ascontiguousarray(x[chosen], f"<i{width}")
                    ends = np.arange(len(chosen) + 1, dtype=np.int32) * (packed.shape[1] * int(width))
                    binary = pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(packed.tobytes())])
                    kept = [batch.column(c).take(pa.array(rows[chosen])) for c in keep]
                    size = pa.array(np.full(len(chosen), packed.shape[1], np.int32))
                    yield pa.RecordBatch.from_arrays([*kept, size, binary], [*keep, "size", "x"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*keep).schema), "size int", "x binary"])
    return vectors.where(USABLE).select(*keep, "embedding").mapInArrow(run, schema)


def integer_matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, vectors as a matrix of 64-bit integers) of a batch of ``scaled_vectors``."""
    sizes = batch.column("size").to_numpy(zero_copy_only=False)
    packed = batch.column("x")
    lengths = pc.binary_length(packed).to_numpy(zero_copy_only=False)
    for size, length in np.unique(np.column_stack([sizes, lengths]), axis=0).tolist():
        rows = np.flatnonzero((sizes == size) & (lengths == length))
        data = b"".join(packed.take(pa.array(rows)).to_pylist())
        kind = f"<i{length // size}" if size else "<i1"
        yield size, rows, np.frombuffer(data, kind).reshape(len(rows), size).astype(np.int64)
