"""Packs documents into training sequences of several permitted lengths.

Best-fit decreasing with variable capacity: a piece goes to the open sequence
it fills best.  If none has room, every permitted length is tried against the
pieces still waiting, and the one that costs least per token is opened.  At the
end each sequence shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.token_ids import token_counts
from cardwright.session import checkpoint_dir
from cardwright.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
# Cost of a sequence in tokens besides its length, and pieces packed together by one task.
SEQUENCE_COST = 64
PIECES_PER_GROUP = 20_000


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset in it, length of the sequence) for each piece; no piece may exceed the largest length.

    Sets of sizes are kept as bits of one integer, so the best fit is a shift
    and a bit scan whatever the number of open sequences.
    """
    lengths = sorted(lengths)
    left = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    waiting = sum(1 << s for s in np.flatnonzero(left).tolist())
    room_of: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms, opened, used = 0, [], []
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        left[size] -= 1
        if not left[size]:
            waiting &= ~(1 << size)
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            s = room_of[room].pop()
            if not room_of[room]:
                rooms &= ~(1 << room)
        else:
            best = min((_cost(size, n, waiting), n) for n in lengths if n >= size)[1]
            s, room = len(opened), best
            opened.append(best)
            used.append(0)
        sequence[i], offset[i] = s, used[s]
        used[s] += size
        if room > size:
            room_of[room - size].append(s)
            rooms |= 1 << (room - size)
    shrunk = np.array(lengths)[np.searchsorted(lengths, np.array(used, np.int64))]
    return sequence, offset, shrunk[sequence]


def _cost(size: int, length: int, waiting: int) -> float:
    """Cost per token of a new sequence, if the largest waiting pieces that fit come next."""
    room = length - size
    for _ in range(8):
        fitting = waiting & ((2 << room) - 1)
        if not fitting:
            break
        room -= fitting.bit_length() - 1
    return (length + SEQUENCE_COST) / (length - room)


def pack_documents(counts: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Places every token of every document: one row for each piece of a document.

    ``counts`` has ``doc_id`` and ``n_tokens``.  A document longer than the
    largest permitted length is cut into pieces of that length and a rest.
    Documents without tokens (null or 0) get no row.  Pieces are spread by hash
    over groups of about 20,000, each packed by one task, so no task grows with
    the table.  Returned columns: ``doc_id``, ``piece``, ``first_token`` and
    ``n_tokens`` in the document, ``sequence_id``, ``sequence_offset`` and
    ``sequence_length``.
    """
    checkpoint_dir(counts.sparkSession)
    most = max(lengths)
    pieces = (
        counts.select("doc_id", F.col("n_tokens").cast("bigint").alias("total")).where("total > 0")
        .select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / most).cast("int"))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece").cast("bigint") * most).alias("first_token"),
                F.least(F.lit(most).cast("bigint"), F.col("total") - F.col("piece").cast("bigint") * most).alias("n_tokens"))
    ).checkpoint()
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset, length = pack(rows.column("n_tokens").to_numpy(), lengths)
        placed = {"sequence_id": rows.column("grp").to_numpy() * (1 << 32) + sequence, "sequence_offset": offset, "sequence_length": length}
        for name, values in placed.items():
            rows = rows.append_column(name, pa.array(values))
        return rows.drop_columns("grp")

    return pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("grp").applyInArrow(
        place, "doc_id bigint, piece int, first_token bigint, n_tokens bigint, sequence_id bigint, sequence_offset bigint, sequence_length bigint")


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequence placement of all ``documents``, measured in tokens of the byte-level tokenizer."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(token_counts(documents, tokenizer))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences for all documents, with little padding."""
    return pack_texts(read_table(spark, data_dir, "documents"))
