"""Removes text that repeats earlier text of 100 bytes or more, across the whole corpus.

Every 100-byte string contains the least hash of its 32-byte strings, its
anchor, so equal strings meet at equal anchors and only anchors are shuffled,
about one for 35 bytes.  Where the whole surroundings of an anchor occurred
before, all of them are repeated.  Where only a part may have, at the ends of a
shared passage, the surroundings are put into a suffix array: only suffixes
smaller than their successors are sorted directly, the others follow by bucket
scans, and neighbours with a common prefix of 100 bytes are the repeats.  Where
very many surroundings share one anchor, as around a footer of countless
documents, their 100-byte strings are spread by hash instead, so that no task
has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.text_arrays import _POWERS, U, byte_sums, mix, span_hashes, text_blocks
from cardwright.session import stored
from cardwright.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR  # an anchor starts at most this far into its string
HALF = REACH // 2
# Bytes of text whose anchors meet in one task, and surroundings that one suffix array covers.
BYTES_PER_GROUP = 32 << 20
SURROUNDINGS_PER_GROUP = 10_000
# Anchors with more different surroundings than this are compared string by string.
CROWDED = 10_000
FLUSH_ANCHORS = 1 << 20

_ROW = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("at", "<i4")])
_SPOT = np.dtype([("doc", "<i8"), ("at", "<i4")])
_SPOTS = "doc_id bigint, at int, kind tinyint"
# What is known of a spot: all around it is repeated, or a part may be.
REPEATED, BORDER, CROWDED_BORDER = range(3)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start, hash, hash of the surroundings) of every anchor in a block."""
    n = len(data)
    if n < LENGTH:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, U),) * 2
    sums = byte_sums(data)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _POWERS.get(n + 1)[1][: n - ANCHOR + 1])
    long = np.diff(offsets) >= LENGTH
    mark = np.zeros(n + 1, np.int8)
    mark[offsets[:-1][long]] = 1
    mark[offsets[1:][long] - LENGTH + 1] -= 1
    within = np.cumsum(mark[: len(hashes)], dtype=np.int8) > 0
    low = _sliding(np.minimum, hashes, REACH + 1)
    low[~within] = 0
    at = np.flatnonzero(hashes == _sliding(np.maximum, low[::-1], REACH + 1)[::-1])
    owner = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(offsets[owner], at - REACH), np.minimum(offsets[owner + 1], at + LENGTH)
    return owner, at, hashes[at], mix(span_hashes(sums, start, end) + (at - start).astype(U))


def _sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` over each value and the ``width - 1`` that follow it."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = least(out[:-step], out[step:])
        done += step
    return out


def _packed(found: Iterator[np.ndarray], groups: int) -> Iterator[pa.RecordBatch]:
    """Packed anchors by group; of equal surroundings in one task only the first goes on to be compared."""

    def pack(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = _in_order(rows)
        first = _changes(rows["anchor"]) | _changes(rows["around"])
        for name, kept, key in (("anchors", rows[first], rows["anchor"][first] % U(groups)), ("repeats", rows[~first][["doc", "at"]].astype(_SPOT), rows["doc"][~first] % groups)):
            order = np.argsort(key, kind="stable")
            kept, key = kept[order], key[order]
            edges = np.flatnonzero(_changes(key))
            packed = pa.array([kept[a:b].tobytes() for a, b in zip(edges, [*edges[1:], len(key)])], pa.binary())
            both = {"anchors": pa.array([b""] * len(edges), pa.binary()), "repeats": pa.array([b""] * len(edges), pa.binary())} | {name: packed}
            yield pa.RecordBatch.from_arrays([pa.array(key[edges].astype(np.int64)), *both.values()], ["grp", *both])

    held, count = [], 0
    for rows in found:
        held.append(rows)
        count += len(rows)
        if count >= FLUSH_ANCHORS:
            yield from pack(np.concatenate(held))
            held, count = [], 0
    if count:
        yield from pack(np.concatenate(held))


def _anchor_rows(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packed anchors of all texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_blocks(batch.column(1)):
                owner, at, hashes, around = anchors(data, offsets)
                found = np.empty(len(at), _ROW)
                found["anchor"], found["around"], found["doc"], found["at"] = hashes, around, ids[row + owner], at - offsets[owner]
                yield found

    return lambda batches: _packed(rows(batches), groups)


def _string_rows(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packed 100-byte strings around the given anchors, each as an anchor without surroundings."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), np.uint8)
                start = np.unique(batch.column(2)[i].values.to_numpy()[:, None] - np.arange(REACH + 1))
                start = start[(start >= 0) & (start + LENGTH <= len(text))]
                found = np.zeros(len(start), _ROW)
                found["anchor"], found["doc"], found["at"] = span_hashes(byte_sums(text), start, start + LENGTH), batch.column(0)[i].as_py(), start
                yield found

    return lambda batches: _packed(rows(batches), groups)


def _in_order(rows: np.ndarray) -> np.ndarray:
    """Sorted anchors, each place once: a document that occurs twice in the table doesn't repeat itself."""
    rows = rows[np.lexsort((rows["at"], rows["doc"], rows["around"], rows["anchor"]))]
    return rows[np.logical_or.reduce([_changes(rows[c]) for c in rows.dtype.names])]


def _changes(values: np.ndarray) -> np.ndarray:
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out


def _compare_anchors(table: pa.Table, crowded: int = CROWDED) -> pa.Table:
    """Spots whose surroundings occurred before, and spots that share only the anchor with others."""
    rows = np.frombuffer(b"".join(table.column("anchors").to_pylist()), _ROW)
    spots = np.frombuffer(b"".join(table.column("repeats").to_pylist()), _SPOT)
    rows = rows[np.argsort(rows["anchor"])]
    first = np.flatnonzero(_changes(rows["anchor"]))
    size = np.diff(first, append=len(rows))
    rows = rows[np.repeat(size > 1, size)]
    rows = _in_order(rows)
    group = _changes(rows["anchor"])
    new = group | _changes(rows["around"])
    which = np.cumsum(group) - 1
    different = np.bincount(which, new)[which] if len(rows) else np.zeros(0)
    border = new & (different > 1)
    doc = np.concatenate([spots["doc"], rows["doc"][~new], rows["doc"][border]])
    at = np.concatenate([spots["at"], rows["at"][~new], rows["at"][border]])
    kind = np.full(len(doc), REPEATED, np.int8)
    kind[len(doc) - int(border.sum()) :] = np.where(different[border] > crowded, CROWDED_BORDER, BORDER)
    return pa.table([pa.array(doc), pa.array(at), pa.array(kind)], ["doc_id", "at", "kind"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both halves of the surroundings of each border anchor, keyed by 66 bytes that every string in them holds."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), np.uint8)
            at = np.unique(batch.column(2)[i].values.to_numpy()).astype(np.int64)
            sums, n = byte_sums(text), len(text)
            for key_at, lo, hi in ((at - HALF, at - REACH, at + ANCHOR + HALF), (at, at - HALF + 1, at + LENGTH)):
                lo, hi = np.maximum(lo, 0), np.minimum(hi, n)
                ok = (key_at >= 0) & (key_at + ANCHOR + HALF <= n) & (hi - lo >= LENGTH)
                lo, hi, key_at = lo[ok], hi[ok], key_at[ok]
                if len(lo):
                    keys = span_hashes(sums, key_at, key_at + ANCHOR + HALF).view(np.int64)
                    pieces = [text[a:b].tobytes() for a, b in zip(lo.tolist(), hi.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(np.full(len(lo), batch.column(0)[i].as_py())), pa.array(lo), pa.array(pieces)],
                        ["key", "doc_id", "start", "piece"])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first 100 bytes, by two-stage sorting.

    ``text`` is an array of bytes that ends with its only smallest kind, 0.
    """
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = differs[np.minimum(np.searchsorted(differs, np.arange(n - 1)), len(differs) - 1)] if len(differs) else np.zeros(n - 1, int)
    small = np.append(text[following] < text[following + 1], True)
    padded = np.append(text, np.zeros(LENGTH + 4, np.uint8))
    chosen = np.flatnonzero(small)
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, LENGTH + 4)[chosen]).view(f"S{LENGTH + 4}").ravel()
    chosen = chosen[np.argsort(keys, kind="stable")]
    edges = np.searchsorted(text[chosen], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def scan(suffixes: np.ndarray, byte: int) -> np.ndarray:
        """Places the larger predecessors of ``suffixes``; returns those of the bucket that is being scanned."""
        before = suffixes[suffixes > 0] - 1
        before = before[~small[before]]
        to = text[before]
        by_byte = np.argsort(to, kind="stable")
        before, to = before[by_byte], to[by_byte]
        cuts = np.flatnonzero(_changes(to))
        same = before[:0]
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(to)]):
            if to[a] == byte:
                same = before[a:b]
            else:
                induced[to[a]].append(before[a:b])
        return same

    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else chosen[:0]
        while len(wave):
            order.append(wave)
            wave = scan(wave, byte)
        direct = chosen[edges[byte] : edges[byte + 1]]
        if len(direct):
            order.append(direct)
            scan(direct, byte)
    return np.concatenate(order)


def _common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each suffix shares its first 100 bytes with the one before it in ``order``."""
    eight = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)
    eight = np.ascontiguousarray(eight).view(U).ravel()
    same = np.ones(max(0, len(order) - 1), bool)
    for j in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same &= eight[order[1:] + j] == eight[order[:-1] + j]
    return np.append(np.zeros(min(1, len(order)), bool), same)


def _compare_surroundings(table: pa.Table) -> pa.Table:
    """Spans of surroundings that occur earlier in other surroundings of the group."""
    key = table.column("key").to_numpy()
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(_changes(key[order]))
    size = np.diff(first, append=len(key))
    table = table.take(pa.array(order[np.repeat(size > 1, size)]))
    doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    pieces = table.column("piece").to_pylist()
    if not pieces:
        return pa.table([pa.array([], pa.int64())] * 3, ["doc_id", "start", "stop"])
    # UTF-8 never uses byte 255, so all bytes move up by one and 0 ends each piece.
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    ends = np.cumsum([len(p) + 1 for p in pieces])
    suffixes = suffix_array(text)
    piece = np.searchsorted(ends, suffixes, "right")
    whole = suffixes + LENGTH < ends[piece]
    suffixes, piece = suffixes[whole], piece[whole]
    heads = np.flatnonzero(~_common_prefixes(text, suffixes))
    docs, rank = np.unique(doc, return_inverse=True)
    place = rank[piece] << 40 | (start[piece] + suffixes - np.append(0, ends)[piece])
    least = np.repeat(np.minimum.reduceat(place, heads), np.diff(heads, append=len(place)))
    found = np.unique(place[place > least])
    new = np.ones(len(found), bool)
    new[1:] = np.diff(found) > LENGTH
    begin, stop = found[new], found[np.append(new[1:], True)[: len(found)]]
    return pa.table([pa.array(docs[begin >> 40]), pa.array(begin & (1 << 40) - 1), pa.array((stop & (1 << 40) - 1) + LENGTH)], ["doc_id", "start", "stop"])


def _texts(documents: DataFrame) -> DataFrame:
    """Ids and texts, always by the same plan, so that Spark shuffles the texts once for both joins with them."""
    return documents.select("doc_id", "text").where("doc_id is not null")


def repeated_spans(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, start, stop): byte spans covered by 100-byte strings that also start earlier.

    Earlier means a smaller doc_id, or a smaller start in the same document.
    A document that the table holds twice counts once.  Spans may overlap and lie in any order; documents
    without repeats, null and short texts have no row.
    """
    documents = _texts(documents)
    size = documents.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    compare = lambda table: _compare_anchors(table, crowded)
    spots = stored(
        documents.mapInArrow(_anchor_rows(max(1, -(-size // BYTES_PER_GROUP))), "grp bigint, anchors binary, repeats binary")
        .groupBy("grp").applyInArrow(compare, _SPOTS))
    of_kind = lambda kind: spots.where(F.col("kind") == kind).select("doc_id", F.col("at").cast("bigint").alias("at"))
    n_border, n_crowded = spots.agg(*[F.count_if(F.col("kind") == kind) for kind in (BORDER, CROWDED_BORDER)]).first()
    groups = max(1, n_border * 2 // SURROUNDINGS_PER_GROUP)

    def with_texts(kind: int) -> DataFrame:
        by_doc = of_kind(kind).groupBy("doc_id").agg(F.collect_list("at").alias("at"))
        return documents.join(by_doc, "doc_id").select("doc_id", "text", "at")

    partial = (
        with_texts(BORDER)
        .mapInArrow(_surroundings, "key bigint, doc_id bigint, start bigint, piece binary")
        .groupBy(F.pmod("key", F.lit(groups)).alias("grp"))
        .applyInArrow(_compare_surroundings, "doc_id bigint, start bigint, stop bigint")
    )
    whole = of_kind(REPEATED).select("doc_id", (F.col("at") - REACH).alias("start"), (F.col("at") + LENGTH).alias("stop"))
    found = whole.unionByName(partial)
    if n_crowded:
        strings = with_texts(CROWDED_BORDER).mapInArrow(
            _string_rows(-(-n_crowded * (REACH + 1) // FLUSH_ANCHORS)), "grp bigint, anchors binary, repeats binary")
        again = strings.groupBy("grp").applyInArrow(compare, _SPOTS)
        found = found.unionByName(again.select("doc_id", F.col("at").cast("bigint").alias("start"), (F.col("at") + LENGTH).cast("bigint").alias("stop")))
    return found


def _with_removed(documents: DataFrame, build: Callable[[np.ndarray, np.ndarray], tuple], names: list[str], schema: str) -> DataFrame:
    """Calls ``build`` with the bytes of each text and which of them are repeated.

    Texts without doc_id have no place in the order of documents, so nothing in them counts as repeated.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), np.uint8)
                covered = np.zeros(len(text), bool)
                if batch.column(2)[i].is_valid:
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, np.clip(batch.column(2)[i].values.to_numpy(), 0, len(text)), 1)
                    np.add.at(change, np.clip(batch.column(3)[i].values.to_numpy(), 0, len(text)), -1)
                    covered = np.cumsum(change[:-1]) > 0
                rows.append(build(text, covered))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", *names]) if rows else batch.select([0])

    unnamed = documents.select("doc_id", "text").where("doc_id is null")
    return _texts(documents).join(spans, "doc_id", "left").unionByName(unnamed, allowMissingColumns=True).mapInArrow(run, schema)


def _digest(text: np.ndarray, covered: np.ndarray) -> tuple:
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    return len(text), int(covered.sum()), int(begins.sum()), hashlib.sha256(text[~covered].tobytes()).hexdigest()


def _kept_text(text: np.ndarray, covered: np.ndarray) -> tuple[str]:
    """The text without repeated characters; a character goes only if all of its bytes are repeated."""
    if not covered.any():
        return (text.tobytes().decode(),)
    first = np.flatnonzero((text & 0xC0) != 0x80)
    whole = np.logical_and.reduceat(covered, first)
    return (text[~np.repeat(whole, np.diff(first, append=len(text)))].tobytes().decode(),)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once text seen before in the corpus is taken out."""
    return _with_removed(
        read_table(spark, data_dir, "documents"), _digest, ["n_bytes", "n_removed", "n_spans", "kept_sha256"],
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated text cut out of ``text`` and ``n_chars`` counted anew; documents left empty go.

    Documents that had no text to begin with, or have no doc_id, stay as they are.
    """
    kept = _with_removed(documents, _kept_text, ["kept_text"], "doc_id bigint, kept_text string")
    # Texts are not shuffled once more beside their shortened form.
    rest = documents.withColumn("text", F.when(F.col("text").isNotNull(), F.col("text") != ""))
    joined = rest.join(kept.dropDuplicates(["doc_id"]), "doc_id").where("kept_text <> '' or not coalesce(text, false)")
    changed = {"text": F.when(F.col("text").isNotNull(), F.col("kept_text"))}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("text").isNotNull(), F.length("kept_text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return joined.withColumns(changed).select(documents.columns).unionByName(documents.where("doc_id is null"))
