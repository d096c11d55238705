"""Token ids of whole texts, stored as grammar-compressed shards.

Texts are encoded with a public byte-level BPE tokenizer and written in
ascending ``doc_id`` order.  Each block of about two million ids is compressed
by Re-Pair: the most frequent adjacent id pairs are replaced by new symbols,
again and again, and the rules are kept with the block.  No rule crosses the end
of a document, and every symbol's expansion length is stored, so one document
can be decoded without its neighbours.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.llm.text_arrays import U, byte_sums, span_hashes, text_blocks
from cardwright.session import checkpoint_dir
from cardwright.sources.tables import read_table

END_ID = 0
BLOCK_IDS = 1 << 21
# Ids and rule symbols together fit 16 bits; a pair must occur this often in a block to earn a rule.
SYMBOLS = 1 << 16
LEAST_PAIRS = 32
CACHED_PIECES = 1 << 22

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SOLID = np.zeros(256, bool)  # visible ASCII
_SOLID[33:127] = True
_TWO_BYTES = np.zeros(256, bool)  # first bytes of two-byte characters, without those of U+0080 to U+00BF
_TWO_BYTES[0xC3:0xE0] = True


def _byte_characters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: its own if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_WRITTEN = _byte_characters()


class Encoder:
    """Encodes blocks of texts, asking the tokenizer once for each distinct piece.

    The tokenizer's byte-level split always ends a token after a run of letters,
    before a space that follows a visible character, and after a single line
    end between a visible character and a letter.  Texts are cut where their bytes
    show such a place, which does not change their ids.  An added token such as
    ``<|endoftext|>`` that stands in a text is one piece.  A piece that is a single
    word needs no further splitting and goes straight to the vocabulary's merges.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, U)  # hashes of pieces, ascending
        self.slots = np.empty(0, np.int64)  # and their places in ``ends``
        self.hashes = np.empty(0, U)  # hashes in the order of ``ends``
        self.likely = np.zeros(1 << 22, np.int32)  # by the first bits of a hash: the place of the first such piece
        self.ends = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.int32)

    def _cut_added(self, raw: bytes, offsets: np.ndarray, cut: np.ndarray) -> None:
        """Makes every added token that stands inside one text a piece of its own."""
        if self.added is None or not self.added.search(raw):
            return
        edges = offsets.tolist()
        for a, b in zip(edges, edges[1:]):
            for found in self.added.finditer(raw, a, b):
                cut[found.start() : found.end()] = False
                cut[found.start()] = True
                cut[found.end() : found.end() + 1] = True

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece."""
        merges, words = self.tokenizer.model.tokenize, [p.removeprefix(" ").isalpha() for p in pieces]
        others = iter(self.tokenizer.encode_batch_fast([p for p, word in zip(pieces, words) if not word], add_special_tokens=False))
        written = (p.replace(" ", _WRITTEN[32]) if p.isascii() else p.encode().decode("latin-1").translate(_WRITTEN) for p, word in zip(pieces, words) if word)
        return [[t.id for t in merges(next(written))] if word else next(others).ids for word in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts back to back, number of ids of each text)."""
        n = len(offsets) - 1
        if len(data) == 0:
            return np.empty(0, np.int32), np.zeros(n, np.int64)
        cut = np.zeros(len(data), bool)
        before, here, after = data[:-2], data[1:-1], data[2:]
        cut[1:] = (data[1:] == 32) & _SOLID[data[:-1]]
        cut[2:] |= (after == 32) & (here >= 128) & _TWO_BYTES[before]
        cut[1:] |= _LETTER[data[:-1]] & (data[1:] < 128) & ~_LETTER[data[1:]]
        cut[2:] |= _SOLID[before] & (here == 10) & _LETTER[after]
        raw = data.tobytes()
        self._cut_added(raw, offsets, cut)
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(byte_sums(data), starts, ends)
        if len(self.known) + len(hashes) > CACHED_PIECES:
            self._forget()
        slot = self.likely[hashes >> U(42)].astype(np.int64)
        missed = np.flatnonzero(self.hashes[slot] != hashes) if len(self.hashes) else np.arange(len(hashes))
        keys, first, piece = np.unique(hashes[missed], return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(np.searchsorted(self.known, keys, side="right") == at)
        if len(new):
            shown = missed[first[new]]
            found = self._piece_ids([raw[a:b].decode("utf-8") for a, b in zip(starts[shown].tolist(), ends[shown].tolist())])
            added = np.arange(len(new)) + len(self.hashes)
            self.known = np.insert(self.known, at[new], keys[new])
            self.slots = np.insert(self.slots, at[new], added)
            self.hashes = np.append(self.hashes, keys[new])
            free = self.likely[keys[new] >> U(42)] == 0
            self.likely[keys[new][free] >> U(42)] = added[free]
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in found]))
            self.ids = np.append(self.ids, np.array([i for x in found for i in x], np.int32))
        slot[missed] = self.slots[np.searchsorted(self.known, keys)][piece]
        sizes = self.ends[slot + 1] - self.ends[slot]
        done = np.cumsum(sizes)
        ids = self.ids[np.arange(done[-1]) + np.repeat(self.ends[slot] - done + sizes, sizes)]
        at = np.append(0, done)[np.searchsorted(starts, offsets)]
        return ids, np.diff(at)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this Python process, which later tasks use again with all its pieces."""
    return Encoder(tokenizer_file)


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens) of every whole text; null and empty texts have 0 tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                _, sizes = encoder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sizes)], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one block: (symbols, rules, end of each document among the symbols).

    Each pass ranks the pairs by frequency and replaces a pair wherever no
    more frequent one overlaps it.  The rule of symbol ``base + i`` is row i,
    where ``base`` is one more than the largest id.
    """
    x, ends = ids.astype(np.uint32), ends.copy()
    base = top = int(x.max(initial=0)) + 1
    rules = []
    while top < SYMBOLS and len(x) > 1:
        pair = x[:-1] << 16 | x[1:]
        bucket = (pair * np.uint32(0x9E3779B1)) >> 12
        frequent = (np.bincount(bucket, minlength=1 << 20) >= LEAST_PAIRS)[bucket]
        frequent[ends[(ends > 0) & (ends < len(x))] - 1] = False
        often = np.flatnonzero(frequent)
        pair, bucket = pair[often], bucket[often]
        ordered = np.sort(pair)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        counts = np.diff(first, append=len(ordered))
        keep = counts >= LEAST_PAIRS
        found, counts = ordered[first[keep]], counts[keep]
        if not len(found):
            break
        chosen = found[np.argsort(-counts, kind="stable")[: max(1, min(SYMBOLS - top, 1 + len(found) // 4))]]
        # Of chosen pairs in one bucket the most frequent is replaced now, the others in a later pass.
        _, best = np.unique((chosen * np.uint32(0x9E3779B1)) >> 12, return_index=True)
        chosen = chosen[np.sort(best)]
        rank_of = np.full(1 << 20, len(chosen), np.int32)
        rank_of[(chosen * np.uint32(0x9E3779B1)) >> 12] = np.arange(len(chosen))
        found_rank = rank_of[bucket]
        match = np.append(chosen, np.uint32(0))[found_rank] == pair
        match &= found_rank < len(chosen)
        at = often[match]
        rank = np.full(len(x) + 1, SYMBOLS, np.int32)
        rank[at + 1] = found_rank[match]
        here = rank[at + 1]
        stays = (here < rank[at]) & (here <= rank[np.minimum(at + 2, len(x))])
        at, here = at[stays], here[stays]
        if len(at) * 100 < len(x):
            break
        rules.append(np.stack([chosen >> 16, chosen & 0xFFFF], axis=1).astype(np.int64))
        x[at] = top + here
        x = np.delete(x, at + 1)
        ends -= np.searchsorted(at + 1, ends)
        top += len(chosen)
    table = np.concatenate(rules) if rules else np.empty((0, 2), np.int64)
    assert top == base + len(table)
    return x, table, ends


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """Number of ids that every symbol stands for."""
    sizes = [1] * base
    for a, b in rules.tolist():
        sizes.append(sizes[a] + sizes[b])
    return np.array(sizes, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids behind ``symbols``."""
    x = symbols.astype(np.int64)
    while len(x) and x.max() >= base:
        rule = x >= base
        at = np.cumsum(1 + rule) - 1 - rule
        out = np.empty(len(x) + int(rule.sum()), np.int64)
        out[at] = x
        out[at[rule]], out[at[rule] + 1] = rules[x[rule] - base].T
        x = out
    return x


SHARD_SCHEMA = ("block bigint, doc_ids array<bigint>, id_ends array<bigint>, symbol_ends array<bigint>, "
                "base int, rules binary, lengths binary, symbols binary")


def _shard(block: int, doc_ids: list, ids: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum(np.concatenate(sizes))
    flat = np.concatenate(ids)
    if flat.max(initial=0) >= SYMBOLS:
        raise ValueError(f"token id {flat.max()} does not fit the 16 bits of the shard format")
    symbols, rules, symbol_ends = compress(flat, ends)
    base = int(flat.max(initial=0)) + 1
    row = {"block": block, "doc_ids": doc_ids, "id_ends": ends, "symbol_ends": symbol_ends, "base": base,
           "rules": rules.astype("<u2").tobytes(), "lengths": expansion_lengths(rules, base)[base:].astype("<u4").tobytes(),
           "symbols": symbols.astype("<u2").tobytes()}
    kinds = [pa.int64(), *[pa.list_(pa.int64())] * 3, pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def write_token_shards(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encodes every text, ends it with id 0 and writes compressed shards in ascending doc_id order.

    Blocks are numbered in that order; documents without doc_id come first.
    Null texts count as empty and hold the end id alone.  An id above 65,535
    does not fit the format and fails the job.  ``path`` must not exist yet.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        doc_ids, ids, sizes, held = [], [], [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                found, n = encoder.encode(data, offsets)
                ids.append(np.insert(found, np.cumsum(n), END_ID))
                sizes.append(n + 1)
                doc_ids += batch.column(0).slice(row, end - row).to_pylist()
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield _shard(block, doc_ids, ids, sizes)
                    doc_ids, ids, sizes, held = [], [], [], 0
                    block += 1
        if doc_ids:
            yield _shard(block, doc_ids, ids, sizes)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def decode_document(shard: dict, doc_id: int) -> np.ndarray:
    """Ids of one document of a shard row, expanding only its own symbols."""
    i = list(shard["doc_ids"]).index(doc_id)
    lo, hi = shard["symbol_ends"][i - 1] if i else 0, shard["symbol_ends"][i]
    rules = np.frombuffer(shard["rules"], "<u2").reshape(-1, 2)
    return expand(np.frombuffer(shard["symbols"], "<u2")[lo:hi], rules, shard["base"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            rules = np.frombuffer(shard["rules"], "<u2").reshape(-1, 2)
            raw = expand(np.frombuffer(shard["symbols"], "<u2"), rules, shard["base"]).astype("<u4").tobytes()
            ends = [0, *shard["id_ends"]]
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in ([shard["block"]] * len(crc), shard["doc_ids"], ends[:-1], np.diff(ends), crc)],
                ["block", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards: position of its first id among all ids, number of ids and their CRC-32."""
    shards = spark.read.parquet(path)
    # One row for each block of about two million ids.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("block", F.element_at("id_ends", -1).alias("n")).select(
        "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = shards.mapInArrow(_checksums, "block bigint, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(starts, "block").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as compressed shards and reports what the files hold."""
    path = f"{checkpoint_dir(spark)}/token-shards-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(read_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_index(spark, path)
