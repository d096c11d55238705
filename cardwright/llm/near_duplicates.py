"""Near-duplicate documents by weighted minwise signatures (BagMinHash).

A document is the multiset of its five-word runs.  Every run owns Poisson
processes over time, one for each interval (0,1], (1,2], (2,4], ... of its
discretised weight; a point falls on one signature component and on one unit
of weight, and counts only if the run occurs at least that often.  The first
time per component is an unbiased signature of the weighted Jaccard
similarity.  Bands of components propose links, exact multiset overlap
confirms them, and connected documents form a class.

The work on a class does not grow with the square of its size: identical
multisets are folded into one representative first, each band then links its
members to its most central one, and members that are then still in different
classes are compared only where the rarest runs of both texts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.llm.text_arrays import U, grams, mix, text_blocks, words
from cardwright.operators.components import connected_components
from cardwright.session import stored
from cardwright.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 32 bands of 6 components: two documents at similarity 0.8 share no band with probability 6e-5.
BANDS, BAND_SIZE = 32, 6
COMPONENTS = BANDS * BAND_SIZE
# Signatures may disagree on this many of 4 x 192 sketch bits; at similarity 0.8 the mean is 77 and the deviation 14.
SKETCH_LONGS = COMPONENTS * 4 // 64
SKETCH_DISTANCE = 147
_ELEMENT = U((1 << 52) - 1)


def _bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index << 52 | 52-bit run hash, count), sorted, for texts of one block.

    A text of fewer than five words is one run of all its words.
    """
    owner, _, hashes = words(data, offsets)
    at, runs = grams(owner, hashes, SHINGLE_WORDS)
    owners = owner[at]
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    for n in range(1, SHINGLE_WORDS):
        of_n = np.flatnonzero(n_words == n)
        if len(of_n):
            first = np.searchsorted(owner, of_n)
            total = np.full(len(of_n), n, U)
            for j in range(n):
                total = mix(total + hashes[first + j])
            owners, runs = np.concatenate([owners, of_n]), np.concatenate([runs, total])
    keys = np.sort(owners.astype(U) << U(52) | runs >> U(12))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.diff(first, append=len(keys))


def _exponential(state: np.ndarray) -> np.ndarray:
    return -np.log(((state >> U(11)).astype(np.float64) + 0.5) * 2.0**-53)


def signatures(keys: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """First point times, texts x components; infinite for a text without words."""
    times = np.full(n_texts * COMPONENTS, np.inf)
    owner, element = (keys >> U(52)).astype(np.int64), keys & _ELEMENT
    latest = np.full(n_texts, np.inf)
    level = 0
    while len(owner):
        width = 1 if level == 0 else 1 << (level - 1)
        below = 0 if level == 0 else width
        who, weight, now = owner, counts, np.zeros(len(owner))
        state = mix(element + U((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        while len(who):
            now = now + _exponential(state) / (COMPONENTS * width)
            keep = now < latest[who]
            who, weight, now, state = who[keep], weight[keep], now[keep], state[keep]
            spot = mix(state + U(1))
            component = (spot % U(COMPONENTS)).astype(np.int64)
            unit = below + 1 + ((spot >> U(32)) & U(width - 1)).astype(np.int64)
            hit = unit <= weight
            np.minimum.at(times, who[hit] * COMPONENTS + component[hit], now[hit])
            latest = times.reshape(n_texts, COMPONENTS).max(axis=1)
            state = mix(state + U(2))
        above = counts > below + width
        owner, element, counts = owner[above], element[above], counts[above]
        level += 1
    return times.reshape(n_texts, COMPONENTS)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, end, data, offsets in text_blocks(batch.column(1)):
            for lo in range(0, end - row, 4000):  # an owner index has 12 bits
                part = offsets[lo : min(lo + 4000, end - row) + 1]
                yield _describe(ids.slice(row + lo, len(part) - 1), data[part[0] : part[-1]], part - part[0])


def _describe(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    n = len(ids)
    keys, counts = _bags(data, offsets)
    times = signatures(keys, counts, n)
    owner = (keys >> U(52)).astype(np.int64)
    size = np.bincount(owner, counts, n).astype(np.int64)
    value = mix((keys & _ELEMENT) + U(7)) * counts.astype(U)
    edges = np.searchsorted(owner, np.arange(n + 1))
    prints = []
    for v in (value, mix(value)):
        sums = np.concatenate([np.zeros(1, U), np.cumsum(v)])
        prints.append((sums[edges[1:]] - sums[edges[:-1]]).view(np.int64))
    bits = mix(times.view(U))
    bands = np.zeros((n, BANDS), U)
    for j in range(BAND_SIZE):
        bands = mix(bands + bits[:, j::BAND_SIZE] + U(j))
    bands = mix(bands + np.arange(BANDS, dtype=U))
    sketch = np.zeros((n, SKETCH_LONGS), U)
    for j in range(16):
        sketch |= (bits[:, j::16] & U(15)) << U(4 * j)
    lists = [
        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * a.shape[1]), pa.array(a.view(np.int64).ravel()))
        for a in (bands, sketch)
    ]
    return pa.RecordBatch.from_arrays([ids, pa.array(size), *map(pa.array, prints), *lists],
                                      ["doc_id", "size", "print_a", "print_b", "bands", "sketch"])


def describe(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, two multiset fingerprints, band keys and signature sketch."""
    return documents.select("doc_id", "text").mapInArrow(
        _signature_rows,
        "doc_id bigint, size bigint, print_a bigint, print_b bigint, bands array<bigint>, sketch array<bigint>")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose texts reach the similarity."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 64):
            part = batch.slice(lo, 64)
            sides = []
            for c in (2, 3):
                found = [(row, *_bags(data, offsets)) for row, _, data, offsets in text_blocks(part.column(c))]
                keys = np.concatenate([k + (U(row) << U(52)) for row, k, _ in found])
                sides.append((keys, np.concatenate([n for _, _, n in found])))
            (ka, na), (kb, nb) = sides
            _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
            n = part.num_rows
            total = [np.bincount((k >> U(52)).astype(np.int64), w, n) for k, w in sides]
            shared = np.bincount((ka[ia] >> U(52)).astype(np.int64), np.minimum(na[ia], nb[ib]), n)
            union = total[0] + total[1] - shared
            yield part.select([0, 1]).filter(pa.array(shared >= SIMILARITY * np.maximum(union, 1) - 1e-9))


def _similar(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents whose multiset overlap is at least 0.8."""
    pairs = stored(pairs)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = documents.select("doc_id", "text").join(paired, "doc_id", "left_semi")
    return (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_overlaps, "a bigint, b bigint")
    )


def _plausible(a: str, b: str) -> Column:
    """Whether two sketches, and the numbers of runs, leave a similarity of 0.8 possible."""
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_LONGS)),
                F.lit(0))
    low, high = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (low >= F.lit(SIMILARITY) * high - 1e-6) & (apart <= SKETCH_DISTANCE)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word run of a text; the n-th repeat of a run has a value of its own."""
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column(1)):
            for lo in range(0, end - row, 4000):
                part = offsets[lo : min(lo + 4000, end - row) + 1]
                keys, counts = _bags(data[part[0] : part[-1]], part - part[0])
                repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                keys = np.repeat(keys, counts)
                runs = mix((keys & _ELEMENT) + mix(repeat.astype(U))).view(np.int64)
                ids = batch.column(0).take(pa.array((keys >> U(52)).astype(np.int64) + row + lo))
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs)], ["doc_id", "run"])


def _across_classes(undecided: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs of documents in different classes that may reach the similarity.

    Runs are put in one order for all documents, rarest first.  Two texts of
    sizes m and n at similarity s share at least s / (1 + s) * (m + n) runs, so
    the first run they share stands near the front of both lists.  Edited
    copies of one text differ in rare runs, which nobody shares, so this finds
    few pairs where bands would propose all; no possible pair is lost.
    """
    texts = documents.join(undecided.select("doc_id"), "doc_id", "left_semi")
    runs = stored(texts.select("doc_id", "text").mapInArrow(_run_rows, "doc_id bigint, run bigint"))
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_doc = Window.partitionBy("doc_id")
    fronts = stored(
        runs.join(common, "run").join(undecided.drop("sketch"), "doc_id")
        .withColumn("place", F.col("size") - F.count(F.lit(1)).over(by_doc) + F.row_number().over(by_doc.orderBy("n", "run")))
        .where(F.col("place") <= F.col("size") * (1 - SIMILARITY) + 1 + 1e-6).drop("n")
    )
    across = fronts.groupBy("run").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    fronts = stored(fronts.join(across.select("run"), "run", "left_semi").join(undecided.select("doc_id", "sketch"), "doc_id"))
    least = F.lit(SIMILARITY / (1 + SIMILARITY)) * (F.col("x.size") + F.col("y.size")) - 1e-6
    return fronts.alias("x").join(
        fronts.alias("y"),
        (F.col("x.run") == F.col("y.run")) & (F.col("x.class") < F.col("y.class"))
        & (F.col("x.size") - F.col("x.place") + 1 >= least) & (F.col("y.size") - F.col("y.place") + 1 >= least)
        & _plausible("x", "y"),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (least doc_id of its class) and ``class_size``.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored.  Words are runs of letters, digits and non-ASCII characters with
    A-Z lower-cased; documents whose five-word runs overlap by 0.8 or more are
    linked, and linked documents share a class.  Documents that repeat a word
    sequence exactly always share one.  Null and empty texts, and texts
    without any word, are alike to nothing and stay alone.  An empty table
    gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    described = stored(describe(documents))
    same = ["print_a", "print_b", "size"]
    folded = described.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("representative"))
    kept = described.join(folded.select("representative"), F.col("doc_id") == F.col("representative"), "left_semi")

    entries = kept.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = stored(entries.join(shared, "band"))
    # Only these documents are ever compared.  Their ids grow with the table, so they aren't broadcast.
    in_bands = entries.select("doc_id").distinct().hint("shuffle_hash")
    comparable = stored(documents.join(in_bands, "doc_id", "left_semi"))
    sketches = stored(described.select("doc_id", "size", "sketch").join(in_bands, "doc_id", "left_semi"))
    central = entries.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    hubs = entries.join(central, "doc_id").groupBy("band").agg(
        F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("hub")).select("band", (-F.col("hub.id")).alias("a"))
    spokes = entries.join(hubs, "band").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    spokes = spokes.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(
        sketches.alias("y"), F.col("b") == F.col("y.doc_id")).where(_plausible("x", "y")).select("a", "b")
    links = stored(_similar(spokes, comparable))

    classes = stored(connected_components(links, "a", "b"))
    members = entries.join(classes, F.col("doc_id") == F.col("id"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    open_bands = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    undecided = members.join(open_bands.select("band"), "band", "left_semi").select("doc_id", "class").distinct()
    more = stored(_similar(_across_classes(stored(undecided.join(sketches, "doc_id")), comparable), comparable))

    classes = connected_components(links.unionByName(more), "a", "b")
    found = stored(described.join(folded, same, "left").join(classes, F.col("representative") == F.col("id"), "left").select(
        "doc_id", F.coalesce("component", "representative", "doc_id").alias("class_id")))
    sizes = found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with only the document of least doc_id of each near-duplicate class.

    Documents without doc_id are not compared and all stay.
    """
    named = documents.where("doc_id is not null")
    classes = near_duplicate_classes(named)
    return named.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").unionByName(
        documents.where("doc_id is null"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, to keep one text of each in a training corpus."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
