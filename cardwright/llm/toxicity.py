"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words that best tell toxic from other labelled texts.
For labelled texts that name a group of people, the identity term is swapped
for another of its kind, and the fit is penalised for every change of score
this causes.  The model so learns insults, not the groups they are aimed at.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.text_arrays import U, text_blocks, words
from cardwright.sources.tables import read_table

# Terms of one line may stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens"), ("disabled", "blind", "deaf"), ("old", "young"),
)
# Bounds of the fit: labelled texts used (chosen by a hash of their id) and words in the model.
LABELLED_ROWS = 20_000
MODEL_WORDS = 512
# A word enters the model if its share among toxic texts is off by this many standard deviations.
LEAST_EXCESS = 4.0
RIDGE, COUNTERFACTUAL_PENALTY = 1e-5, 1.0


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted word hashes
    weights: np.ndarray
    bias: float


def _hashes(terms: Sequence[str]) -> np.ndarray:
    raw = [t.encode() for t in terms]
    return words(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))[2]


def _found(owner: np.ndarray, hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Distinct (text index * number of known words + word index)."""
    if not len(known):
        return np.empty(0, np.int64)
    slot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[slot] == hashes
    return np.unique(owner[hit] * len(known) + slot[hit])


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_blocks(batch.column(1)):
            owner, _, hashes = words(data, offsets)
            toxic = batch.column(0).to_numpy(zero_copy_only=False)[row + owner]
            for label in (0, 1):
                mine = toxic == label
                pairs = np.unique(np.stack([hashes[mine], owner[mine].astype(U)]), axis=1)[0] if mine.any() else hashes[:0]
                word, n = np.unique(pairs, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(np.full(len(n), label)), pa.array(n)], ["word", "toxic", "n"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fits the model on at most ``rows`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored).
    Without any labelled text the model gives every text the same score.
    """
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("bigint").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    by_word = sample.mapInArrow(_labelled_words, "word bigint, toxic bigint, n bigint").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    of = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = of.get(1, 0), of.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(np.empty(0, U), np.empty(0), np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    share = (F.col("t") + F.col("c")) / F.lit(n_toxic + n_clean)
    excess = F.abs(F.col("t") - share * n_toxic) / F.sqrt(n_toxic * share * (1 - share) + 2)
    best = by_word.where((F.col("t") + F.col("c") >= 3) & (excess >= LEAST_EXCESS)).orderBy(excess.desc(), "word").limit(MODEL_WORDS).select("word").collect()
    known = np.sort(np.array([r[0] for r in best], np.int64).view(U))
    swaps = {}
    for group in IDENTITY_TERMS:
        h = _hashes([f"{t} " for t in group]).tolist()
        swaps |= dict(zip(h, h[1:] + h[:1]))
    terms = np.array(sorted(swaps), U)
    others = np.array([swaps[t] for t in terms.tolist()], U)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                owner, _, hashes = words(data, offsets)
                slot = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                swapped = np.where(terms[slot] == hashes, others[slot], hashes)
                lists = []
                for h in (hashes, swapped):
                    at = _found(owner, h, known)
                    edges = np.searchsorted(at, np.arange(end - row + 1) * len(known)).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(at % max(1, len(known)))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *lists], ["toxic", "own", "swapped"])

    # Texts with the same known words are alike to the model, so only their number comes to the driver.
    table = sample.mapInArrow(features, "toxic bigint, own array<bigint>, swapped array<bigint>").groupBy("toxic", "own", "swapped").agg(
        F.count(F.lit(1)).alias("n")).toArrow()
    x, swapped = (_matrix(table.column(c).combine_chunks(), len(known)) for c in ("own", "swapped"))
    weights = _solve(x, table.column("toxic").to_numpy().astype(float), table.column("n").to_numpy().astype(float), x - swapped)
    return ToxicityModel(known, weights[:-1], float(weights[-1]))


def _matrix(lists: pa.ListArray, n: int) -> np.ndarray:
    out = np.zeros((len(lists), n + 1), np.float32)
    out[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    out[:, n] = 1
    return out


def _solve(x: np.ndarray, y: np.ndarray, n: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Newton steps for the logistic loss with ridge and counterfactual penalties; row i stands for ``n[i]`` texts."""
    penalty = RIDGE * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-9
    changed = n * change.any(axis=1)
    if changed.any():
        penalty += COUNTERFACTUAL_PENALTY * ((change * changed[:, None]).T @ change) / changed.sum()
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (n * p * (1 - p))[:, None].astype(np.float32)).T @ x / n.sum()
        step = np.linalg.solve(bend + penalty + 1e-9 * np.eye(len(w)), x.T @ (n * (p - y)) / n.sum() + penalty @ w)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): probability that a text is toxic; null and empty texts get the score of a text without known words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                owner, _, hashes = words(data, offsets)
                at, n = _found(owner, hashes, model.words), max(1, len(model.words))
                total = np.bincount(at // n, model.weights[at % n] if len(at) else None, end - row) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a model fitted on four fifths of the labelled ones."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    scores = score_toxicity(documents, fit_toxicity(documents, labels.where(~_held_out())))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that the model calls toxic."""
    scores = score_toxicity(documents, fit_toxicity(documents, labels))
    return documents.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti")
