"""Language of a text from Bloom filters that answer for all languages at once.

The filter is a table of bit masks, a bit for each language and as many words as these need.  A 4-byte gram
typical of a language sets that language's bit at three places; the masks at
the three places of a gram, and-ed, name every language that has it.  Hits are
counted per language and corrected for the false hits its filling explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.llm.text_arrays import U, WORD_BYTES, mix, text_blocks
from cardwright.sources.tables import read_table

GRAM = 4
# Bounds of the fit: labelled texts used (chosen by a hash of their id), grams per language.
LABELLED_ROWS = 20_000
GRAMS_PER_LANGUAGE = 20_000
WORD_BITS = 64
# A gram is typical of a language that uses it at least this often relative to the language that uses it most.
TYPICAL = 0.3
FILTER_BITS = 19
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, gram) of all 4-byte grams with at most one word break, A-Z lower-cased."""
    folded = WORD_BYTES[data].astype(np.uint32)
    if len(folded) < GRAM:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    gram = folded[:-3] << 24 | folded[1:-2] << 16 | folded[2:-1] << 8 | folded[3:]
    broken = (folded == 0).astype(np.int8)
    keep = broken[:-3] + broken[1:-2] + broken[2:-1] + broken[3:] < 2
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep &= owner[:-3] == owner[3:]
    return owner[:-3][keep], gram[keep]


def _places(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(U) + U(0x51ED270B))
    return [((h >> U(21 * i)) & U((1 << FILTER_BITS) - 1)).astype(np.int64) for i in range(3)]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for row, end, data, offsets in text_blocks(batch.column(1)):
            owner, gram = _grams(data, offsets)
            own = langs[row:end][owner]
            for lang in set(langs[row:end]):
                values, n = np.unique(gram[own == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(values.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def fit_languages(documents: DataFrame, rows: int = LABELLED_ROWS) -> LanguageModel:
    """Learns typical grams from at most ``rows`` texts with a language; ``documents`` has doc_id, text and lang."""
    labelled = documents.where("lang is not null and text is not null")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    counts = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInArrow(
        _gram_counts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    by_lang = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    typical = share.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).where(
        (F.col("share") >= TYPICAL * F.col("most")) & (F.col("n") > 1)).withColumn("place", F.row_number().over(by_lang)).where(
        F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toArrow()
    langs = np.array(typical.column("lang").to_pylist(), object)
    grams = typical.column("gram").to_numpy()
    languages = sorted(set(langs))
    masks = np.zeros((-(-len(languages) // WORD_BITS), 1 << FILTER_BITS), U)
    for i, lang in enumerate(languages):
        for place in _places(grams[langs == lang]):
            masks[i // WORD_BITS, place] |= U(1 << i % WORD_BITS)
    filled = np.array([((masks[i // WORD_BITS] >> U(i % WORD_BITS)) & U(1)).mean() for i in range(len(languages))])
    return LanguageModel(languages, masks, filled**3)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) from ``text`` alone.

    ``und`` with score 0 stands for null texts, texts without any letter, and
    all texts if the model knows no language.  The score is the corrected share
    of the text's grams that the language has.
    """
    masks = documents.sparkSession.sparkContext.broadcast(model.masks)
    languages, false_hits = model.languages, model.false_hits

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = masks.value
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                n = end - row
                owner, gram = _grams(data, offsets)
                a, b, c = _places(gram)
                total = np.maximum(np.bincount(owner, minlength=n), 1)
                hits = np.zeros((n, max(1, len(languages))))
                for i in range(len(languages)):
                    if i % WORD_BITS == 0:
                        masks_of = table[i // WORD_BITS]
                        found = masks_of[a] & masks_of[b] & masks_of[c]
                    hits[:, i] = np.bincount(owner, ((found >> U(i % WORD_BITS)) & U(1)).astype(float), n)
                share = np.clip((hits / total[:, None] - false_hits) / (1 - false_hits) if len(languages) else hits, 0, 1)
                best = share.argmax(axis=1)
                texts = batch.column(1).slice(row, n)
                lettered = np.array([t.is_valid and any(map(str.isalpha, t.as_py())) for t in texts]) & bool(languages)
                names = [languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(names, pa.string()), pa.array(np.where(lettered, share[np.arange(n), best], 0.0))],
                    ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    found = predict_languages(documents, fit_languages(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
