"""Prepares a training corpus from raw documents, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwright.llm.contamination import drop_contaminated
from cardwright.llm.near_duplicates import keep_one_of_each
from cardwright.llm.packing import pack_texts
from cardwright.llm.repeated_text import remove_repeated_text
from cardwright.llm.toxicity import drop_toxic
from cardwright.session import checkpoint_dir
from cardwright.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the classifier, fitted on the labelled ones, calls toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return keep_one_of_each(docs).select(docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts out passages that an earlier document, or the same one, already has."""
    return remove_repeated_text(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; every stage's result is kept in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
