"""The whole corpus pipeline over a small table with planted copies and a benchmark passage."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from cardwright.sources.tables import read_table


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, scratch_dir):
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents, benchmark = (read_table(spark, given, name) for name in ("documents", "benchmark"))
    item = benchmark.where("size(split(text, ' ')) >= 13").orderBy("item_id").first()["text"]
    clean = documents.where("length(text) between 500 and 5000").orderBy("doc_id").limit(1)
    changed = lambda doc_id, text: clean.withColumn("doc_id", F.lit(doc_id).cast("bigint")).withColumn("text", text)
    planted = changed(900_001, F.col("text")).union(changed(900_002, F.lit(f"Made up for the test: {item}")))
    documents.union(planted).write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    read_table(spark, given, "labels").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert set(packed.columns) == {"doc_id", "piece", "first_token", "n_tokens", "sequence_id", "sequence_offset", "sequence_length"}
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    first = clean.first()["doc_id"]
    assert 900_002 not in kept and len({first, 900_001} & kept) <= 1
    assert len(kept) > documents.count() / 2
    assert packed.where("sequence_offset + n_tokens > sequence_length").count() == 0
