"""Inputs that grow without bound: long bodies, long chains of links, many makers, tables in many files."""

import os

from pyspark.sql import functions as F

from cardwright.operators import learn
from cardwright.operators.components import connected_components
from cardwright.sources import batches as B
from cardwright.sources.tables import read_table
from cardwright.streaming import jobs as SJ

# Made-up bodies and whether each is exactly one JSON value, and an object.
BODIES = [
    ('{"a":1}', "ok"), (' {"a":{"b":[1,2]}} \n', "ok"), ('{"a":1}{"b":2}', "malformed"), ('{"a":1},{"b":2}', "malformed"),
    ('{"a":1}]', "malformed"), ("", "malformed"), ("1 2", "malformed"), ("nul", "malformed"), ("null", "not_object"),
    ("[1,2]", "not_object"), ('"x","y"', "malformed"), ('"' + "x" * 50_000 + '"', "not_object"), (None, "null"),
]


def test_one_value_per_body(spark):
    raw = spark.createDataFrame([("batch0001.json", i, b) for i, (b, _) in enumerate(BODIES)], "file_name string, record_no long, body string")
    raw = raw.selectExpr("*", "timestamp'2025-01-01' as extracted_at", "timestamp'2025-01-01' as delivered_at")
    got = {r.record_no: r.status for r in B.ingest_batch_records(raw).collect()}
    assert got == {i: s for i, (_, s) in enumerate(BODIES)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(300, 301), (302, 301), (400, 400), (None, 5)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(201)}, 300: 300, 301: 300, 302: 300, 400: 400}


def test_price_model_takes_many_makers(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inv = read_table(spark, data_dir, "card_inventory").withColumn(
        "card", F.col("card").withField("manufacturer", F.concat(F.lit("Maker "), F.pmod(F.hash("item_id"), F.lit(100)))))
    assert learn.recommend_prices(inv, read_table(spark, data_dir, "price_approvals")).count() >= 0


def test_stream_reads_a_folder_of_part_files(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_table(spark, data_dir, "raw_records")
    raw.repartition(3).write.parquet(os.path.join(scratch_dir, "raw_records.parquet"))
    want = sorted(map(tuple, B.ingest_batch_records(raw).collect()), key=str)
    assert sorted(map(tuple, SJ.stream_batch_ingest(spark, scratch_dir).collect()), key=str) == want


def test_review_flags_some_records(spark):
    from cardwright.plans import jobs

    flags = jobs.predict_review_required(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    total, flagged = flags.agg(F.count(F.lit(1)), F.count_if("flag")).first()
    assert 0 < flagged < total / 2
