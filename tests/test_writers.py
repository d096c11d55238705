import os

from cardwright.operators import listings as LI
from cardwright.plans import writers as W
from cardwright.sources import snapshots
from cardwright.sources.tables import read_table


def test_upload_feed_csv(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inv, appr = read_table(spark, data_dir, "card_inventory"), read_table(spark, data_dir, "price_approvals")
    feed = LI.export_upload_feed(inv, appr)
    path = LI.write_upload_feed(feed, scratch_dir + "/feed")
    assert snapshots.current_path(spark, scratch_dir + "/feed") == path
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    raw = open(os.path.join(path, parts[0]), "rb").read()
    assert raw.startswith("﻿SKU,Category,Title,".encode("utf-8"))
    assert b"\r\n" in raw
    lines = []
    for p in parts:
        lines += open(os.path.join(path, p), encoding="utf-8-sig", newline="").read().split("\r\n")[1:]
    skus = [line.split(",")[0] for line in lines if line]
    assert skus == [r.sku for r in feed.collect()]


def test_batch_writers(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = read_table(spark, data_dir, "raw_records")
    ok, bad = W.write_ingest(raw, scratch_dir + "/records", scratch_dir + "/quarantine")
    assert spark.read.parquet(ok).where("status <> 'ok'").count() == 0
    assert spark.read.parquet(bad).where("status = 'ok'").count() == 0
    path = W.write_migrated_flat(raw, read_table(spark, data_dir, "insert_sets"),
                                 read_table(spark, data_dir, "position_terms"), scratch_dir + "/flat")
    written = spark.read.text(path)
    assert written.count() > 0
    invalid = W.valid_files(raw)
    assert set(r.batch_name for r in written.select("batch_name").distinct().collect()) <= {
        os.path.basename(r.file_name).split(".")[0].removesuffix("_raw").removesuffix("_legacy")
        for r in invalid.collect()}
