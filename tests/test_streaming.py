import datetime
import os
import uuid
from decimal import Decimal

import pytest

from cardwright.operators import listings as LI
from cardwright.sources import batches as B
from cardwright.sources.tables import read_table
from cardwright.streaming import changelog
from cardwright.streaming import jobs as SJ


def _split(spark, data_dir, table, folder, parts, order_col):
    """Write a table as several files, in ``order_col`` order, to stream them in pieces."""
    df = read_table(spark, data_dir, table).repartitionByRange(parts, order_col)
    df.write.parquet(os.path.join(folder, "_tmp"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "_tmp")) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.rename(os.path.join(folder, "_tmp", f), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder


def _rows(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_stream_ingest_equals_batch(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    # Deliveries arrive newest first, so late rows must still win by delivered_at.
    src = _split(spark, data_dir, "raw_records", os.path.join(scratch_dir, "src"), 4, "delivered_at")
    root = os.path.join(scratch_dir, "out")
    for attempt in range(2):  # a second run resumes from the checkpoint and adds nothing
        q = SJ.start_ingest(SJ.table_stream(spark, src, "raw_records", SJ.RAW_SCHEMA, 1), root + "/records",
                            root + "/checkpoint")
        q.awaitTermination()
    got = _rows(SJ.ingested(spark, root + "/records"), "file_name", "record_no")
    want = _rows(B.ingest_batch_records(read_table(spark, data_dir, "raw_records")), "file_name", "record_no")
    assert got == want
    assert SJ.quarantine(spark, root + "/records").where("status = 'ok'").count() == 0


def test_stream_monitor_and_approvals(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = _split(spark, data_dir, "raw_records", os.path.join(scratch_dir, "src"), 3, "file_name")
    root = os.path.join(scratch_dir, "mon")
    SJ.start_delivery_monitor(SJ.table_stream(spark, src, "raw_records", SJ.RAW_SCHEMA, 1), root + "/c",
                              root + "/ck").awaitTermination()
    got = _rows(changelog.current(spark, root + "/c", ["file_name", "hour_start"]), "file_name", "hour_start")
    raw = read_table(spark, data_dir, "raw_records")
    want = _rows(SJ.delivery_counts(raw), "file_name", "hour_start")
    assert got == want
    assert sum(r["rows"] for r in got.values()) == raw.count()

    src2 = _split(spark, data_dir, "price_approvals", os.path.join(scratch_dir, "appr"), 3, "received_at")
    root2 = os.path.join(scratch_dir, "state")
    SJ.start_approval_state(SJ.table_stream(spark, src2, "price_approvals", SJ.APPROVAL_SCHEMA, 1),
                            root2 + "/s", root2 + "/ck").awaitTermination()
    inv = read_table(spark, data_dir, "card_inventory")
    got = _rows(SJ.approval_state(spark, inv, root2 + "/s"), "item_id")
    want = _rows(LI.apply_price_approvals(inv, read_table(spark, data_dir, "price_approvals")), "item_id")
    assert got == want


@pytest.mark.parametrize("job, table", [
    ("stream_approval_state", "price_approvals"), ("stream_delivery_monitor", "raw_records"), ("stream_batch_ingest", "raw_records"),
])
def test_small_files_share_a_micro_batch(spark, scratch_dir, monkeypatch, job, table):
    """Made-up decisions and deliveries in four files; later files hold older rows."""
    day = [datetime.datetime(2025, 1, 9 - i) for i in range(4)]
    for i in range(4):
        rows, schema = {
            "price_approvals": ([(i, f"I{i % 2}", "approved", None, Decimal(i + 1), None, None, "a", day[i], day[0])], SJ.APPROVAL_SCHEMA),
            "raw_records": ([("batch0001.json", i % 2, day[i], day[i], f'{{"item_id": "I{i}"}}')], SJ.RAW_SCHEMA),
        }[table]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{table}-{i}.parquet")
    spark.createDataFrame([("I0",), ("I1",)], "item_id string").write.parquet(f"{scratch_dir}/card_inventory.parquet")
    written, write = [], changelog.write_batch
    monkeypatch.setattr(changelog, "write_batch", lambda batch, n, root: (written.append(n), write(batch, n, root)))
    together = sorted(map(repr, getattr(SJ, job)(spark, scratch_dir).collect()))
    assert written == [0]
    monkeypatch.setattr(SJ, "MICRO_BATCH_BYTES", 1)  # a micro-batch stays within this size, but takes one file at least
    assert sorted(map(repr, getattr(SJ, job)(spark, scratch_dir).collect())) == together
    assert written == [0, 0, 1, 2, 3]
