import re
from collections import defaultdict

from cardwright.sources import batches as B
from cardwright.sources.tables import read_table
from tests.conftest import rows_of


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_status_of_odd_bodies(spark):
    # Made-up bodies covering each status.
    rows = [
        ("f.json", 1, '{"a": 1}'),
        ("f.json", 2, "42"),
        ("f.json", 3, None),
        ("f.json", 4, '{"a": 1'),
        ("f.json", 5, "1 2"),
        ("f.json", 6, ' [1] '),
        ("f.json", 7, '"s"'),
        ("f.json", 8, "{}"),
    ]
    df = spark.createDataFrame(rows, "file_name string, record_no long, body string")
    df = df.selectExpr("*", "timestamp'2025-01-01' as delivered_at", "timestamp'2025-01-01' as extracted_at")
    got = {r.record_no: r.status for r in B.ingest_batch_records(df).collect()}
    assert got == {1: "ok", 2: "not_object", 3: "null", 4: "malformed", 5: "malformed",
                   6: "not_object", 7: "not_object", 8: "ok"}


def test_counts_and_redelivery(spark, data_dir):
    raw_rows = rows_of(data_dir, "raw_records")
    raw = read_table(spark, data_dir, "raw_records")
    counts = {r.file_name: (r.files, r.records, r.delivered_rows) for r in B.batch_record_counts(raw).collect()}
    per = defaultdict(lambda: [0, set()])
    for r in raw_rows:
        per[r["file_name"]][0] += 1
        if r["record_no"] is not None:
            per[r["file_name"]][1].add(r["record_no"])
    want = {f: (1, len(s), n) for f, (n, s) in per.items()}
    want[None] = (len(per), sum(len(s) for _, s in per.values()), len(raw_rows))
    assert counts == want

    groups = defaultdict(list)
    for r in raw_rows:
        if r["record_no"] is not None:
            groups[(r["file_name"], r["record_no"])].append(r)
    want = {}
    for k, rs in groups.items():
        if len(rs) > 1:
            want[k] = (len(rs), len({r["body"] for r in rs}),
                       len(rs) - len({(r["extracted_at"], r["delivered_at"], r["body"]) for r in rs}))
    got = {(r.file_name, r.record_no): (r.copies, r.distinct_bodies, r.exact_copies)
           for r in B.redelivered_records(raw).collect()}
    assert got == want
