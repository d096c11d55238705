"""Confidence labels of made-up flat and early records."""

from cardwright.operators import migrate_flat as MF
from cardwright.sources import batches as B


def test_confidence_rules(spark):
    # Made-up bodies: early records carry pipeline.confidence, flat ones validation.confidence.
    early = '{"schema_version":"1.0.0","card":{},"pipeline":{"confidence":%s}}'
    flat = '{"sys_card_id":"X","validation":{"confidence":%s}}'
    cases = [
        (early % "0.90", "High"), (early % "0.9", "High"), (early % "0.70", "Medium"), (early % "0.69", "Low"),
        (early % "true", "High"), (early % "false", "Low"), (early % '"0.95"', "Low"), (early % '" medium "', "Medium"),
        (early % "null", "Low"), ('{"schema_version":"1.0.0","card":{},"pipeline":{}}', "Low"),
        (flat % '"HIGH"', "High"), (flat % "0.99", "Low"), (flat % "true", "Low"),
        ('{"sys_card_id":"X","validation":"High"}', "Low"),
    ]
    rows = [("f.json", i + 1, body) for i, (body, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, "file_name string, record_no long, body string").selectExpr(
        "*", "timestamp'2025-01-01' as extracted_at", "timestamp'2025-01-01' as delivered_at")
    got = {r.record_no: (r.confidence, r.raw) for r in MF.normalize_confidence_labels(B.parsed_records(raw)).collect()}
    assert {k: v[0] for k, v in got.items()} == {i + 1: want for i, (_, want) in enumerate(cases)}
    assert got[10][1] is None and got[9][1] == "null"
