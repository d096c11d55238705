"""Early canonical upgrade on made-up records with odd values."""

import json

from cardwright.operators import migrate_early as E
from cardwright.sources import batches as B

# Made-up early records: untyped and non-object subjects, odd classifications and booleans.
BODIES = [
    {"card": {}, "subjects": [{"name": "P"}, {"name": ""}, 4, None, {"type": None, "name": "Q"}, {"name": 0}],
     "attributes": {"classification": "Sports Trading Card", "parallel": None, "rookie": "true", "x": 1},
     "pipeline": {"confidence": 0.7}, "extra": [1, {"a": None}]},
    {"card": {}, "subjects": "none", "attributes": "bad", "pipeline": None, "images": None},
    {"card": {}, "attributes": {"classification": "base"}, "pipeline": {"confidence": "HIGH ", "batch": "b"}},
    {"card": {}, "subjects": [{"name": [1]}], "attributes": {"classification": "Oddball", "parallel": True},
     "pipeline": {"confidence": True}},
]


NO = {"parallel": False, "rookie": False}
UPGRADED = {
    1: {"card": {}, "images": {}, "extra": [1, {"a": None}],
        "subjects": [{"name": "P", "type": "player"}, {"name": "", "type": "team"}, {"type": None, "name": "Q"},
                     {"name": 0, "type": "team"}],
        "attributes": {"classification": "Base", "x": 1, **NO}, "pipeline": {"confidence": "Medium", "review_required": False}},
    2: {"card": {}, "images": None, "subjects": [], "attributes": {"classification": "Other", **NO},
        "pipeline": {"confidence": "Low", "review_required": False}},
    3: {"card": {}, "images": {}, "subjects": [], "attributes": {"classification": "Other", **NO},
        "pipeline": {"confidence": "High", "batch": "b", "review_required": False}},
    4: {"card": {}, "images": {}, "subjects": [{"name": [1], "type": "player"}],
        "attributes": {"classification": "Oddball", "parallel": True, "rookie": False},
        "pipeline": {"confidence": "High", "review_required": False}},
}


def test_early_records_are_upgraded(spark):
    rows = [("batch0400_raw.json", i + 1, json.dumps(b)) for i, b in enumerate(BODIES)]
    raw = spark.createDataFrame(rows, "file_name string, record_no long, body string").selectExpr(
        "*", "timestamp'2025-01-01' as extracted_at", "timestamp'2025-01-01' as delivered_at")
    early = E.early_records(B.parsed_records(raw))
    got = {r.record_no: json.loads(r.record) for r in E.migrate_early_canonical_batches(early).collect()}
    assert got == UPGRADED
