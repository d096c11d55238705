"""Renames, defaults and structure checks on made-up raw extraction records."""

import json

from cardwright.operators import normalize as N
from cardwright.sources import batches as B

# Made-up raw extraction records covering old names, nulls and wrong types.
BODIES = [
    {"descriptive_metadata": {"title": "T", "subset": " power surge"}, "card": {"title": "stale"},
     "text": {"ocr_front": "A", "front": "old", "catalog_notes": "  note  "}, "provenance": {"source_batch": "b1",
     "generated_by": "x", "generated_at": "t"}, "operations": [1], "attributes": {"classification": "Base"},
     "entity": {"sport": "Hockey"}, "subjects": [], "notes": ["dropped"]},
    {"descriptive_metadata": None, "card": {"language": None}, "attributes": {}, "entity": {}, "subjects": []},
    {"card": {"copyright": "c"}, "attributes": [], "entity": {}, "subjects": []},
    {"card": {}, "attributes": {"classification": "Insert"}, "entity": "x", "subjects": {}},
    {"card": {}, "attributes": {}, "entity": {}, "subjects": "none", "text": "flat", "provenance": None},
    {"card": {"title": "keep"}, "attributes": {"classification": "base"}, "entity": {"sport": None},
     "subjects": [{"type": "player", "name": "P", "position": " "}], "ocr": {"front": "Goalie", "back": None},
     "pipeline": {"confidence": "Low", "review_required": False}},
]

RENAMED = {
    1: {"card": {"title": "T", "subset": " power surge"}, "ocr": {"front": "A"}, "pipeline": {"batch": "b1", "extractor": "x"},
        "attributes": {"classification": "Base"}, "entity": {"sport": "Hockey"}, "subjects": [], "notes": ["note"]},
    2: {"card": None, "attributes": {}, "entity": {}, "subjects": [], "notes": []},
    3: {"card": {"copyright": "c"}, "attributes": [], "entity": {}, "subjects": [], "notes": []},
    4: {"card": {}, "attributes": {"classification": "Insert"}, "entity": "x", "subjects": {}, "notes": []},
    5: {"card": {}, "attributes": {}, "entity": {}, "subjects": "none", "ocr": "flat", "pipeline": None, "notes": []},
    6: {**BODIES[5], "notes": []},
}


def _raw(spark):
    rows = [("batch0200_raw.json", i + 1, json.dumps(b)) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "file_name string, record_no long, body string").selectExpr(
        "*", "timestamp'2025-01-01' as extracted_at", "timestamp'2025-01-01' as delivered_at")


def test_rename_defaults_and_rejects(spark):
    recs = N.raw_file_records(B.parsed_records(_raw(spark)))
    renamed = {r.record_no: json.loads(r.record) for r in N.rename_old_key_names(recs).collect()}
    assert renamed == RENAMED

    rejected = {r.record_no: (r.problem_key, r.expected) for r in N.reject_malformed_structures(recs).collect()}
    assert rejected == {2: ("card", "object"), 3: ("attributes", "object"), 4: ("entity", "object"),
                        5: ("subjects", "list")}

    defaults = {r.record_no: (r.language, r.copyright, r.title) for r in N.apply_card_defaults(recs).collect()}
    assert defaults[1] == ("English", None, None)
    assert defaults[6] == ("English", None, "keep")
    assert 2 not in defaults and 3 not in defaults


def test_normalized_records(spark):
    raw = _raw(spark)
    recs = N.normalizable_records(B.parsed_records(raw))
    sets = spark.createDataFrame([(1, "Power Surge", "Insert"), (2, "POWER SURGE", "Parallel")],
                                 "entry_no int, subset_name string, classification string")
    terms = spark.createDataFrame([("Hockey", "Goalie", "G", 1)], "sport string, phrase string, code string, entry_no int")
    got = {r.record_no: json.loads(r.record) for r in N.normalize_extraction_batches(recs, sets, terms).collect()}
    # Only old-key and canonical records with sound sections are normalized.
    assert got == {
        1: {**RENAMED[1], "attributes": {"classification": "Insert"},
            "card": {"title": None, "subset": " power surge", "language": "English", "copyright": None}},
        6: {**RENAMED[6], "card": {"title": "keep", "language": "English", "copyright": None}},
    }
