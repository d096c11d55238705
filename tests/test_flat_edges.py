"""Flat legacy migration of made-up records with odd values, against results written by hand."""

import json

import pytest

from cardwright.operators import migrate_flat as MF
from cardwright.sources import batches as B

# Made-up flat records: padded, blank and non-string ids, scalar notes, odd years and inserts.
BODIES = [
    {"sys_card_id": "  K1 ", "player": "A; B", "team": "Owls", "sport": " hockey ", "ocr_front": "GOALIE",
     "observable_notes": ["Minor edge wear", "  ", 3, "moderately rounded", "HEAVY crease"],
     "production_notes": ["glossy", " "], "notes": "  one  ", "year": 1990, "parallel": True,
     "validation": {"confidence": " low ", "review_required": True}},
    {"sys_card_id": "   ", "file": "F2", "insert": True, "year": "1991", "observable_notes": "worn",
     "production_notes": "x", "notes": ["a", None, " ", "b"], "card_number": 0},
    {"item_id": 5, "file": "F3", "subset": " power surge", "insert": "Gridiron Glory", "year": 1992.0,
     "ocr_back": "a football card game back"},
    {"file": "", "copy": "02", "team": "Tide", "insert": "Hall Pass", "card_number": "#7"},
    {"file": "F5", "ocr_back": "Football Card Game", "insert": "  ", "rookie": "true"},
]

# The sections that are the same for every record unless a case says otherwise.
NO_IMAGES = {side: {"filename": None, "path": None} for side in ("front", "back")}
PLAIN_CARD = {"year": None, "manufacturer": None, "brand": None, "set": None, "subset": None, "title": None,
              "card_number": None, "language": "English", "copyright": None}
PLAIN_FLAGS = {"rookie": False, "parallel": False, "autograph": False, "memorabilia": False, "serial_numbered": False}


def expected(item_id, classification, *, sport=None, card=None, subjects=(), observations=(), ocr=(None, None), notes=(),
             parallel=False, review=False):
    return {
        "schema_version": "1.0.0", "item_id": item_id, "entity": {"entity_type": "Trading Card", "sport": sport},
        "images": NO_IMAGES, "card": PLAIN_CARD | (card or {}), "subjects": list(subjects),
        "attributes": {"classification": classification, **PLAIN_FLAGS, "parallel": parallel},
        "condition": {"overall": None, "observations": [{"type": t, "severity": s} for t, s in observations]},
        "ocr": {"front": ocr[0], "back": ocr[1]}, "notes": list(notes),
        "pipeline": {"batch": "batch0300", "extractor": "legacy-flat-v1", "confidence": "Low", "review_required": review},
    }


EXPECTED = [
    expected("K1", "Parallel", sport="hockey", card={"year": 1990}, parallel=True, review=True, ocr=("GOALIE", None),
             subjects=[{"type": "player", "name": "A; B", "team": "Owls", "position": "G"}],
             observations=[("Minor edge wear", "minor"), ("moderately rounded", None), ("HEAVY crease", "heavy")],
             notes=["one", "Production note: glossy"]),
    expected("MIG_batch0300_0002", "Base", card={"card_number": 0}, notes=["a", "b"]),
    expected("MIG_batch0300_0003", "Insert", card={"subset": "power surge", "title": "Gridiron Glory"}, ocr=(None, "a football card game back")),
    expected("MIG_batch0300_0004", "Checklist", card={"subset": "Hall Pass", "title": "Hall Pass", "card_number": "#7"},
             subjects=[{"type": "team", "name": "Tide", "team": None, "position": None}]),
    expected("F5", "Game Card", ocr=(None, "Football Card Game")),
]

SETS = [(1, "Power Surge", "Insert"), (2, "POWER SURGE", "Parallel"), (3, "Hall Pass", " Checklist "),
        (4, "Blank First", "  "), (5, "BLANK FIRST", "Proof")]


def _flat(spark, bodies):
    rows = [("batch0300_legacy.json", i + 1, json.dumps(b)) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "file_name string, record_no long, body string").selectExpr(
        "*", "timestamp'2025-01-01' as extracted_at", "timestamp'2025-01-01' as delivered_at")
    return MF.flat_records(B.parsed_records(raw))


@pytest.fixture
def sets(spark):
    return spark.createDataFrame(SETS, "entry_no int, subset_name string, classification string")


def test_flat_records_give_the_expected_cards(spark, sets):
    terms = spark.createDataFrame([("Hockey", "Goalie", "G", 1)], "sport string, phrase string, code string, entry_no int")
    got = MF.migrate_flat_batches(_flat(spark, BODIES), sets, terms).orderBy("record_no").collect()
    assert [json.loads(r.record) for r in got] == EXPECTED


def test_a_blank_class_leaves_the_decision_to_the_next_rule(spark, sets):
    cases = [
        ({"file": "1", "subset": "blank first"}, "Base"),
        ({"file": "2", "subset": "blank first", "insert": "hall pass"}, "Checklist"),
        ({"file": "3", "subset": "blank first", "insert": "other", "ocr_back": "football card game"}, "Game Card"),
        ({"file": "4", "insert": "Blank First"}, "Insert"),
    ]
    got = MF.classify_legacy_records(_flat(spark, [body for body, _ in cases]), sets).orderBy("record_no").collect()
    assert [r.classification for r in got] == [c for _, c in cases]
