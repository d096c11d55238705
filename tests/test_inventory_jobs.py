from collections import defaultdict

import pytest

from cardwright.operators import listings as LI
from cardwright.sources.tables import read_table
from tests import model_inventory as MI
from tests.conftest import rows_of

BASE = MI.BASE


@pytest.fixture(scope="module")
def t(spark, data_dir):
    names = ["card_inventory", "price_approvals", "requested_items", "scan_images", "vocabulary", "insert_sets",
             "position_terms"]
    return {
        "df": {n: read_table(spark, data_dir, n) for n in names},
        "py": {n: rows_of(data_dir, n) for n in names},
    }


def test_titles_pictures_descriptions(t):
    inv = t["df"]["card_inventory"]
    items = {i["item_id"]: i for i in t["py"]["card_inventory"]}
    got = {r.item_id: r.title for r in LI.build_listing_titles(inv).collect()}
    assert set(got) == set(items)
    for k, text in got.items():
        card = items[k]["card"]
        assert text and len(text) <= 80 and text == " ".join(text.split()), k
        assert card["year"] is None or str(card["year"]) in text, k
    got = {r.item_id: list(r.picture_urls) for r in LI.build_picture_urls(inv, BASE).collect()}
    assert got == {k: MI.pictures(v) for k, v in items.items()}
    got = {r.item_id: r.description for r in LI.build_item_descriptions(inv).collect()}
    assert set(got) == set(items)
    for k, text in got.items():
        seen = [o["type"] for o in items[k]["condition"]["observations"] or [] if o["type"]]
        assert "\n" not in text and text.startswith("<p><strong>") and text.endswith("before purchase.</p>"), k
        assert all(f"<li>{o}</li>" in text for o in seen), k
        assert ("<li>Please review photos for condition.</li>" in text) == (not seen), k


def test_requests_and_template(t):
    inv, req = t["df"]["card_inventory"], t["df"]["requested_items"]
    ids = {i["item_id"] for i in t["py"]["card_inventory"]}
    want_missing = {(r["request_name"], r["item_id"]) for r in t["py"]["requested_items"] if r["item_id"] not in ids}
    got = {(r.request_name, r.item_id) for r in LI.missing_requested_items(inv, req).collect()}
    assert got == want_missing
    for name in {r["request_name"] for r in t["py"]["requested_items"]}:
        wanted = sorted({r["item_id"] for r in t["py"]["requested_items"] if r["request_name"] == name and r["item_id"] in ids},
                        key=lambda x: x.encode())
        got = [(r.item_id, r.position) for r in LI.select_requested_items(inv, req, name).orderBy("position").collect()]
        assert got == [(x, i + 1) for i, x in enumerate(wanted)]
        rows = LI.export_template_feed(inv, req, name, BASE).collect()
        assert [r.custom_label for r in rows] == wanted
        assert all(len(r) == 29 for r in rows)
