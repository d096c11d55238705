import json
import os
from cardwright.operators import portal as P
from cardwright.sources.tables import read_table


def test_publish_payload_dry_run(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inv = read_table(spark, data_dir, "card_inventory")
    items = P.publish_portal_payload(inv)
    seen = []
    path = P.write_publish_payload(items, scratch_dir + "/payload", preview=seen.append)
    payloads = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert sum(len(p["items"]) for p in payloads) == inv.count()
    version = P.compute_source_version(inv).first().source_version
    assert {p["source_version"] for p in payloads} == {version}
    assert seen and seen[0]["item_id"] == min((r.item_id for r in inv.collect()), key=lambda s: s.encode())
