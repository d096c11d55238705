"""Scan partners and printed facts against plain versions."""

import random

import pytest

from cardwright.operators import scan_partners
from cardwright.operators.scans import pair_scan_images
from cardwright.plans import jobs
from cardwright.sources.tables import read_table
from tests.conftest import rows_of
from tests.test_card_facts import text

DAY = 86_400_000_000


def closest_first(fronts, backs, window):
    """Greedy matching over all pairs of (time, id)."""
    pairs, used = [], set()
    for gap, f, b in sorted((abs(x - y), f, b) for x, f in fronts for y, b in backs if abs(x - y) <= window):
        if not {("f", f), ("b", b)} & used:
            used |= {("f", f), ("b", b)}
            pairs.append((f, b, gap))
    return pairs


@pytest.mark.parametrize("spread", [40, 100_000])
def test_partners_match_a_greedy_search(spark, spread):
    rng = random.Random(spread)
    rows = [(f"s{i}_{rng.choice('ab')}.jpg", i, rng.randrange(spread)) for i in rng.sample(range(1000), 150)]
    scans = spark.createDataFrame(rows + rows[:20], "file_name string, scan_id long, s long").selectExpr("file_name", "scan_id", "timestamp_seconds(s) as scanned_at")
    side = lambda letter: [(s * 1_000_000, i) for name, i, s in rows if name.endswith(f"_{letter}.jpg")]
    pairs, left = scan_partners.match_scans(scans, "600 seconds")
    want = closest_first(side("a"), side("b"), 600_000_000)
    assert sorted(map(tuple, pairs.collect())) == sorted(want) and want
    assert left.count() == len(rows) - 2 * len(want)


def test_partners_of_the_tables(spark, data_dir):
    scans = {r["scan_id"]: r for r in rows_of(data_dir, "scan_images")}
    paired = pair_scan_images(read_table(spark, data_dir, "scan_images")).collect()
    micros = lambda i: round(scans[i]["scanned_at"].timestamp() * 1e6)
    fronts = [(micros(r["front_scan_id"]), r["front_scan_id"]) for r in paired if r["back_scan_id"] is None]
    backs = [(micros(r["back_scan_id"]), r["back_scan_id"]) for r in paired if r["front_scan_id"] is None]
    want = {(f, scans[f]["file_name"], b, scans[b]["file_name"], gap) for f, b, gap in closest_first(fronts, backs, DAY)}
    assert {tuple(r) for r in jobs.propose_scan_partners(spark, data_dir).collect()} == want
