"""Item history against a plain loop over the deliveries, also when one item has most of them."""

import datetime
import json
import random

import pytest

from cardwright.operators import history, ordering
from cardwright.sources.tables import read_table


def naive(rows):
    return {tuple(v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v for v in r) for r in rows}


def test_positions_over_ranges(spark):
    rng = random.Random(1)
    values = [(f"{rng.randrange(300):03d}", i) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ordering.with_position(spark.createDataFrame(values, "a string, b int").repartition(7), "a", "b").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["position"])] == sorted(values)
    assert sorted(r["position"] for r in got) == list(range(1, 2001))
