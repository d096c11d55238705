import json
from collections import defaultdict

import pytest
from cardwright.sources import snapshots
from cardwright.sources.tables import read_table


def test_snapshot_commit(spark, scratch_dir):
    root = scratch_dir + "/inv"
    assert snapshots.current_path(spark, root) is None
    snapshots.write_snapshot(spark.range(3), root)
    first = snapshots.current_path(spark, root)
    snapshots.write_snapshot(spark.range(5), root)
    assert snapshots.current_path(spark, root) != first
    assert snapshots.read_snapshot(spark, root).count() == 5
