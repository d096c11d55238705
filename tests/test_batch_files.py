"""Batch files written by the test, cut into many blocks, against the json module."""

import json
import os
import random

import pytest

from cardwright.sources import batch_files

# Made up: valid and damaged JSON files, with brackets, quotes, commas and escapes where they mislead.
TRICKY = ['a,b', '],[', '"', '\\', '\\",', '{"x":[1,2', 'é, 😀', '\n,\r\n', '']
FILES = {
    "empty array.json": "[]", "spaced+array.json": " [ \n ] \r\n", "archive/one.json": "[{}]", "a b/c%20d.json": '[{"a": 1}, 2]',
    "scalars.json": '[1, null, "x,y", [1, {"a": [2, 3]}], true, {"b": "]"}]',
    "object.json": '{"cards": [1, 2], "count": 825}', "empty object.json": " {} ", "number.json": "42", "text.json": '"a,b],["', "null.json": "null",
    "nothing.json": "", "blank.json": "  \n", "comma.json": ",", "cut.json": '[{"a": 1}, {"b": ', "open string.json": '[1, "a, 2]', "not closed.json": "[1, 2",
    "trailing comma.json": "[1, 2,]", "comma after.json": "[1, 2],", "only commas.json": "[,]", "two values.json": "[1] [2]", "two arrays.json": "[1],[2]",
    "more closed.json": "[1, 2]]", "wrong bracket.json": "[1, 2}", "crossed.json": '[{"a": [1}, 2]]', "bad escape.json": '["a\\,b", 1]',
    "key only.json": '{"a"}', "object comma.json": '{"a": 1,}', "fault at the end.json": json.dumps([{"k": TRICKY}] * 60)[:-1] + ", x]",
}


def expected(name, text):
    try:
        value = json.loads(text)
    except ValueError:
        return [(name, None, "malformed", None)]
    if not isinstance(value, list):
        return [(name, None, "not_array", None)]
    return [(name, i + 1, "ok" if isinstance(v, dict) else "not_object", json.dumps(v, sort_keys=True)) for i, v in enumerate(value)]


@pytest.fixture(scope="module")
def many_records():
    rng = random.Random(3)
    value = lambda depth: rng.choice(TRICKY) if depth == 0 or rng.random() < 0.4 else (
        [value(depth - 1) for _ in range(rng.randrange(4))] if rng.random() < 0.5 else {rng.choice(TRICKY): value(depth - 1) for _ in range(rng.randrange(4))})
    return [value(4) for _ in range(1500)]


def test_elements_and_faults_of_files(spark, many_records, scratch_dir):
    files = FILES | {"batch0001.json": json.dumps(many_records, ensure_ascii=False, indent=1), "batch0002.json": json.dumps(many_records[:700], separators=(",", ":"))}
    for name, text in files.items():
        path = os.path.join(scratch_dir, "delivered", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
    sizes = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        pieces = batch_files._pieces(spark, f"{scratch_dir}/delivered")
        assert pieces.where("file_name = 'batch0001.json'").select("block").distinct().count() > 20
        got = batch_files.read_batch_files(spark, f"{scratch_dir}/delivered").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    found = sorted(((r["file_name"], r["record_no"], r["status"], r["body"] and json.dumps(json.loads(r["body"]), sort_keys=True)) for r in got), key=str)
    want = sorted((row for name, text in files.items() for row in expected(name, text)), key=str)
    assert found == want


def test_text_is_put_together_to_whole_elements_at_once(spark, scratch_dir, monkeypatch):
    """Made-up records with many commas inside each, in blocks of 100 commas."""
    monkeypatch.setattr(batch_files, "COMMAS_IN_BLOCK", 100)
    records = [{"id": i, "name": f"card {i}", "sizes": [1, 2, {"a": [i, i], "b": None}], "subjects": [{"k": 1, "l": 2}] * 5} for i in range(200)]
    root = os.path.join(scratch_dir, "delivered")
    os.makedirs(root)
    with open(os.path.join(root, "batch0001.json"), "w", encoding="utf-8") as out:
        json.dump(records, out)
    pieces = batch_files._pieces(spark, root)
    blocks = pieces.select("block").distinct().count()
    assert blocks > 20
    assert pieces.count() <= len(records) + 6 * blocks  # there are 17 commas a record
    got = batch_files.read_batch_files(spark, root).orderBy("record_no").collect()
    assert [(r["record_no"], json.loads(r["body"])) for r in got] == [(i + 1, r) for i, r in enumerate(records)]
