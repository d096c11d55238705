"""Reports on card facts against plain loops over the inventory."""

import calendar
import datetime
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from cardwright.plans import jobs
from tests.conftest import rows_of


def text(value):
    return unicodedata.normalize("NFC", " ".join((value or "").split())).casefold() or None


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, last[j + 1] + 1, last[j] + (x != y)))
    return row[-1]


def test_rules_between_facts_match_all_combinations(spark, data_dir):
    items = {}
    for r in rows_of(data_dir, "card_inventory"):
        player = next((s for s in r["subjects"] if s["type"] == "player"), {"name": None, "team": None})
        facts = {name: text(r["card"][name]) for name in ("manufacturer", "brand", "set", "subset", "card_number")}
        items[r["item_id"]] = facts | {"sport": text(r["entity"]["sport"]), "year": r["card"]["year"], "player": text(player["name"]), "team": text(player["team"])}
    names, want = sorted(next(iter(items.values()))), {}
    for size in (1, 2, 3):
        for decided in names:
            for determining in combinations([n for n in names if n != decided], size):
                if any((fewer, decided) in want for k in range(1, size) for fewer in combinations(determining, k)):
                    continue
                groups = defaultdict(list)
                for item_id, facts in items.items():
                    if all(facts[n] is not None for n in (*determining, decided)):
                        groups[tuple(facts[n] for n in determining)].append((facts[decided], item_id))
                groups = [g for g in groups.values() if len(g) > 1]
                breaking = []
                for g in groups:
                    counts = Counter(value for value, _ in g)
                    right = min(counts, key=lambda v: (-counts[v], v))
                    breaking += [item_id for value, item_id in g if value != right]
                concerned = sum(map(len, groups))
                if concerned and concerned * 20 >= len(items) and len(breaking) * 20 <= concerned:
                    want[determining, decided] = (concerned, sorted(breaking))
    got = {(tuple(r["determining"].split(",")), r["decided"]): (r["items"], r["breaking"]) for r in jobs.find_contradicting_card_facts(spark, data_dir).collect()}
    assert got == want
