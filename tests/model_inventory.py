"""Brute-force Python models of the inventory-side rules, used as test oracles."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

BASE = "https://img.test/c/"


def pictures(item, base=BASE):
    out = []
    for side in ("front", "back"):
        img = (item["images"] or {}).get(side) or {}
        f = img.get("filename")
        if f:
            seg = f.rsplit("/", 1)[-1]
            dot = seg.rfind(".")
            seg = seg[:dot] + ".webp" if dot > 0 else seg + ".webp"
            out.append(base.rstrip("/") + "/" + seg)
    return out


def money(v):
    return "%.2f" % v


def reasons(item, s, base=BASE):
    out = []
    if not s["approved"]:
        out.append("not_approved")
    if not s["approved_price"]:
        out.append("no_price")
    if not pictures(item, base):
        out.append("no_images")
    return out


def primary(item):
    for s in item["subjects"] or []:
        if s["type"] == "player":
            return s
    return None


def pair_scans(scans):
    out = {}
    for s in scans:
        name = s["file_name"]
        dot = name.rfind(".")
        stem = name[:dot] if dot >= 0 else name
        if stem.endswith("_a"):
            side = "front"
        elif stem.endswith("_b"):
            side = "back"
        else:
            continue
        key = stem[:-2]
        cur = out.setdefault(key, {"front": None, "back": None})
        if cur[side] is None or (s["scanned_at"], s["scan_id"]) > (cur[side]["scanned_at"], cur[side]["scan_id"]):
            cur[side] = s
    return out
