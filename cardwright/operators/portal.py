"""Portal publication: the id gate, a content fingerprint, item projection and payload files."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.text import ustrip
from cardwright.sources import snapshots

# Items per written payload file.
PAYLOAD_CHUNK_ITEMS = 5_000

PORTAL_COLUMNS = ["item_id", "player_name", "team", "year", "manufacturer", "set_name", "card_number",
                  "classification", "image_front_url", "image_back_url", "recommended_price_cents"]


def primary_subject() -> Column:
    """First subject whose type is exactly 'player' (null when there is none)."""
    players = F.filter(F.col("subjects"), lambda s: F.coalesce(s["type"] == "player", F.lit(False)))
    return F.get(players, 0)


def primary_subjects(inventory: DataFrame) -> DataFrame:
    p = primary_subject()
    return inventory.select("item_id", p["name"].alias("name"), p["team"].alias("team"))


def project_portal_items(inventory: DataFrame) -> DataFrame:
    p = primary_subject()
    return inventory.select(
        "item_id",
        p["name"].alias("player_name"),
        p["team"].alias("team"),
        F.col("card.year").alias("year"),
        F.col("card.manufacturer").alias("manufacturer"),
        F.col("card.set").alias("set_name"),
        F.col("card.card_number").alias("card_number"),
        F.col("attributes.classification").alias("classification"),
        F.lit(None).cast("string").alias("image_front_url"),
        F.lit(None).cast("string").alias("image_back_url"),
        F.lit(None).cast("bigint").alias("recommended_price_cents"),
    )


def first_invalid_inventory_id(inventory: DataFrame) -> DataFrame:
    """The first unusable or repeated id in id order (nulls first), as at most one row.

    Works on the per-id counts only: the position of the first offending item
    is the number of items ordered before it, so no global sort is needed.
    """
    per_id = inventory.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("item_id").isNotNull() & (ustrip(F.col("item_id")) == "")
    stats = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("item_id").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.min(F.when(blank, F.col("item_id"))).alias("first_blank"),
        F.min(F.when(F.col("item_id").isNotNull() & (F.col("n") >= 2), F.col("item_id"))).alias("first_dup"),
    )
    target = (
        F.when(F.col("total") == 0, F.struct(F.lit("empty").alias("kind"), F.lit(None).cast("string").alias("id")))
        .when(F.col("nulls") > 0, F.struct(F.lit("invalid_id").alias("kind"), F.lit(None).cast("string").alias("id")))
        .when(F.col("first_blank").isNotNull(), F.struct(F.lit("invalid_id").alias("kind"), F.col("first_blank").alias("id")))
        .when(F.col("first_dup").isNotNull(), F.struct(F.lit("duplicate_id").alias("kind"), F.col("first_dup").alias("id")))
    )
    chosen = stats.select("nulls", target.alias("t")).where(F.col("t").isNotNull())
    target_id = chosen.select("t.id").scalar()
    smaller = per_id.where(F.col("item_id") < target_id).agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    index = (
        F.when(F.col("t.kind") == "empty", F.lit(None))
        .when(F.col("t.id").isNull(), F.lit(0))
        .when(F.col("t.kind") == "duplicate_id", F.col("nulls") + smaller + 1)
        .otherwise(F.col("nulls") + smaller)
    )
    return chosen.select(F.col("t.kind").alias("kind"), F.col("t.id").alias("item_id"),
                         index.cast("bigint").alias("index"))


def compute_source_version(inventory: DataFrame) -> DataFrame:
    """Order-independent SHA-256 fingerprint of the inventory rows as a multiset.

    Each row is hashed (SHA-256 of its JSON form, nulls written); the four
    64-bit words of the row hashes are summed column-wise as exact decimals, and
    the sums with the row count are hashed again.  Equal multisets give equal
    versions regardless of order or partitioning; any change, addition,
    removal or repetition of a row changes it.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in inventory.columns]), {"ignoreNullFields": "false"})
    h = F.sha2(row, 256)
    words = [F.conv(F.substring(h, 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)") for i in range(4)]
    sums = inventory.select(*[w.alias(f"w{i}") for i, w in enumerate(words)]).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f"w{i}").cast("decimal(38,0)").alias(f"s{i}") for i in range(4)]
    )
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"),
                                *[F.coalesce(F.col(f"s{i}").cast("string"), F.lit("0")) for i in range(4)]), 256)
    return sums.select(digest.alias("source_version"))


def publish_portal_payload(inventory: DataFrame) -> DataFrame:
    """Projected items with the inventory's source version, in id order; fails on a bad id."""
    gate = first_invalid_inventory_id(inventory)
    found = gate.collect()
    if found:
        raise ValueError(f"inventory id gate failed: {found[0].asDict()}")
    version = compute_source_version(inventory).scalar()
    return project_portal_items(inventory).withColumn("source_version", version).orderBy("item_id")


def write_publish_payload(items: DataFrame, root: str, preview: Callable[[dict], None] | None = None,
                          sender: Callable[[str], None] | None = None) -> str:
    """Write payload files ``{source_version, items}`` in id-ordered chunks.

    Dry run by default: the payloads are written and the first item is handed
    to ``preview``; nothing is sent unless a ``sender`` is given explicitly.
    """
    total = items.count()
    chunks = max(1, -(-total // PAYLOAD_CHUNK_ITEMS))
    ranged = items.repartitionByRange(chunks, "item_id").withColumn("chunk", F.spark_partition_id())
    item = F.struct(*[F.col(c) for c in PORTAL_COLUMNS])
    grouped = ranged.groupBy("chunk", "source_version").agg(
        F.sort_array(F.collect_list(F.struct(F.col("item_id").alias("k"), item.alias("v")))).alias("items")
    )
    payload = grouped.select(
        "chunk",
        F.to_json(F.struct("source_version", F.transform("items", lambda x: x["v"]).alias("items")),
                  {"ignoreNullFields": "false"}).alias("value"),
    )
    path = snapshots.write_snapshot(payload.orderBy("chunk").select("value"), root, fmt="text")
    first = items.limit(1).collect()
    if preview is not None and first:
        preview(first[0].asDict())
    if sender is not None:
        for row in items.sparkSession.read.text(path).toLocalIterator():
            sender(row.value)
    return path


def inventory_documents(inventory: DataFrame) -> DataFrame:
    """Each item as a canonical JSON document: nulls kept, card_number typed back."""
    card = F.col("card")
    number = F.when(card["card_number_is_integer"], F.parse_json(card["card_number"])).otherwise(
        card["card_number"].cast("variant")
    )
    card_doc = F.struct(
        card["year"].alias("year"), card["manufacturer"].alias("manufacturer"), card["brand"].alias("brand"),
        card["set"].alias("set"), card["subset"].alias("subset"), card["title"].alias("title"),
        number.alias("card_number"), card["language"].alias("language"), card["copyright"].alias("copyright"),
    )
    cols = []
    for c in ["item_id", "schema_version", "entity", "images", "card", "subjects", "attributes", "condition",
              "ocr", "notes", "pipeline"]:
        value = F.when(card.isNotNull(), card_doc) if c == "card" else F.col(c)
        cols.append(value.alias(c))
    return inventory.select("item_id", F.to_json(F.to_variant_object(F.struct(*cols))).alias("document"))


def export_inventory_json(inventory: DataFrame) -> DataFrame:
    return inventory_documents(inventory)


def write_inventory_json(inventory: DataFrame, root: str) -> str:
    """Documents sorted by id as JSON lines, committed only after a complete write."""
    docs = inventory_documents(inventory).orderBy("item_id").select(F.col("document").alias("value"))
    return snapshots.write_snapshot(docs, root, fmt="text")


# Reference SQL (DuckDB, tables registered as views) for the projections.
PRIMARY_SUBJECTS_SQL = """
SELECT item_id, p.name AS name, p.team AS team
FROM (SELECT item_id, list_filter(subjects, lambda s: s.type = 'player')[1] AS p FROM card_inventory)
"""

PROJECT_PORTAL_ITEMS_SQL = """
SELECT item_id, p.name AS player_name, p.team AS team, card.year AS year, card.manufacturer AS manufacturer,
       card."set" AS set_name, card.card_number AS card_number, attributes.classification AS classification,
       NULL::VARCHAR AS image_front_url, NULL::VARCHAR AS image_back_url, NULL::BIGINT AS recommended_price_cents
FROM (SELECT *, list_filter(subjects, lambda s: s.type = 'player')[1] AS p FROM card_inventory)
"""
