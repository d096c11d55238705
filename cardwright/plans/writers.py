"""Jobs that write their results: ingest tables, migrated and normalized batches.

Each writer commits a complete snapshot (see ``sources.snapshots``), so a
rerun or a restart after a failure never leaves rows written twice or a
half-written output visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.operators import card_facts, history, listings, merge, migrate_early, migrate_flat, normalize, scans
from cardwright.sources import batches, sinks, snapshots


def write_ingest(raw: DataFrame, records_root: str, quarantine_root: str) -> tuple[str, str]:
    """Readable records and the quarantine (other statuses), each keyed by file and position."""
    ingested = batches.ingest_batch_records(raw)
    ok = ingested.where(F.col("status") == batches.STATUS_OK)
    bad = ingested.where(F.col("status") != batches.STATUS_OK)
    return (snapshots.write_snapshot(ok, records_root, partition_by=["batch_name"]),
            snapshots.write_snapshot(bad, quarantine_root))


def valid_files(raw: DataFrame) -> DataFrame:
    """Files whose root is an array of JSON objects only."""
    return batches.check_batch_structure(raw).where(F.col("valid")).select("file_name")


def write_migrated_flat(raw: DataFrame, insert_sets: DataFrame, position_terms: DataFrame, root: str) -> str:
    """One migrated batch per valid source file, named by batch name; invalid files are rejected whole."""
    records = batches.parsed_records(raw)
    out = migrate_flat.migrate_flat_batches(migrate_flat.flat_records(records), insert_sets, position_terms)
    out = out.join(valid_files(raw), "file_name", "left_semi").join(
        records.select("file_name", "record_no", "batch_name"), ["file_name", "record_no"])
    return sinks.write_json_records(out.orderBy("file_name", "record_no"), root, "batch_name")


def write_migrated_early(raw: DataFrame, root: str) -> str:
    """One upgraded batch per valid source file; invalid files are rejected whole."""
    records = batches.parsed_records(raw)
    out = migrate_early.migrate_early_canonical_batches(migrate_early.early_records(records))
    out = out.join(valid_files(raw), "file_name", "left_semi").join(
        records.select("file_name", "record_no", "batch_name"), ["file_name", "record_no"])
    return sinks.write_json_records(out.orderBy("file_name", "record_no"), root, "batch_name")


def write_normalized(raw: DataFrame, insert_sets: DataFrame, position_terms: DataFrame,
                     root: str, quarantine_root: str) -> tuple[str, str]:
    """Normalized batches per valid source file; a file with a malformed record is written not at all.

    The malformed records are quarantined with their reason.
    """
    records = batches.parsed_records(raw)
    candidates = normalize.normalizable_records(records)
    rejected = normalize.reject_malformed_structures(candidates)
    out = normalize.normalize_extraction_batches(candidates, insert_sets, position_terms)
    out = out.join(valid_files(raw), "file_name", "left_semi").join(rejected.select("file_name").distinct(), "file_name", "left_anti").join(
        records.select("file_name", "record_no", "batch_name"), ["file_name", "record_no"])
    written = sinks.write_json_records(out.orderBy("file_name", "record_no"), root, "batch_name")
    return written, snapshots.write_snapshot(rejected, quarantine_root)


def write_item_history(raw: DataFrame, root: str) -> str:
    """Every version of each item; each run replaces the history as a whole, so no version is written twice."""
    return snapshots.write_snapshot(history.build_item_history(raw), root)


def write_upsert(inventory: DataFrame, raw: DataFrame, root: str, quarantine_root: str) -> tuple[str, str]:
    """The inventory with all valid batch records applied, and the records set aside with their reasons.

    The quarantine is written first: a new inventory never appears without the list of what it lacks.
    """
    mergeable = merge.mergeable_records(batches.parsed_records(raw))
    quarantine = snapshots.write_snapshot(merge.merge_quarantine(mergeable), quarantine_root)
    return snapshots.write_snapshot(merge.upsert_inventory_batches(inventory, mergeable), root), quarantine


def write_corrected_inventory(inventory: DataFrame, insert_sets: DataFrame, position_terms: DataFrame, root: str) -> str:
    """The inventory with classes from the insert sets and positions from the printed text."""
    classified = normalize.reclassify_inventory(inventory, insert_sets).select(inventory.columns)
    return snapshots.write_snapshot(normalize.infer_inventory_positions(classified, position_terms).select(inventory.columns), root)


def write_listings(inventory: DataFrame, approvals: DataFrame, root: str, unmatched_root: str, base: str = listings.DEFAULT_IMAGE_BASE) -> tuple[str, str]:
    """Listings by item with all decisions applied, and the decisions that match no item.

    Fails before anything is written if item ids are missing or repeated once stripped.
    """
    faults = listings.check_listing_item_ids(inventory).limit(5).collect()
    if faults:
        raise ValueError(f"no listings without unique item ids, but found {', '.join(f'{f.kind} {f.item_id!r}' for f in faults)}")
    unmatched = snapshots.write_snapshot(listings.unmatched_decisions(inventory, approvals), unmatched_root)
    return snapshots.write_snapshot(listings.listing_records(inventory, approvals, base), root), unmatched


def write_approved_feed(inventory: DataFrame, approvals: DataFrame, root: str, excluded_root: str, base: str = listings.DEFAULT_IMAGE_BASE) -> tuple[str, str]:
    """The feed of listings that may be exported, and the others with the reasons why not."""
    excluded = snapshots.write_snapshot(listings.excluded_listings(inventory, approvals, base), excluded_root)
    return listings.write_upload_feed(listings.export_approved_feed(inventory, approvals, base), root), excluded


def write_picture_uploads(inventory: DataFrame, images: DataFrame, root: str, open_root: str, base: str = listings.DEFAULT_IMAGE_BASE) -> tuple[str, str]:
    """Pictures that are ready to be published, and those that are missing or in conflict."""
    plan = scans.plan_picture_uploads(inventory, images, base)
    return snapshots.write_snapshot(plan.where("status = 'ready'"), root), snapshots.write_snapshot(plan.where("status <> 'ready'"), open_root)


def write_broken_facts(inventory: DataFrame, root: str) -> str:
    """Every item that breaks a rule between card facts, with its value and the one the rule asks for."""
    facts = card_facts.card_facts(inventory)
    rules = list(card_facts.rules_that_hold(facts))
    named = inventory.sparkSession.createDataFrame([(i, ",".join(d), decided) for i, (d, decided) in enumerate(rules)], "rule int, determining string, decided string")
    broken = card_facts.broken_rules(facts, rules) if rules else named.selectExpr("rule", "'' as item_id", "'' as value", "'' as right").where("false")
    return snapshots.write_snapshot(named.join(broken, "rule").drop("rule"), root)


def keep_sport_model(inventory: DataFrame, root: str) -> float:
    """Train the sport model, save it with its held-out accuracy under ``root``; returns the accuracy."""
    from cardwright.operators import learn

    trained = learn.train_sport_model(inventory)
    trained.save(inventory.sparkSession, root)
    return trained.score
