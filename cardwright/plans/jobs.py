"""Runnable jobs: each takes a session and the folder holding the catalogue tables.

Every job reads the tables it needs as ``<data_dir>/<table>.parquet`` and
returns the DataFrame of its result without collecting it.  Parameters that a
deployment sets (the request list, the public image base URL) have defaults
here and can be passed explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators import card_facts, history, learn, listing_value, listings, merge, migrate_early, migrate_flat, normalize
from cardwright.operators import portal, printed_text, quality, scan_partners, scans, validate, vocabulary
from cardwright.plans import deliveries, refresh
from cardwright.session import checkpoint_dir, configure, stored
from cardwright.sources import batches
from cardwright.sources.tables import read_table

DEFAULT_REQUEST = "golden-smoke"
LAST_MERGE = "2025-09-01 00:00:00 UTC"
LAST_FEED_SENT = "2026-07-01 00:00:00 UTC"
BASE = listings.DEFAULT_IMAGE_BASE


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.parsed_records(_t(spark, data_dir, "raw_records"))


def _mergeable(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.mergeable_records(_records(spark, data_dir))


# --- delivery -------------------------------------------------------------


def ingest_batch_records(spark, data_dir):
    return batches.ingest_batch_records(_t(spark, data_dir, "raw_records"))


def check_batch_structure(spark, data_dir):
    return batches.check_batch_structure(_t(spark, data_dir, "raw_records"))


def discover_mergeable_batches(spark, data_dir):
    return batches.discover_mergeable_batches(_t(spark, data_dir, "raw_records"))


def batch_record_counts(spark, data_dir):
    return batches.batch_record_counts(_t(spark, data_dir, "raw_records"))


def redelivered_records(spark, data_dir):
    return batches.redelivered_records(_t(spark, data_dir, "raw_records"))


def cross_batch_id_conflicts(spark, data_dir):
    return batches.cross_batch_id_conflicts(_records(spark, data_dir))


def approx_distinct_items_per_batch(spark, data_dir):
    return batches.approx_distinct_items_per_batch(_records(spark, data_dir))


# --- migration and normalization -------------------------------------------


def _flat(spark, data_dir):
    return migrate_flat.flat_records(_records(spark, data_dir))


def migrate_flat_batches(spark, data_dir):
    return migrate_flat.migrate_flat_batches(
        _flat(spark, data_dir), _t(spark, data_dir, "insert_sets"), _t(spark, data_dir, "position_terms")
    )


def assign_legacy_item_ids(spark, data_dir):
    return migrate_flat.assign_legacy_item_ids(_flat(spark, data_dir))


def classify_legacy_records(spark, data_dir):
    return migrate_flat.classify_legacy_records(_flat(spark, data_dir), _t(spark, data_dir, "insert_sets"))


def build_legacy_subjects(spark, data_dir):
    return migrate_flat.build_legacy_subjects(_flat(spark, data_dir), _t(spark, data_dir, "position_terms"))


def extract_condition_observations(spark, data_dir):
    return migrate_flat.extract_condition_observations(_flat(spark, data_dir))


def build_legacy_notes(spark, data_dir):
    return migrate_flat.build_legacy_notes(_flat(spark, data_dir))


def normalize_confidence_labels(spark, data_dir):
    return migrate_flat.normalize_confidence_labels(_records(spark, data_dir))


def migrate_early_canonical_batches(spark, data_dir):
    return migrate_early.migrate_early_canonical_batches(migrate_early.early_records(_records(spark, data_dir)))


def normalize_early_classification(spark, data_dir):
    return migrate_early.normalize_early_classification(migrate_early.early_records(_records(spark, data_dir)))


def migrate_early_subjects(spark, data_dir):
    return migrate_early.migrate_early_subjects(migrate_early.early_records(_records(spark, data_dir)))


def rename_old_key_names(spark, data_dir):
    return normalize.rename_old_key_names(normalize.raw_file_records(_records(spark, data_dir)))


def apply_card_defaults(spark, data_dir):
    return normalize.apply_card_defaults(normalize.raw_file_records(_records(spark, data_dir)))


def reject_malformed_structures(spark, data_dir):
    return normalize.reject_malformed_structures(normalize.raw_file_records(_records(spark, data_dir)))


def normalize_extraction_batches(spark, data_dir):
    return normalize.normalize_extraction_batches(
        normalize.normalizable_records(_records(spark, data_dir)),
        _t(spark, data_dir, "insert_sets"),
        _t(spark, data_dir, "position_terms"),
    )


def infer_subject_positions(spark, data_dir):
    return normalize.infer_subject_positions(_t(spark, data_dir, "card_inventory"), _t(spark, data_dir, "position_terms"))


def reclassify_by_insert_sets(spark, data_dir):
    return normalize.reclassify_by_insert_sets(_t(spark, data_dir, "card_inventory"), _t(spark, data_dir, "insert_sets"))


# --- validation and merge ------------------------------------------------------


def validate_batch_records(spark, data_dir):
    return validate.validate_batch_records(_records(spark, data_dir))


def validation_error_summary(spark, data_dir):
    return validate.validation_error_summary(_records(spark, data_dir))


def merge_inventory(spark, data_dir):
    return merge.merge_inventory(_mergeable(spark, data_dir))


def upsert_inventory_batches(spark, data_dir):
    return merge.upsert_inventory_batches(_t(spark, data_dir, "card_inventory"), _mergeable(spark, data_dir))


def find_missing_item_ids(spark, data_dir):
    return merge.find_missing_item_ids(_mergeable(spark, data_dir))


def find_duplicate_item_ids(spark, data_dir):
    return merge.find_duplicate_item_ids(_mergeable(spark, data_dir))


def inventory_snapshot_diff(spark, data_dir):
    old = _t(spark, data_dir, "card_inventory")
    return merge.inventory_snapshot_diff(old, merge.upsert_inventory_batches(old, _mergeable(spark, data_dir)))


def build_item_history(spark, data_dir):
    return history.build_item_history(_t(spark, data_dir, "raw_records"))


def merge_new_deliveries(spark, data_dir, last_run: str = LAST_MERGE):
    """Merges what came before ``last_run``, then the rest, and reports the files as the second merge found them."""
    raw, root = _t(spark, data_dir, "raw_records"), f"{checkpoint_dir(spark)}/inventory-{uuid.uuid4().hex}"
    before = F.col("delivered_at") < F.lit(last_run).cast("timestamp")
    for seen in (raw.where(before), raw.where(~before)):
        deliveries.merge_deliveries(_t(spark, data_dir, "card_inventory"), seen, root)
    return deliveries.merged_files(spark, root)


def merge_quarantine(spark, data_dir):
    return merge.merge_quarantine(_mergeable(spark, data_dir))


def trace_batches_to_feed(spark, data_dir):
    upserted = stored(upsert_inventory_batches(spark, data_dir))
    return quality.trace_batches_to_feed(_t(spark, data_dir, "raw_records"), _mergeable(spark, data_dir), upserted,
                                         _t(spark, data_dir, "price_approvals"))


def measure_extraction_agreement(spark, data_dir):
    canonical = refresh.canonical_records(
        _records(spark, data_dir), _t(spark, data_dir, "insert_sets"), _t(spark, data_dir, "position_terms"))
    return quality.measure_extraction_agreement(canonical, _t(spark, data_dir, "card_inventory"))


# --- listings and feeds -------------------------------------------------------------


def _inv(spark, data_dir):
    return _t(spark, data_dir, "card_inventory")


def build_listing_titles(spark, data_dir):
    return listings.build_listing_titles(_inv(spark, data_dir))


def build_picture_urls(spark, data_dir, base: str = BASE):
    return listings.build_picture_urls(_inv(spark, data_dir), base)


def build_draft_listings(spark, data_dir, base: str = BASE):
    return listings.listing_records(_inv(spark, data_dir), base=base)


def check_listing_item_ids(spark, data_dir):
    return listings.check_listing_item_ids(_inv(spark, data_dir))


def apply_price_approvals(spark, data_dir):
    return listings.apply_price_approvals(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"))


def export_upload_feed(spark, data_dir, base: str = BASE):
    return listings.export_upload_feed(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"), base)


def export_approved_feed(spark, data_dir, base: str = BASE):
    return listings.export_approved_feed(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"), base)


def report_listing_value(spark, data_dir):
    return listing_value.report_listing_value(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"))


def check_export_eligibility(spark, data_dir, base: str = BASE):
    return listings.check_export_eligibility(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"), base)


def map_marketplace_conditions(spark, data_dir):
    return listings.map_marketplace_conditions(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"))


def map_graded_conditions(spark, data_dir):
    return listings.map_graded_conditions(_inv(spark, data_dir), _t(spark, data_dir, "grade_reports"))


def plan_feed_changes(spark, data_dir, since: str = LAST_FEED_SENT, base: str = BASE):
    return listings.plan_feed_changes(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"), since, base)


def map_item_aspects(spark, data_dir):
    return listings.map_item_aspects(_inv(spark, data_dir))


def build_item_descriptions(spark, data_dir):
    return listings.build_item_descriptions(_inv(spark, data_dir))


def export_template_feed(spark, data_dir, request: str = DEFAULT_REQUEST, base: str = BASE):
    return listings.export_template_feed(_inv(spark, data_dir), _t(spark, data_dir, "requested_items"), request, base)


def select_requested_items(spark, data_dir, request: str = DEFAULT_REQUEST):
    return listings.select_requested_items(_inv(spark, data_dir), _t(spark, data_dir, "requested_items"), request)


def missing_requested_items(spark, data_dir):
    return listings.missing_requested_items(_inv(spark, data_dir), _t(spark, data_dir, "requested_items"))


# --- portal -----------------------------------------------------------------------


def publish_portal_payload(spark, data_dir):
    return portal.publish_portal_payload(_inv(spark, data_dir))


def first_invalid_inventory_id(spark, data_dir):
    return portal.first_invalid_inventory_id(_inv(spark, data_dir))


def compute_source_version(spark, data_dir):
    return portal.compute_source_version(_inv(spark, data_dir))


def primary_subjects(spark, data_dir):
    return portal.primary_subjects(_inv(spark, data_dir))


def project_portal_items(spark, data_dir):
    return portal.project_portal_items(_inv(spark, data_dir))


def export_inventory_json(spark, data_dir):
    return portal.export_inventory_json(_inv(spark, data_dir))


# --- scans and quality ----------------------------------------------------------------


def pair_scan_images(spark, data_dir):
    return scans.pair_scan_images(_t(spark, data_dir, "scan_images"))


def propose_scan_partners(spark, data_dir, window: str = scan_partners.WINDOW):
    return scan_partners.propose_scan_partners(_t(spark, data_dir, "scan_images"), window)


def plan_picture_uploads(spark, data_dir, base: str = BASE):
    return scans.plan_picture_uploads(_inv(spark, data_dir), _t(spark, data_dir, "scan_images"), base)


def scan_coverage_report(spark, data_dir):
    return scans.scan_coverage_report(_inv(spark, data_dir), _t(spark, data_dir, "scan_images"))


def audit_vocabulary(spark, data_dir):
    return quality.audit_vocabulary(_inv(spark, data_dir), _t(spark, data_dir, "vocabulary"))


def suggest_vocabulary_repairs(spark, data_dir):
    return vocabulary.suggest_vocabulary_repairs(_inv(spark, data_dir), _t(spark, data_dir, "vocabulary"), _t(spark, data_dir, "insert_sets"))


def find_contradicting_card_facts(spark, data_dir):
    return card_facts.find_contradicting_card_facts(_inv(spark, data_dir))


def check_cards_against_ocr(spark, data_dir):
    return printed_text.check_cards_against_ocr(_inv(spark, data_dir))


def report_set_completeness(spark, data_dir):
    return card_facts.report_set_completeness(_inv(spark, data_dir))


def review_queue(spark, data_dir):
    return quality.review_queue(_inv(spark, data_dir))


def duplicate_card_candidates(spark, data_dir):
    return quality.duplicate_card_candidates(_inv(spark, data_dir))


def duplicate_card_clusters(spark, data_dir):
    return quality.duplicate_card_clusters(_inv(spark, data_dir), _t(spark, data_dir, "scan_images"))


def approx_frequent_subjects(spark, data_dir):
    return quality.approx_frequent_subjects(_inv(spark, data_dir))


def approx_price_quantiles(spark, data_dir):
    return quality.approx_price_quantiles(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"))


# --- learned jobs --------------------------------------------------------------------------


def predict_missing_sport(spark, data_dir):
    return learn.predict_missing_sport(_inv(spark, data_dir))


def predict_review_required(spark, data_dir):
    records = refresh.canonical_records(
        _records(spark, data_dir), _t(spark, data_dir, "insert_sets"), _t(spark, data_dir, "position_terms"))
    return learn.predict_review_required(_inv(spark, data_dir), records)


def recommend_prices(spark, data_dir):
    return learn.recommend_prices(_inv(spark, data_dir), _t(spark, data_dir, "price_approvals"))
