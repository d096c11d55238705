"""Upgrade of early canonical records to the current canonical layout.

Early records are already nested but carry numeric or missing confidence,
free-form classifications, untyped subjects and null booleans.  The record is
rewritten as a ``map<string,variant>`` so every key it holds, unknown ones
included, is carried over untouched; only the listed fields change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions import json as J
from cardwright.operators.migrate_flat import early_confidence

KEY = ["file_name", "record_no"]

# The twelve classification values of the canonical schema, in schema order.
CLASSIFICATIONS = [
    "Base", "Insert", "Parallel", "Checklist", "Promotional", "Game Card",
    "Proof", "Sample", "Sticker", "Team Set", "Oddball", "Other",
]
LEGACY_BASE_LABEL = "Sports Trading Card"


def early_records(records: DataFrame) -> DataFrame:
    return records.where((F.col("status") == "ok") & (F.col("generation") == "early"))


def _doc() -> Column:
    return F.col("doc")


def _empty_object() -> Column:
    return F.create_map().cast(J.OBJECT)


def early_classification(value: Column) -> Column:
    text = J.as_string(value)
    return (
        F.when(text.isin(*CLASSIFICATIONS), text)
        .when(text == LEGACY_BASE_LABEL, F.lit("Base"))
        .otherwise(F.lit("Other"))
    )


def classification_value() -> Column:
    attributes = J.get(_doc(), "attributes")
    return F.when(J.is_object(attributes), J.get(_doc(), "attributes", "classification"))


def normalize_early_classification(early: DataFrame) -> DataFrame:
    return early.select(*KEY, early_classification(classification_value()).alias("classification"))


def migrated_subjects() -> Column:
    """Object subjects only, each given a type when it has none (player when named)."""
    items = J.as_array(J.get(_doc(), "subjects"))
    objects = F.filter(F.transform(items, J.as_object), lambda m: m.isNotNull())

    def typed(m: Column) -> Column:
        kind = F.when(J.truthy(m["name"]), F.lit("player")).otherwise(F.lit("team"))
        filled = J.set_keys(m, {"type": J.variant_of(kind)})
        return J.object_of(F.when(F.map_contains_key(m, "type"), m).otherwise(filled))

    out = F.transform(objects, typed)
    return F.coalesce(out, F.array().cast(J.ARRAY))


def migrate_early_subjects(early: DataFrame) -> DataFrame:
    return early.select(*KEY, F.to_json(J.object_of(migrated_subjects())).alias("subjects"))


def early_confidence_value() -> Column:
    pipeline = J.get(_doc(), "pipeline")
    return F.when(J.is_object(pipeline), J.get(_doc(), "pipeline", "confidence"))


def migrate_early_canonical_batches(early: DataFrame) -> DataFrame:
    """Early record upgraded in place; returned as JSON text."""
    doc = J.as_object(_doc())
    attributes = F.coalesce(J.as_object(J.get(_doc(), "attributes")), _empty_object())
    attributes = J.set_keys(attributes, {
        "classification": J.variant_of(early_classification(classification_value())),
        "parallel": J.variant_of(J.is_true(J.get(_doc(), "attributes", "parallel"))),
        "rookie": J.variant_of(J.is_true(J.get(_doc(), "attributes", "rookie"))),
    })
    pipeline = F.coalesce(J.as_object(J.get(_doc(), "pipeline")), _empty_object())
    pipeline = J.set_keys(pipeline, {
        "confidence": J.variant_of(early_confidence(early_confidence_value())),
        "review_required": J.variant_of(J.is_true(J.get(_doc(), "pipeline", "review_required"))),
    })
    images = F.coalesce(J.get(_doc(), "images"), J.object_of(_empty_object()))
    record = J.set_keys(doc, {
        "images": images,
        "subjects": J.object_of(migrated_subjects()),
        "attributes": J.object_of(attributes),
        "pipeline": J.object_of(pipeline),
    })
    return early.select(*KEY, F.to_json(J.object_of(record)).alias("record"))
