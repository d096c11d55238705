"""Migration of flat legacy records (both flat shapes) to canonical nested records.

Input is ``parsed_records`` restricted to generations ``flat_a`` and
``flat_b``: one row per record with its parsed ``doc`` VARIANT.  Every rule is a
column expression over ``doc``; the two lookups are broadcast joins against
one-row-per-key tables, so the whole migration is a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions import json as J
from cardwright.functions.text import casefold, strip_or_null
from cardwright.operators import lookups as L

FLAT_GENERATIONS = ("flat_a", "flat_b")
EXTRACTOR = "legacy-flat-v1"
GAME_CARD_MARK = "FOOTBALL CARD GAME"
PRODUCTION_NOTE = "Production note: "
# Severity words, in the order they are tried.
SEVERITY_WORDS = ["heavy", "moderate", "minor", "light"]

KEY = ["file_name", "record_no"]


def flat_records(records: DataFrame) -> DataFrame:
    """Readable flat records of ``parsed_records``."""
    return records.where((F.col("status") == "ok") & F.col("generation").isin(*FLAT_GENERATIONS))


def field(name: str) -> Column:
    return J.get(F.col("doc"), name)


def opt(name: str) -> Column:
    return J.optional_string(field(name))


def legacy_item_id() -> tuple[Column, Column]:
    """(item_id, generated): the first truthy id key, stripped, else a batch-scoped id."""
    candidates = [field("item_id"), field("sys_card_id"), field("file")]
    source = F.lit(None).cast("variant")
    for c in reversed(candidates):
        source = F.when(J.truthy(c), c).otherwise(source)
    own = strip_or_null(J.as_string(source))
    generated = F.format_string("MIG_%s_%04d", F.col("batch_name"), F.col("record_no"))
    return F.coalesce(own, generated), own.isNull()


def assign_legacy_item_ids(flat: DataFrame) -> DataFrame:
    item_id, generated = legacy_item_id()
    return flat.select(*KEY, item_id.alias("item_id"), generated.alias("generated"))


def with_classification(flat: DataFrame, insert_sets: DataFrame) -> DataFrame:
    """Adds ``classification``: Parallel, subset class, insert class, Game Card, Insert or Base.

    A set whose configured classification is blank has no class, so the next rule decides.
    """
    df = L.with_set_classification(flat, casefold(opt("subset")), insert_sets, "__by_subset")
    df = L.with_set_classification(df, casefold(opt("insert")), insert_sets, "__by_insert")
    by_subset, by_insert = strip_or_null(F.col("__by_subset")), strip_or_null(F.col("__by_insert"))
    ocr_back = opt("ocr_back")
    game = F.coalesce(casefold(ocr_back).contains(GAME_CARD_MARK.lower()), F.lit(False))
    cls = (
        F.when(J.is_true(field("parallel")), F.lit("Parallel"))
        .when(by_subset.isNotNull(), by_subset)
        .when(by_insert.isNotNull(), by_insert)
        .when(game, F.lit("Game Card"))
        .when(opt("insert").isNotNull(), F.lit("Insert"))
        .otherwise(F.lit("Base"))
    )
    return df.withColumn("classification", cls).drop("__by_subset", "__by_insert")


def classify_legacy_records(flat: DataFrame, insert_sets: DataFrame) -> DataFrame:
    return with_classification(flat, insert_sets).select(*KEY, "classification")


SUBJECT_TYPE = "array<struct<type:string,name:string,team:string,position:string>>"


def with_subjects(flat: DataFrame, position_terms: DataFrame) -> DataFrame:
    """Adds ``subjects``: one player with an inferred position, else one team, else empty."""
    player, team = opt("player"), opt("team")
    text = F.when(player.isNotNull(), F.concat_ws(" ", opt("ocr_front"), opt("ocr_back")))
    df = L.with_position(flat, text, opt("sport"), position_terms, "__position")
    position = F.col("__position")
    none = F.lit(None).cast("string")
    subjects = (
        F.when(player.isNotNull(), F.array(F.struct(F.lit("player").alias("type"), player.alias("name"),
                                                    team.alias("team"), position.alias("position"))))
        .when(team.isNotNull(), F.array(F.struct(F.lit("team").alias("type"), team.alias("name"),
                                                 none.alias("team"), none.alias("position"))))
        .otherwise(F.array().cast(SUBJECT_TYPE))
    )
    return df.withColumn("subjects", subjects.cast(SUBJECT_TYPE)).drop("__position")


def build_legacy_subjects(flat: DataFrame, position_terms: DataFrame) -> DataFrame:
    return with_subjects(flat, position_terms).select(*KEY, "subjects")


def severity(text: Column) -> Column:
    out = F.lit(None).cast("string")
    for word in reversed(SEVERITY_WORDS):
        out = F.when(L.has_word(text, word), F.lit(word)).otherwise(out)
    return out


def observations() -> Column:
    """Non-blank string items of a list ``observable_notes`` as {type, severity}."""
    items = F.coalesce(J.as_array(field("observable_notes")), F.array().cast(J.ARRAY))
    texts = F.filter(F.transform(items, lambda x: J.optional_string(x)), lambda t: t.isNotNull())
    return F.transform(texts, lambda t: F.struct(t.alias("type"), severity(t).alias("severity")))


def extract_condition_observations(flat: DataFrame) -> DataFrame:
    return flat.select(*KEY, observations().alias("observations"))


def notes() -> Column:
    """Notes (list or scalar), then production notes (list only) with their prefix."""
    empty = F.array().cast("array<string>")
    note_list = J.as_array(field("notes"))
    own = F.when(
        note_list.isNotNull(),
        F.filter(F.transform(note_list, J.optional_string), lambda s: s.isNotNull()),
    ).otherwise(F.when(opt("notes").isNotNull(), F.array(opt("notes"))).otherwise(empty))
    production = F.coalesce(J.as_array(field("production_notes")), F.array().cast(J.ARRAY))
    prod = F.filter(
        F.transform(production, lambda x: F.concat(F.lit(PRODUCTION_NOTE), J.optional_string(x))),
        lambda s: s.isNotNull(),
    )
    return F.concat(own, prod)


def build_legacy_notes(flat: DataFrame) -> DataFrame:
    return flat.select(*KEY, notes().alias("notes"))


def confidence_label(value: Column) -> Column:
    """High, Medium or Low from a string label; null when the value is no label."""
    folded = casefold(strip_or_null(J.as_string(value)))
    return (
        F.when(folded == "high", F.lit("High"))
        .when(folded == "medium", F.lit("Medium"))
        .when(folded == "low", F.lit("Low"))
    )


def flat_confidence_value() -> Column:
    validation = field("validation")
    return F.when(J.is_object(validation), J.get(F.col("doc"), "validation", "confidence"))


def flat_confidence() -> Column:
    return F.coalesce(confidence_label(flat_confidence_value()), F.lit("Low"))


def early_confidence(value: Column) -> Column:
    """Label, or a number (booleans as 1/0) of at least 0.90 High, 0.70 Medium; else Low."""
    num = F.when(J.is_bool(value), F.when(J.is_true(value), F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        J.as_double(value)
    )
    by_number = F.when(num >= 0.90, F.lit("High")).when(num >= 0.70, F.lit("Medium"))
    return F.coalesce(confidence_label(value), by_number, F.lit("Low"))


def migrate_flat_batches(flat: DataFrame, insert_sets: DataFrame, position_terms: DataFrame) -> DataFrame:
    """Canonical record (as JSON text) per flat record, with its item id."""
    df = with_subjects(with_classification(flat, insert_sets), position_terms)
    item_id, _ = legacy_item_id()
    none = F.lit(None).cast("string")
    year = F.when(J.is_integer(field("year")), F.variant_get(field("year"), "$", "bigint"))
    title = F.when(F.col("classification") != "Base", opt("insert"))
    validation = field("validation")
    review = F.when(J.is_object(validation), J.is_true(J.get(F.col("doc"), "validation", "review_required")))
    record = F.struct(
        F.lit("1.0.0").alias("schema_version"),
        item_id.alias("item_id"),
        F.struct(F.lit("Trading Card").alias("entity_type"), opt("sport").alias("sport")).alias("entity"),
        F.struct(
            F.struct(opt("sys_front_filename").alias("filename"), none.alias("path")).alias("front"),
            F.struct(opt("sys_back_filename").alias("filename"), none.alias("path")).alias("back"),
        ).alias("images"),
        F.struct(
            year.alias("year"),
            opt("manufacturer").alias("manufacturer"),
            none.alias("brand"),
            opt("set").alias("set"),
            F.coalesce(opt("subset"), opt("insert")).alias("subset"),
            title.alias("title"),
            field("card_number").alias("card_number"),
            F.lit("English").alias("language"),
            none.alias("copyright"),
        ).alias("card"),
        F.col("subjects"),
        F.struct(
            F.col("classification"),
            J.is_true(field("rookie")).alias("rookie"),
            J.is_true(field("parallel")).alias("parallel"),
            F.lit(False).alias("autograph"),
            F.lit(False).alias("memorabilia"),
            F.lit(False).alias("serial_numbered"),
        ).alias("attributes"),
        F.struct(none.alias("overall"), observations().alias("observations")).alias("condition"),
        F.struct(opt("ocr_front").alias("front"), opt("ocr_back").alias("back")).alias("ocr"),
        notes().alias("notes"),
        F.struct(
            F.col("batch_name").alias("batch"),
            F.lit(EXTRACTOR).alias("extractor"),
            flat_confidence().alias("confidence"),
            F.coalesce(review, F.lit(False)).alias("review_required"),
        ).alias("pipeline"),
    )
    return df.select(*KEY, item_id.alias("item_id"), F.to_json(F.to_variant_object(record)).alias("record"))


def early_confidence_value() -> Column:
    """``pipeline.confidence`` of an early record, only when pipeline is an object."""
    pipeline = field("pipeline")
    return F.when(J.is_object(pipeline), J.get(F.col("doc"), "pipeline", "confidence"))


def normalize_confidence_labels(records: DataFrame) -> DataFrame:
    """Confidence label of every flat and early record, with the raw value as JSON text."""
    picked = records.where(
        (F.col("status") == "ok") & F.col("generation").isin(*FLAT_GENERATIONS, "early")
    )
    is_flat = F.col("generation").isin(*FLAT_GENERATIONS)
    value = F.when(is_flat, flat_confidence_value()).otherwise(early_confidence_value())
    label = F.when(is_flat, flat_confidence()).otherwise(early_confidence(early_confidence_value()))
    return picked.select(*KEY, F.to_json(value).alias("raw"), label.alias("confidence"))
