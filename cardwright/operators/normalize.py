"""Normalization of raw extraction records to the canonical layout.

Raw extraction files (``*_raw.json``) hold canonical records and records with
old key names.  Normalization renames old keys, fills card defaults,
re-classifies from the insert-set list and infers a single player's position,
in that order, keeping every other key as delivered.  Records are rewritten as
``map<string,variant>`` objects, so nothing leaves the JVM.

Plan shape: every rewrite reads the previous version of the record exactly
once (one ``aggregate`` pass over the entries for the renames, one
``transform_values`` for the card, attribute and subject fixes), and every
value that crosses keys (classification, subset, sport, OCR text) is read from
the parsed document itself.  The expression tree therefore grows linearly with
the number of rules, and filters pushed below the rewrite stay small.

``reclassify_inventory`` and ``infer_inventory_positions`` apply the same two
rules to the typed inventory table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions import json as J
from cardwright.functions.text import casefold, ustrip
from cardwright.operators import lookups as L

KEY = ["file_name", "record_no"]
RAW_FILE_MARK = "_raw"
DEFAULT_LANGUAGE = "English"

# Old names and their canonical replacements: record sections, OCR fields, pipeline fields.
SECTION_RENAMES = [("descriptive_metadata", "card"), ("text", "ocr"), ("provenance", "pipeline")]
OCR_RENAMES = [("ocr_front", "front"), ("ocr_back", "back")]
PIPELINE_RENAMES = [("source_batch", "batch"), ("generated_by", "extractor")]


def raw_file_records(records: DataFrame) -> DataFrame:
    """Readable records of raw extraction files."""
    return records.where((F.col("status") == "ok") & F.col("file_name").contains(RAW_FILE_MARK))


def normalizable_records(records: DataFrame) -> DataFrame:
    """Canonical and old-key records of raw extraction files."""
    return raw_file_records(records).where(F.col("generation").isin("old_keys", "canonical"))


def _empty_object() -> Column:
    return F.create_map().cast(J.OBJECT)


def _put(acc: Column, key: Column, value: Column) -> Column:
    """``acc`` with ``key`` set to ``value`` (replacing an existing entry)."""
    return F.map_concat(F.map_filter(acc, lambda k, _v: k != key), F.create_map(key, value))


def renamed_object(m: Column, renames: list[tuple[str, str]], drop: tuple[str, ...] = ()) -> Column:
    """map<string,variant> with keys renamed; an old key present wins over its new name.

    One pass over the entries, reading ``m`` once.
    """
    olds = [o for o, _ in renames]
    news = [n for _, n in renames]

    def target(k: Column) -> Column:
        out = k
        for old, new in reversed(renames):
            out = F.when(k == old, F.lit(new)).otherwise(out)
        return out

    def step(acc: Column, e: Column) -> Column:
        k, v = e["key"], e["value"]
        keep_existing = F.map_contains_key(acc, k)
        out = F.when(k.isin(*olds), _put(acc, target(k), v))
        out = out.when(k.isin(*news) & keep_existing, acc)
        if drop:
            out = out.when(k.isin(*drop), acc)
        return out.otherwise(F.map_concat(acc, F.create_map(k, v)))

    return F.aggregate(F.map_entries(m), _empty_object(), step)


def renamed_record(doc: Column) -> Column:
    """The record as map<string,variant> with old names renamed and notes rebuilt from the catalogue notes."""
    def finish(acc: Column) -> Column:
        ocr = J.as_object(acc["ocr"])
        catalog = J.optional_string(ocr["catalog_notes"])
        empty = F.array().cast("array<string>")
        notes = F.when(ocr.isNotNull() & catalog.isNotNull(), F.array(catalog)).otherwise(empty)

        def fix(k: Column, v: Column) -> Column:
            inner_ocr = renamed_object(J.as_object(v), OCR_RENAMES, ("catalog_notes",))
            inner_pipeline = renamed_object(J.as_object(v), PIPELINE_RENAMES, ("generated_at",))
            return (
                F.when((k == "ocr") & J.is_object(v), J.object_of(inner_ocr))
                .when((k == "pipeline") & J.is_object(v), J.object_of(inner_pipeline))
                .otherwise(v)
            )

        return _put(F.transform_values(acc, fix), F.lit("notes"), J.object_of(notes))

    top = renamed_object(J.as_object(doc), SECTION_RENAMES, ("operations",))
    return F.aggregate(F.array(F.lit(1)), top, lambda acc, _x: acc, finish)


def rename_old_key_names(raw_records: DataFrame) -> DataFrame:
    return raw_records.select(*KEY, F.to_json(J.object_of(renamed_record(F.col("doc")))).alias("record"))


# Structure checks, in the order they are reported.
STRUCTURE_CHECKS = [("card", "object"), ("attributes", "object"), ("entity", "object"), ("subjects", "list")]


def _renamed_section(doc: Column, name: str) -> Column:
    """A top-level section of the record as it reads after renaming old keys."""
    for old, new in SECTION_RENAMES:
        if new == name:
            return F.when(J.get(doc, old).isNotNull(), J.get(doc, old)).otherwise(J.get(doc, name))
    return J.get(doc, name)


def _renamed_field(section: Column, renames: list[tuple[str, str]], name: str) -> Column:
    """A field of a renamed section (an old field name wins when present)."""
    for old, new in renames:
        if new == name:
            return F.when(J.get(section, old).isNotNull(), J.get(section, old)).otherwise(J.get(section, name))
    return J.get(section, name)


def structure_problem(doc: Column) -> tuple[Column, Column]:
    """(problem_key, expected) of the first failing structure check; nulls when none fails.

    Evaluated on the parsed record directly, so the filter on it sits below
    the rewrite instead of being expanded through it.
    """
    key = F.lit(None).cast("string")
    expected = F.lit(None).cast("string")
    for name, kind in reversed(STRUCTURE_CHECKS):
        value = _renamed_section(doc, name)
        ok = J.is_object(value) if kind == "object" else J.is_array(value)
        key = F.when(~ok, F.lit(name)).otherwise(key)
        expected = F.when(~ok, F.lit(kind)).otherwise(expected)
    return key, expected


def reject_malformed_structures(raw_records: DataFrame) -> DataFrame:
    key, expected = structure_problem(F.col("doc"))
    return raw_records.select(*KEY, key.alias("problem_key"), expected.alias("expected")).where(
        F.col("problem_key").isNotNull()
    )


def well_formed(raw_records: DataFrame) -> DataFrame:
    """Records whose card, attributes and entity are objects and subjects a list."""
    key, _ = structure_problem(F.col("doc"))
    return raw_records.where(key.isNull())


def _text_of(v: Column) -> Column:
    """A JSON string's text; other values as JSON text; null for an absent value and for a JSON null."""
    return F.when(F.is_variant_null(v), F.lit(None).cast("string")).when(J.is_string(v), J.as_string(v)).otherwise(F.to_json(v))


def _classification(doc: Column) -> Column:
    return J.as_string(J.get(doc, "attributes", "classification"))


def card_with_defaults(card: Column, classification: Column) -> Column:
    """Card map with language and copyright defaults and a Base card's title cleared."""
    with_language = F.when(F.map_contains_key(card, "language"), card).otherwise(
        F.map_concat(card, F.create_map(F.lit("language"), J.variant_of(F.lit(DEFAULT_LANGUAGE))))
    )
    with_copyright = F.aggregate(
        F.array(F.lit(1)), with_language, lambda acc, _x: acc,
        lambda acc: F.when(F.map_contains_key(acc, "copyright"), acc).otherwise(
            F.map_concat(acc, F.create_map(F.lit("copyright"), F.lit(None).cast("variant")))),
    )
    base = F.coalesce(classification == "Base", F.lit(False))
    return F.aggregate(
        F.array(F.lit(1)), with_copyright, lambda acc, _x: acc,
        lambda acc: F.when(base, _put(acc, F.lit("title"), F.lit(None).cast("variant"))).otherwise(acc),
    )


def apply_card_defaults(raw_records: DataFrame) -> DataFrame:
    doc = F.col("doc")
    usable = J.is_object(_renamed_section(doc, "card")) & J.is_object(J.get(doc, "attributes"))
    card = card_with_defaults(J.as_object(_renamed_section(doc, "card")), _classification(doc))
    df = raw_records.where(usable).select(*KEY, card.alias("__card"))
    c = F.col("__card")
    return df.select(*KEY, _text_of(c["language"]).alias("language"), _text_of(c["copyright"]).alias("copyright"),
                     _text_of(c["title"]).alias("title"))


def subset_key(card: Column) -> Column:
    """Folded, stripped card subset; null unless the subset is a string."""
    return casefold(ustrip(J.as_string(J.get(card, "subset"))))


def _subject_type(x: Column) -> Column:
    return J.as_string(J.get(x, "type"))


def _is_player(x: Column) -> Column:
    return F.coalesce(_subject_type(x) == "player", F.lit(False))


def _blank_value(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v) | (J.is_string(v) & (ustrip(J.as_string(v)) == ""))


def position_text(doc: Column) -> Column:
    """OCR text for position inference, null unless the record has one player with a blank position."""
    subjects = J.as_array(J.get(doc, "subjects"))
    players = F.filter(subjects, _is_player)
    sport = J.get(doc, "entity", "sport")
    eligible = (F.size(players) == 1) & _blank_value(J.get(F.get(players, 0), "position")) & J.is_string(sport)
    ocr = _renamed_section(doc, "ocr")
    front = J.as_string(_renamed_field(ocr, OCR_RENAMES, "front"))
    back = J.as_string(_renamed_field(ocr, OCR_RENAMES, "back"))
    text = ustrip(F.concat(F.coalesce(front, F.lit("")), F.lit(" "), F.coalesce(back, F.lit(""))))
    return F.when(eligible, text)


def normalize_extraction_batches(
    raw_records: DataFrame, insert_sets: DataFrame, position_terms: DataFrame
) -> DataFrame:
    """Normalized canonical record (JSON text) per well-formed raw extraction record."""
    doc = F.col("doc")
    df = well_formed(raw_records).select(
        *KEY, "doc",
        _classification(doc).alias("__class"),
        subset_key(_renamed_section(doc, "card")).alias("__subset_key"),
        J.as_string(J.get(doc, "entity", "sport")).alias("__sport"),
        position_text(doc).alias("__text"),
    )
    df = L.with_set_classification(df, F.col("__subset_key"), insert_sets, "__set_class")
    df = L.with_position(df, F.col("__text"), F.col("__sport"), position_terms, "__code")

    set_class, code = F.col("__set_class"), F.col("__code")

    def fix_subject(x: Column) -> Column:
        updated = J.object_of(J.set_keys(J.as_object(x), {"position": J.variant_of(code)}))
        return F.when(_is_player(x), updated).otherwise(x)

    def fix(k: Column, v: Column) -> Column:
        card = J.object_of(card_with_defaults(J.as_object(v), F.col("__class")))
        attributes = J.object_of(J.set_keys(J.as_object(v), {"classification": J.variant_of(set_class)}))
        subjects = J.object_of(F.transform(J.as_array(v), fix_subject))
        return (
            F.when(k == "card", card)
            .when((k == "attributes") & F.coalesce(set_class != "", F.lit(False)), attributes)
            .when((k == "subjects") & code.isNotNull(), subjects)
            .otherwise(v)
        )

    record = F.transform_values(renamed_record(doc), fix)
    return df.select(*KEY, F.to_json(J.object_of(record)).alias("record"))


# ---------------------------------------------------------------------------
# The same two rules over the typed inventory table.
# ---------------------------------------------------------------------------


def reclassify_inventory(inventory: DataFrame, insert_sets: DataFrame) -> DataFrame:
    """Inventory with attributes.classification set from the insert-set list."""
    key = casefold(ustrip(F.col("card.subset")))
    df = L.with_set_classification(inventory, key, insert_sets, "__set_class")
    old = F.col("attributes.classification")
    new = F.when(F.coalesce(F.col("__set_class") != "", F.lit(False)), F.col("__set_class")).otherwise(old)
    return df.withColumn("old_classification", old).withColumn(
        "attributes", F.col("attributes").withField("classification", new)
    ).drop("__set_class")


def reclassify_by_insert_sets(inventory: DataFrame, insert_sets: DataFrame) -> DataFrame:
    df = reclassify_inventory(inventory, insert_sets)
    new = F.col("attributes.classification")
    return df.select(
        "item_id",
        "old_classification",
        new.alias("classification"),
        (~F.col("old_classification").eqNullSafe(new)).alias("changed"),
    )


def infer_inventory_positions(inventory: DataFrame, position_terms: DataFrame) -> DataFrame:
    """Inventory with the lone player's blank position inferred; adds ``changed``."""
    players = F.filter("subjects", lambda s: F.coalesce(s["type"] == "player", F.lit(False)))
    lone = F.get(players, 0)
    eligible = (
        (F.size(players) == 1)
        & (lone["position"].isNull() | (ustrip(lone["position"]) == ""))
        & F.col("entity.sport").isNotNull()
    )
    text = ustrip(F.concat(F.coalesce(F.col("ocr.front"), F.lit("")), F.lit(" "),
                           F.coalesce(F.col("ocr.back"), F.lit(""))))
    df = L.with_position(inventory, F.when(eligible, text), F.col("entity.sport"), position_terms, "__code")
    code = F.col("__code")
    subjects = F.transform(
        "subjects",
        lambda s: F.when(F.coalesce(s["type"] == "player", F.lit(False)) & code.isNotNull(),
                         s.withField("position", code)).otherwise(s),
    )
    changed = F.coalesce(code.isNotNull() & ~lone["position"].eqNullSafe(code), F.lit(False))
    return df.withColumn("changed", changed).withColumn("subjects", subjects).drop("__code")


def infer_subject_positions(inventory: DataFrame, position_terms: DataFrame) -> DataFrame:
    return infer_inventory_positions(inventory, position_terms).select("item_id", "subjects", "changed")
