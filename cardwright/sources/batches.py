"""Delivered batch rows: naming, parsing, de-duplication and file-level reports.

``raw_records`` holds one row per element of a delivered JSON batch file
(``file_name``, 1-based ``record_no``, ``extracted_at``, ``delivered_at``,
``body``).  A file whose root is not an array arrives as one row with a null
``record_no``.  The same file position may be delivered more than once; the
latest delivery wins, ties going to the greatest body.

Every function here is a narrow projection or a keyed aggregation, so the
plans are one shuffle on ``(file_name, record_no)`` or on ``file_name`` with
map-side partial aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.functions import json as J
from cardwright.functions.text import strip_or_null

# File names a merge picks up: 'batch', four ASCII digits, '.json', nothing else.
MERGEABLE_FILE = r"^batch[0-9]{4}\.json$"

STATUS_OK = "ok"


def batch_name(file_name: Column) -> Column:
    """File name after its last '/', minus '.json', then minus '_raw', then minus '_legacy'."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    base = F.regexp_replace(base, r"\.json$", "")
    base = F.regexp_replace(base, r"_raw$", "")
    return F.regexp_replace(base, r"_legacy$", "")


def parse_single(body: Column) -> Column:
    """``body`` as VARIANT if it is exactly one JSON value, else null.

    The parser stops after the first complete value, so the text is parsed as
    the first element of an array that a digest of the text closes: anything
    but one value before it moves or drops the digest.
    """
    digest = F.sha2(body.cast("binary"), 256)
    array = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    item = lambda a, i, kind: F.try_variant_get(a, f"$[{i}]", kind)
    checked = F.transform(F.array(array), lambda a: F.when(
        (item(a, 1, "string") == digest) & item(a, 2, "variant").isNull(), item(a, 0, "variant")))
    return F.get(checked, 0)


def body_status(body: Column, doc: Column) -> Column:
    """'null', 'malformed', 'not_object' or 'ok' for one delivered element.

    ``doc`` is the result of ``parse_single``.  Its first non-blank character
    tells whether the value is an object, without walking the document.
    """
    first = F.substring(F.btrim(body, F.lit(" \t\n\r")), 1, 1)
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(first != "{", F.lit("not_object"))
        .otherwise(F.lit(STATUS_OK))
    )


def generation(doc: Column) -> Column:
    """Schema generation of an object record; a key counts even when its value is null."""

    def has(*keys: str) -> Column:
        out = F.lit(False)
        for k in keys:
            out = out | J.get(doc, k).isNotNull()
        return out

    pipeline = J.get(doc, "pipeline")
    pipeline_has_review = J.is_object(pipeline) & J.get(doc, "pipeline", "review_required").isNotNull()
    return (
        F.when(has("sys_card_id", "sys_front_filename"), F.lit("flat_a"))
        .when(~has("card", "descriptive_metadata", "text", "provenance"), F.lit("flat_b"))
        .when(has("descriptive_metadata", "text", "provenance"), F.lit("old_keys"))
        .when(~pipeline_has_review, F.lit("early"))
        .otherwise(F.lit("canonical"))
    )


def latest_copies(raw: DataFrame) -> DataFrame:
    """One row per (file_name, record_no): the latest delivery, ties by greatest body.

    Rows without a record number are left out.  Spark orders a null struct
    field first, so a null body loses every tie.
    """
    best = F.max(F.struct("delivered_at", "body")).alias("best")
    return (
        raw.where(F.col("record_no").isNotNull())
        .groupBy("file_name", "record_no")
        .agg(best)
        .select("file_name", "record_no", "best.delivered_at", "best.body")
    )


def with_parsed(df: DataFrame, body: str = "body", out: str = "doc") -> DataFrame:
    """``df`` plus ``out``, the body parsed once to VARIANT.

    The parse is bound through a one-element ``inline`` (a Generate node):
    filters on values derived from the document cannot be pushed below it,
    so they read the parsed column instead of re-parsing the text for every
    reference, and generated code stays small.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_single(F.col(body)).alias(out)))))


def parsed_records(raw: DataFrame) -> DataFrame:
    """Latest copy per file position with batch name, status, generation and parsed ``doc``."""
    return described(latest_copies(raw))


def described(latest: DataFrame) -> DataFrame:
    """``latest`` copies with batch name, status, generation and parsed ``doc``."""
    df = with_parsed(latest)
    status = body_status(F.col("body"), F.col("doc"))
    return df.select(
        "file_name",
        batch_name(F.col("file_name")).alias("batch_name"),
        "record_no",
        "delivered_at",
        status.alias("status"),
        F.when(status == STATUS_OK, generation(F.col("doc"))).alias("generation"),
        "body",
        F.when(status == STATUS_OK, F.col("doc")).alias("doc"),
    )


INGEST_COLUMNS = ["file_name", "batch_name", "record_no", "delivered_at", "status", "generation", "body"]


def ingest_batch_records(raw: DataFrame) -> DataFrame:
    """Delivered records, one per file position, named, classified and with status."""
    return parsed_records(raw).select(*INGEST_COLUMNS)


def check_batch_structure(raw: DataFrame) -> DataFrame:
    """Per delivered file: whether it is an array of JSON objects, and its first bad element.

    One aggregation pass: positions are de-duplicated (the null position of a
    non-array root forms its own group) and then folded per file.
    """
    best = F.max(F.struct("delivered_at", "body")).alias("best")
    per_position = (
        raw.groupBy("file_name", "record_no")
        .agg(best)
        .select("file_name", "record_no", F.col("best.body").alias("body"))
    )
    bad = F.col("record_no").isNotNull() & (body_status(F.col("body"), parse_single(F.col("body"))) != STATUS_OK)
    out = per_position.groupBy("file_name").agg(
        (~F.max(F.col("record_no").isNull())).alias("root_is_array"),
        F.count("record_no").alias("records"),
        F.count(F.when(bad, 1)).alias("bad_elements"),
        F.min(F.when(bad, F.col("record_no"))).alias("first_bad_record"),
    )
    valid = F.col("root_is_array") & (F.col("records") > 0) & (F.col("bad_elements") == 0)
    return out.withColumn("valid", valid)


def discover_mergeable_batches(raw: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """Batch files a merge picks up, with merge order and record count.

    Selection prunes by file name before any aggregation.  The ranking runs
    over the per-file aggregate, one row per file.
    """
    files = (
        raw.where(F.col("file_name").rlike(MERGEABLE_FILE))
        .groupBy("file_name")
        .agg(F.count_distinct("record_no").alias("records"))
    )
    out = files.select(
        "file_name",
        F.row_number().over(Window.orderBy("file_name")).cast("int").alias("merge_order"),
        "records",
    )
    if fail_when_empty and out.isEmpty():
        raise ValueError("no batch file matches batchNNNN.json")
    return out


def batch_record_counts(raw: DataFrame) -> DataFrame:
    """Records and delivered rows per file plus a grand total row (null file_name)."""
    positions = raw.groupBy("file_name", "record_no").agg(F.count(F.lit(1)).alias("rows"))
    return positions.rollup("file_name").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("record_no").alias("records"),
        F.sum("rows").alias("delivered_rows"),
    )


def redelivered_records(raw: DataFrame) -> DataFrame:
    """File positions delivered more than once, with copy counts and disagreement.

    One shuffle on (file_name, record_no); the nested aggregations below reuse
    that partitioning because their keys extend it.
    """
    rows = raw.where(F.col("record_no").isNotNull()).repartition("file_name", "record_no")
    triples = rows.groupBy("file_name", "record_no", "body", "extracted_at", "delivered_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    bodies = triples.groupBy("file_name", "record_no", "body").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("triples"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    out = bodies.groupBy("file_name", "record_no").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_bodies"),
        F.min("first").alias("first_delivered_at"),
        F.max("last").alias("last_delivered_at"),
        F.sum("triples").alias("triples"),
    )
    return out.where(F.col("copies") > 1).select(
        "file_name",
        "record_no",
        "copies",
        "distinct_bodies",
        "first_delivered_at",
        "last_delivered_at",
        (F.col("copies") - F.col("triples")).alias("exact_copies"),
    )


def record_item_id(doc: Column, gen: Column) -> Column:
    """The id a record carries, by generation, when it is a non-blank JSON string (stripped)."""
    raw_id = (
        F.when(gen == "flat_a", J.get(doc, "sys_card_id"))
        .when(gen == "flat_b", J.get(doc, "file"))
        .otherwise(J.get(doc, "item_id"))
    )
    return strip_or_null(J.as_string(raw_id))


def cross_batch_id_conflicts(records: DataFrame) -> DataFrame:
    """Ids delivered in two or more files, with record, file and body counts.

    ``records`` is the output of ``parsed_records``.  Aggregation is partial
    per (id, file) first, so a hot id does not pull all its rows into one task.
    """
    ok = records.where(F.col("status") == STATUS_OK).select(
        record_item_id(F.col("doc"), F.col("generation")).alias("item_id"), "file_name", "body"
    ).where(F.col("item_id").isNotNull())
    return (
        ok.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("body").alias("distinct_bodies"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("files") >= 2)
    )


def approx_distinct_items_per_batch(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ids per file from a mergeable HLL sketch.

    With ``lg_k`` 14 the relative standard error is under 1%; small files stay
    in the sketch's exact coupon mode, and the estimate is rounded to a count.
    The per-file sketches merge across deliveries, so dashboards can union them.
    """
    ok = records.where(F.col("status") == STATUS_OK).select(
        "file_name", record_item_id(F.col("doc"), F.col("generation")).alias("item_id")
    ).where(F.col("item_id").isNotNull())
    sketches = ok.groupBy("file_name").agg(F.hll_sketch_agg("item_id", lg_k).alias("sketch"))
    return sketches.select(
        "file_name", F.round(F.hll_sketch_estimate("sketch")).cast("double").alias("items")
    )


# Reference SQL (DuckDB, tables registered as views) stating what the
# counting jobs above return; the tests compare the jobs with it.
BATCH_RECORD_COUNTS_SQL = """
WITH p AS (SELECT file_name, record_no, count(*) AS n FROM raw_records GROUP BY file_name, record_no)
SELECT file_name, 1::BIGINT AS files, count(record_no)::BIGINT AS records, sum(n)::BIGINT AS delivered_rows
FROM p GROUP BY file_name
UNION ALL
SELECT NULL, count(DISTINCT file_name)::BIGINT, count(record_no)::BIGINT, sum(n)::BIGINT FROM p
"""

REDELIVERED_RECORDS_SQL = """
SELECT file_name, record_no, count(*)::BIGINT AS copies,
       (count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_bodies,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       (count(*) - count(DISTINCT {'e': extracted_at, 'd': delivered_at, 'b': body}))::BIGINT AS exact_copies
FROM raw_records WHERE record_no IS NOT NULL
GROUP BY file_name, record_no HAVING count(*) > 1
"""

DISCOVER_MERGEABLE_BATCHES_SQL = """
SELECT file_name, (row_number() OVER (ORDER BY file_name))::INTEGER AS merge_order, records
FROM (SELECT file_name, count(DISTINCT record_no)::BIGINT AS records FROM raw_records
      WHERE regexp_full_match(file_name, 'batch[0-9]{4}\\.json') GROUP BY file_name)
"""
