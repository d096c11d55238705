"""Configured lookups: insert-set classifications and sport position phrases.

Both lookup lists are small configuration tables.  They are reshaped once into
one row per key (a classification per folded subset name, a ranked phrase list
per sport).  When the reshaped lookup is within ``INLINE_LOOKUP_LIMIT`` rows it
is inlined into the plan as a literal map or as a chain of literal regular
expressions: no join, no shuffle, and every pattern is compiled once per task.
Beyond that bound the same rule runs as a size-checked broadcast join, or as a
shuffle join when even that bound is exceeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.text import casefold, quote_regex, ustrip
from cardwright.sources.tables import bounded_broadcast

# Lookup keys inlined as literals into a plan at most.
INLINE_LOOKUP_LIMIT = 2_000

WORD_BOUNDARY_BEFORE = r"(?iU)(?<!\w)\Q"
WORD_BOUNDARY_AFTER = r"\E(?!\w)"


def _bounded_rows(df: DataFrame, limit: int) -> list | None:
    """All rows of ``df`` when it has at most ``limit`` rows, else None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def insert_set_index(insert_sets: DataFrame) -> DataFrame:
    """One row per case-folded subset name: the classification of its first entry, even if that is blank."""
    return insert_sets.groupBy(casefold(F.col("subset_name")).alias("subset_key")).agg(
        F.min_by("classification", "entry_no").alias("set_classification")
    )


def with_set_classification(df: DataFrame, key: Column, insert_sets: DataFrame, out: str) -> DataFrame:
    """``df`` plus column ``out``: the classification whose folded subset name equals ``key``."""
    index = insert_set_index(insert_sets)
    rows = _bounded_rows(index, INLINE_LOOKUP_LIMIT)
    if rows is not None:
        pairs = []
        for r in rows:
            pairs += [F.lit(r["subset_key"]), F.lit(r["set_classification"])]
        lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        return df.withColumn(out, F.try_element_at(lookup, key))
    keyed = df.withColumn("__subset_key", key)
    small = bounded_broadcast(index)
    joined = keyed.join(small, keyed["__subset_key"] == small["subset_key"], "left")
    return joined.withColumnRenamed("set_classification", out).drop("__subset_key", "subset_key")


def position_index(position_terms: DataFrame) -> DataFrame:
    """One row per folded sport: its phrases ranked longest first, then by list order."""
    terms = position_terms.select("sport", "phrase", "code", "entry_no").distinct()
    return terms.groupBy(casefold(ustrip(F.col("sport"))).alias("sport_key")).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.length("phrase")).alias("rank_len"),
                    F.col("entry_no").alias("rank_entry"),
                    "phrase",
                    "code",
                )
            )
        ).alias("phrases")
    )


def word_pattern(phrase: str) -> str:
    """Java regex: ``phrase`` caselessly, with no word character adjoining it."""
    return r"(?iU)(?<!\w)" + quote_regex(phrase) + r"(?!\w)"


def whole_word(text: Column, phrase: Column) -> Column:
    """Column form of ``word_pattern`` for phrases held in data."""
    escaped = F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.regexp_like(text, F.concat(F.lit(WORD_BOUNDARY_BEFORE), escaped, F.lit(WORD_BOUNDARY_AFTER)))


def has_word(text: Column, word: str) -> Column:
    """``word`` occurs in ``text`` as a caseless whole word."""
    return text.rlike(word_pattern(word))


def with_position(df: DataFrame, text: Column, sport: Column, position_terms: DataFrame, out: str) -> DataFrame:
    """``df`` plus ``out``: code of the best-ranked phrase of the sport found in ``text``.

    Null when the sport is unknown or no phrase occurs.  ``sport`` is stripped
    and matched caselessly.
    """
    index = position_index(position_terms)
    rows = _bounded_rows(index, INLINE_LOOKUP_LIMIT)
    df = df.withColumn("__text", text).withColumn("__sport_key", casefold(ustrip(sport)))
    text, sport_key = F.col("__text"), F.col("__sport_key")
    if rows is not None and sum(len(r["phrases"]) for r in rows) <= INLINE_LOOKUP_LIMIT:
        code = F.lit(None).cast("string")
        for r in rows:
            chain = F.lit(None).cast("string")
            for p in reversed(r["phrases"]):
                chain = F.when(text.rlike(word_pattern(p["phrase"])), F.lit(p["code"])).otherwise(chain)
            code = F.when(sport_key == r["sport_key"], chain).otherwise(code)
        return df.withColumn(out, code).drop("__text", "__sport_key")
    small = bounded_broadcast(index)
    joined = df.join(small, df["__sport_key"] == small["sport_key"], "left")
    hits = F.filter(F.col("phrases"), lambda p: whole_word(text, p["phrase"]))
    return joined.withColumn(out, F.get(hits, 0)["code"]).drop("__text", "__sport_key", "sport_key", "phrases")
