"""Nearest accepted values for unknown ones, by a fuzzy join that never compares all pairs.

Two texts within k edits of each other have a text in common that remains when
up to k characters are deleted from each.  Unknown and accepted values therefore
meet on such remainders, and only those that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.text import casefold, is_blank, ustrip
from cardwright.operators.quality import audit_vocabulary, key_text

MAX_EDITS = 2


def remainders(text: Column, edits: int) -> Column:
    """``text`` and everything that is left of it after deleting up to ``edits`` characters, each once."""
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    shorter = lambda t: F.when(F.length(t) > 0, F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: without(t, i))).otherwise(F.array().cast("array<string>"))
    found = last = F.array(text)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def unknown_subsets(inventory: DataFrame, insert_sets: DataFrame) -> DataFrame:
    """Subset names that no configured insert set has, with the number of items holding them."""
    subset = inventory.select("item_id", F.col("card.subset").alias("value")).where(~is_blank(F.col("value")))
    unknown = subset.join(insert_sets.select(casefold(F.col("subset_name")).alias("known")), casefold(ustrip(F.col("value"))) == F.col("known"), "left_anti")
    return unknown.groupBy("value").agg(F.count_distinct("item_id").alias("items")).select(F.lit("subset").alias("kind"), "value", "items")


def suggest_vocabulary_repairs(inventory: DataFrame, vocabulary: DataFrame, insert_sets: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The nearest accepted value of every unknown one, for editors to confirm.

    Case, accents written in another way and extra white space don't count as
    edits.  Of equally near values the first in code-point order is proposed;
    without one within ``max_edits`` the suggestion is null.
    """
    unknown = audit_vocabulary(inventory, vocabulary).unionByName(unknown_subsets(inventory, insert_sets))
    accepted = vocabulary.select("kind", "value").unionByName(insert_sets.select(F.lit("subset").alias("kind"), F.col("subset_name").alias("value"))).distinct()
    spread = lambda df, text: df.withColumn(text, key_text(F.col("value"))).withColumn("remainder", F.explode(remainders(F.col(text), max_edits)))
    pairs = spread(unknown.select("kind", "value"), "text").join(
        spread(accepted, "accepted_text").withColumnRenamed("value", "suggestion"), ["kind", "remainder"]).withColumn("distance", F.levenshtein("text", "accepted_text"))
    best = pairs.where(F.col("distance") <= max_edits).groupBy("kind", "value").agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    return unknown.join(best, ["kind", "value"], "left").select("kind", "value", "best.suggestion", "best.distance", "items")
