"""Licence notices in documents, found by diagonal voting.

All rolling pairs of words of a document are joined with the pairs of words of
the notice templates.  A match votes for the diagonal "place in the document
minus place in the template".  A diagonal with all votes of a template is an
exact occurrence; for longer notices, neighbouring diagonals are merged, so
that an added or dropped word does not hide them.  A merged band counts only as
far as different pairs of the notice follow each other in order, close together.
Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.session import stored
from cardwright.sources.tables import read_table

# Phrases that must stand in the text word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening words of common notices, which may differ in a few places.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Share of a notice's word pairs that merged diagonals must hold, and how far apart these may be.
LEAST_SHARE = 0.7
DRIFT = 2
EVERY_DOCUMENT = 0  # stands for a word pair that every document holds once
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _templates(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """One row for each pair of neighbouring words of a template, and one that every document matches once."""
    rows = [(number, label, exact, at, len(words) - 1, " ".join(words[at : at + 2]))
            for number, (text, label, exact) in enumerate(
                [(t, x, True) for t, x in PHRASES.items()] + [(t, x, False) for t, x in notices.items()])
            for words in [text.split()] for at in range(len(words) - 1)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, at int, pairs int, pair string")
    one, two = (F.split("pair", " ")[i] for i in (0, 1))
    every = spark.createDataFrame([(None, None, None, -1, 0, EVERY_DOCUMENT)], "template int, label string, exact boolean, at int, pairs int, hash bigint")
    return table.withColumn("hash", F.xxhash64(one, two)).drop("pair").unionByName(every)


def _in_order(positions: Column, pairs: Column) -> Column:
    """Length of the longest increasing run of template positions that can be picked from ``positions`` in order."""
    longest = F.aggregate(  # entry i: longest run that ends at position i
        positions, F.array_repeat(F.lit(0), pairs.cast("int")),
        lambda ends, at: F.transform(ends, lambda n, i: F.when(
            i == at, F.coalesce(F.array_max(F.slice(ends, F.lit(1), at)), F.lit(0)) + 1).otherwise(n)))
    return F.array_max(longest)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), BETWEEN_WORDS), "")


def licence_labels(documents: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document: number of words, exact phrases (count, first and last place, labels), all labels and a score.

    ``documents`` has ``doc_id`` and ``text``; null and empty texts have no
    words.  Every row gets a row in the result, also where ids are null or
    repeated.  ``notices`` maps texts in lower case, words separated by spaces,
    to labels; whole licences may be given.  ``score`` is the largest share of a
    template's word pairs found together, 1 for an exact phrase and 0 for
    documents without a label.
    """
    spark = documents.sparkSession
    words = documents.select("doc_id", F.xxhash64("text").alias("version"), _words(F.col("text")).alias("words"))
    hashes = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    pairs = words.select("doc_id", "version", F.size("words").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(EVERY_DOCUMENT).cast("bigint")), hashes)).alias("place", "hash"))
    # Template positions are kept as bits, 64 to a row.  Repeated rows set the same bits again.
    votes = stored(pairs.join(F.broadcast(_templates(spark, notices)), "hash").groupBy(
        "doc_id", "version", "template", "label", "exact", "pairs", (F.col("place") - 1 - F.col("at")).alias("diagonal"), F.expr("at div 64").alias("part")).agg(
        F.count(F.lit(1)).alias("copies"), F.max("n_words").alias("n_words"), F.bit_or(F.expr("shiftleft(1L, pmod(at, 64))")).alias("positions")))
    along = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    band = Window.partitionBy("doc_id", "version", "template", "band")
    # Each pair that an added or dropped word breaks may move the rest by DRIFT.
    reach = lambda pairs: pairs - 1 + DRIFT * F.floor((1 - LEAST_SHARE) * pairs)
    longest = max((len(t.split()) for t in notices), default=0) * (1 + DRIFT)
    merged = (
        votes.where("not exact").withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > DRIFT).cast("int"))
        .withColumn("band", F.sum("new").over(along)).withColumn("all", F.sum(F.bit_count("positions")).over(band))
        .where(F.col("all") >= LEAST_SHARE * F.col("pairs"))
        .withColumn("bit", F.expr("explode(filter(sequence(0, 63), i -> shiftright(positions, i) & 1 = 1))"))
        .withColumn("at", F.expr("int(part * 64 + bit)"))
        .withColumn("place", F.col("diagonal") + F.col("at"))
        # Of several positions at one place, the last comes first, so that only one of them can count.
        .withColumn("near", F.array_sort(F.collect_list(F.struct("place", (-F.col("at")).alias("back"))).over(band.orderBy("place").rangeBetween(0, longest))))
        # A run that is long enough starts near the beginning of the notice.
        .where(F.col("at") <= (1 - LEAST_SHARE) * F.col("pairs") + 1)
        .withColumn("near", F.filter("near", lambda x: x["place"] - F.col("place") <= reach(F.col("pairs"))))
        .withColumn("found", _in_order(F.transform("near", lambda x: -x["back"]), F.col("pairs"))).where(F.col("found") >= LEAST_SHARE * F.col("pairs"))
        .select("doc_id", "version", "label", F.lit(False).alias("exact"), (F.col("found") / F.col("pairs")).alias("share"))
    )
    exact = votes.where("exact and bit_count(positions) = pairs").select("doc_id", "version", "label", "exact", "diagonal", F.lit(1.0).alias("share"))
    every = votes.where("template is null").select("doc_id", "version", "n_words", "copies")
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    return every.unionByName(exact, True).unionByName(merged, True).groupBy("doc_id", "version").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.count("diagonal").alias("n_base"),
        F.min("diagonal").cast("bigint").alias("first_word"), F.max("diagonal").cast("bigint").alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"), F.max("copies").cast("int").alias("copies")
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("version", "copies", "copy")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return licence_labels(read_table(spark, data_dir, "documents"))
