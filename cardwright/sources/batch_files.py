"""Delivered batch files, each one JSON array of any size, read by many tasks at once.

Spark's text reader cuts the files into blocks and the blocks at every comma.
A comma separates two elements if it stands outside strings and inside one
bracket only.  Whether it does depends on all text before it, so each block is
summed up for both cases, starting inside a string or not, and a table with one
row per block then tells where each one really starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.session import configure, stored
from cardwright.sources.batches import STATUS_OK, with_parsed
from cardwright.sources.snapshots import hadoop_path
from cardwright.sources.tables import bounded_broadcast

BLANK = " \t\n\r"
BLOCK = ["file_name", "block"]
COMMAS_IN_BLOCK = 1 << 15  # a task sorts whole blocks in memory


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _brackets(text: Column) -> Column:
    """Opened minus closed brackets of text that starts outside strings and holds no escapes."""
    outside = F.regexp_replace(text, '"[^"]*("|$)', "")
    return _count(outside, "[{") - _count(outside, "]}")


def _before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _relative_name(spark: SparkSession, root: str, full: Column) -> Column:
    """Path below ``root`` of the file that Spark names ``full``."""
    fs, path = hadoop_path(spark, root)
    prefix = fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"
    return F.url_decode(F.replace(F.substring(full, F.instr(full, prefix) + len(prefix), F.length(full)), F.lit("+"), F.lit("%2B")))


def _pieces(spark: SparkSession, root: str) -> DataFrame:
    """The text of all files in pieces that end at a comma or with their block, and hold no two elements.

    A comma can only separate two elements if it stands outside strings and no comma
    before it in its block has fewer brackets open.  Text between such commas is put
    together before anything is stored, so most pieces are whole elements.  A piece
    tells how many quotes and brackets it adds, the latter for both cases of its block,
    and ``begins`` with its first character that isn't blank.
    """
    at = F.monotonically_increasing_id()
    text = spark.read.option("lineSep", ",").option("recursiveFileLookup", "true").text(root).select(
        _relative_name(spark, root, F.col("_metadata.file_path")).alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("start"), F.floor(at / COMMAS_IN_BLOCK).alias("part")).alias("block"), at.alias("at"), "value")
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    in_block = Window.partitionBy(*BLOCK).orderBy("at")
    texts = text.select(
        "*", _count(plain, '"').alias("quotes"), _brackets(plain).alias("opened"),
        _brackets(F.regexp_replace(plain, '^[^"]*("|$)', "")).alias("opened_in_string")).withColumn("quotes_before", _before("quotes", in_block))
    case = lambda inside: F.when((F.col("quotes_before") % 2 == 0) != inside, F.col("opened")).otherwise(F.col("opened_in_string"))
    texts = texts.select(*BLOCK, "at", "value", "quotes", ((F.col("quotes_before") + F.col("quotes")) % 2 == 0).alias("even"),
                         case(F.lit(False)).alias("opened"), case(F.lit(True)).alias("opened_in_string"))
    texts = texts.select("*", F.sum("opened").over(in_block).alias("depth"), F.sum("opened_in_string").over(in_block).alias("depth_in_string"))
    # After an even number of quotes the comma is outside strings if the block starts outside one, else if it starts inside.
    lowest = lambda depth: F.col(depth) == F.min(depth).over(in_block)
    texts = texts.withColumn("may_end", F.when(F.col("even"), lowest("depth")).otherwise(lowest("depth_in_string")).cast("int"))
    return stored(texts.withColumn("piece", _before("may_end", in_block)).groupBy(*BLOCK, "piece").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "value")))["value"], ",").alias("value"),
        *[F.sum(name).alias(name) for name in ("quotes", "opened", "opened_in_string")]
    ).withColumn("begins", F.substring(F.ltrim("value", F.lit(BLANK)), 1, 1)))


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the number of the element that each belongs to and the first character of its file.

    ``stray`` tells that the comma after a piece stands outside all brackets.
    """
    in_block, in_file = Window.partitionBy(*BLOCK).orderBy("piece"), Window.partitionBy("file_name").orderBy("block")
    blocks = pieces.groupBy(*BLOCK).agg(*[F.sum(name).alias(name) for name in ("quotes", "opened", "opened_in_string")], F.min_by("begins", "piece").alias("begins"))
    blocks = blocks.withColumn("starts_inside", _before("quotes", in_file) % 2 == 1)
    change = F.when(F.col("starts_inside"), F.col("opened_in_string")).otherwise(F.col("opened"))
    starts = blocks.withColumn("change", change).select(*BLOCK, "starts_inside", _before("change", in_file).alias("depth_before"), F.first("begins").over(in_file).alias("root"))

    inside = (F.sum("quotes").over(in_block) + F.col("starts_inside").cast("int")) % 2 == 1
    depth = F.col("depth_before") + F.sum(change).over(in_block)
    pieces = pieces.join(starts, BLOCK).withColumn("inside", inside).withColumn("depth", depth).select(
        *BLOCK, "piece", "value", "root", (~F.col("inside") & (F.col("depth") == 1)).cast("int").alias("ends"), (~F.col("inside") & (F.col("depth") < 1)).alias("stray"))
    counts = pieces.groupBy(*BLOCK).agg(F.sum("ends").alias("ends")).select(*BLOCK, _before("ends", in_file).alias("ends_before"))
    return pieces.join(counts, BLOCK).withColumn("element", F.col("ends_before") + _before("ends", in_block))


def read_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per array element of every file below ``root``, in any folder.

    ``file_name`` is the path below ``root``, ``record_no`` the 1-based place in
    the array, ``status`` 'ok' for an object and 'not_object' for another value,
    ``body`` the element's text and ``modified_at`` the time the file was last
    written.  A file that isn't exactly one JSON value gives a single
    'malformed' row, and one whose root isn't an array a single 'not_array' row,
    both without number and body.  An empty array gives no row.

    Files without a single byte are malformed too and have no ``modified_at``.
    Hidden files, whose names start with a dot or an underscore, are not read.

    An element must fit one row; the file as a whole need not fit anywhere.
    """
    configure(spark)
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    sizes = scan.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_modification_time").alias("modified_at"))
    # Spark's readers pass over files without a single byte, but list them.
    listed = spark.createDataFrame([(path,) for path in scan.inputFiles()], "path string").select(_relative_name(spark, root, F.col("path")).alias("file_name"))
    files = listed.join(sizes.withColumn("file_name", _relative_name(spark, root, F.col("path"))).drop("path"), "file_name", "left")
    elements = _numbered(_pieces(spark, root)).groupBy("file_name", "element").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "piece", "value")))["value"], ",").alias("text"),
        F.sum(F.octet_length("value") + 1).alias("bytes"), F.count_if("stray").alias("strays"), F.first("root").alias("root"))

    # The first element still has the opening bracket of the root, the last one its closing bracket.
    first, last, is_array, is_object = F.col("element") == 0, F.col("strays") > 0, F.col("root") == "[", F.col("root") == "{"
    inner = F.when(first & (is_array | is_object), F.regexp_replace("text", r"\A[ \t\n\r]*[\[{]", "")).otherwise(F.col("text"))
    inner = F.when(last & is_array, F.regexp_replace(inner, r"\][ \t\n\r]*\z", "")).when(last & is_object, F.regexp_replace(inner, r"\}[ \t\n\r]*\z", "")).otherwise(inner)
    elements = elements.withColumn("inner", F.btrim(inner, F.lit(BLANK))).withColumn("empty", first & last & (F.col("inner") == ""))
    parsed = with_parsed(elements.withColumn("value", F.when(is_object & (F.col("inner") != ""), F.concat(F.lit("{"), "inner", F.lit("}"))).otherwise(F.col("inner"))), "value")
    fits = F.col("doc").isNotNull() | (F.col("empty") & (is_array | is_object))
    elements = stored(parsed.select("file_name", "element", "inner", "empty", "bytes", "strays", "root", fits.alias("fits")))
    found = elements.groupBy("file_name").agg(
        F.bool_and("fits").alias("fits"), F.sum("strays").alias("strays"), F.sum("bytes").alias("bytes"), F.first("root").alias("root"))
    valid = F.coalesce(F.col("fits") & (F.col("strays") == 1) & (F.col("bytes") == F.col("size") + 1), F.lit(False))
    verdict = stored(files.join(found, "file_name", "left").select(
        "file_name", "modified_at", F.when(~valid, F.lit("malformed")).when(F.col("root") != "[", F.lit("not_array")).alias("fault")))

    rows = elements.where(~F.col("empty")).join(bounded_broadcast(verdict.where("fault is null")), "file_name").select(
        "file_name", (F.col("element") + 1).alias("record_no"),
        F.when(F.col("inner").startswith("{"), F.lit(STATUS_OK)).otherwise(F.lit("not_object")).alias("status"), F.col("inner").alias("body"), "modified_at")
    none = lambda kind: F.lit(None).cast(kind)
    return rows.unionByName(verdict.where("fault is not null").select(
        "file_name", none("bigint").alias("record_no"), F.col("fault").alias("status"), none("string").alias("body"), "modified_at"))


def as_deliveries(elements: DataFrame) -> DataFrame:
    """``read_batch_files`` rows in the layout of delivered records, taking a file's last change as its delivery."""
    return elements.where("status != 'malformed'").select(
        "file_name", "record_no", F.col("modified_at").alias("extracted_at"), F.col("modified_at").alias("delivered_at"), "body")
