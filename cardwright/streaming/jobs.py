"""Continuous versions of the ingest, delivery monitor and approval-state jobs.

Each stream keeps its per-key state in Spark's state store and writes changed
keys through an idempotent ``foreachBatch`` change log, so a restart from the
checkpoint neither loses nor repeats rows.  No watermark is set: rows are
never dropped for arriving late, so state holds one entry per key (file
position, file-hour or item).  The RocksDB state store keeps that state on
local disk with changelog checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwright.functions import json as J
from cardwright.operators import listings
from cardwright.session import checkpoint_dir, configure
from cardwright.sources.batches import INGEST_COLUMNS, body_status, described, parse_single
from cardwright.sources.tables import read_table
from cardwright.streaming import changelog

RAW_SCHEMA = "file_name string, record_no bigint, extracted_at timestamp, delivered_at timestamp, body string"
APPROVAL_SCHEMA = ("approval_id bigint, item_id string, status string, recommended_price decimal(10,2), "
                   "approved_price decimal(10,2), condition_recommended string, condition_approved string, "
                   "approved_by string, decided_at timestamp, received_at timestamp")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Every micro-batch opens and commits the state of all partitions, however few rows
# it brings, so small files are taken together up to this size.
MICRO_BATCH_BYTES = 1 << 30


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def table_stream(spark: SparkSession, folder: str, table: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table in ``folder`` read as a stream of new files.

    The table may be one file, several files, or a folder of part files, as
    long as their or its name is ``<table>*.parquet``.  A micro-batch takes
    ``MICRO_BATCH_BYTES`` of files, or ``max_files_per_trigger`` files if given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(stream_writer, available_now: bool) -> StreamingQuery:
    writer = stream_writer.trigger(availableNow=True) if available_now else stream_writer
    return writer.start()


# --- ingest -----------------------------------------------------------------


def latest_positions(rows: DataFrame) -> DataFrame:
    """Streaming fold: per file position, the latest delivery (ties by greatest body)."""
    best = F.max(F.struct("delivered_at", "body")).alias("best")
    return rows.where(F.col("record_no").isNotNull()).groupBy("file_name", "record_no").agg(best)


def _ingest_rows(batch: DataFrame) -> DataFrame:
    latest = batch.select("file_name", "record_no", "best.delivered_at", "best.body")
    return described(latest).select(*INGEST_COLUMNS)


def start_ingest(rows: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream: position upserts land in the change log at ``out_root``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_ingest_rows(batch), batch_id, out_root)

    writer = latest_positions(rows).writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Current records table (every status) of an ingest stream."""
    return changelog.current(spark, out_root, ["file_name", "record_no"]).select(*INGEST_COLUMNS)


def quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Positions whose current body is unusable, with their status."""
    return ingested(spark, out_root).where(F.col("status") != "ok")


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stream_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over the delivered rows until caught up; return its records table."""
    _prepare(spark)
    root = _scratch(spark, "stream-ingest")
    query = start_ingest(table_stream(spark, data_dir, "raw_records", RAW_SCHEMA), f"{root}/records",
                         f"{root}/checkpoint")
    query.awaitTermination()
    return ingested(spark, f"{root}/records")


# --- delivery monitor -------------------------------------------------------------


def delivery_counts(rows: DataFrame) -> DataFrame:
    """Streaming count of delivered and unusable rows per file and UTC delivery hour."""
    bad = F.col("record_no").isNull() | (body_status(F.col("body"), parse_single(F.col("body"))) != "ok")
    hour = F.date_trunc("hour", F.col("delivered_at")).alias("hour_start")
    return rows.groupBy("file_name", hour).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, 1)).alias("bad_rows")
    )


def start_delivery_monitor(rows: DataFrame, out_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch_id, out_root)

    writer = delivery_counts(rows).writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    _prepare(spark)
    root = _scratch(spark, "stream-monitor")
    query = start_delivery_monitor(table_stream(spark, data_dir, "raw_records", RAW_SCHEMA), f"{root}/counts",
                                   f"{root}/checkpoint")
    query.awaitTermination()
    return changelog.current(spark, f"{root}/counts", ["file_name", "hour_start"])


# --- approval state ------------------------------------------------------------------


def decision_folds(decisions: DataFrame) -> DataFrame:
    """Streaming fold of decisions per stripped id, as in the batch job.

    Repeated rows of one approval are removed first (their copies are equal),
    then the per-key maxima are kept in state.
    """
    unique = decisions.dropDuplicates(["approval_id"])
    return listings.decision_state_agg(unique)


def start_approval_state(decisions: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch_id, out_root)

    writer = decision_folds(decisions).writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def approval_state(spark: SparkSession, inventory: DataFrame, out_root: str) -> DataFrame:
    """Per-item listing state from the streamed folds, laid over the inventory."""
    state = changelog.current(spark, out_root, ["key"])
    keyed = inventory.select("item_id", listings.strip_key(F.col("item_id")).alias("key"))
    return keyed.join(state, "key", "left").select("item_id", *listings.state_columns())


def stream_approval_state(spark: SparkSession, data_dir: str) -> DataFrame:
    _prepare(spark)
    root = _scratch(spark, "stream-approvals")
    query = start_approval_state(table_stream(spark, data_dir, "price_approvals", APPROVAL_SCHEMA),
                                 f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return approval_state(spark, read_table(spark, data_dir, "card_inventory"), f"{root}/state")
