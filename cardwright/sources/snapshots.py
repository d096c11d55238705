"""Versioned table snapshots that readers switch to only when complete.

A snapshot table is a folder ``<root>``: every write goes to a fresh version
folder ``<root>/<version>``, and only after the write has finished is an empty
commit marker ``<root>/_commits/<version>`` created.  Readers take the greatest
committed version, so a failed or half-written run never replaces the
previous snapshot, and a rerun simply commits another version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of Hadoop, for a path in any store that Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    """Sortable version name: commit time in milliseconds, then a random suffix."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = hadoop_path(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def commit(spark: SparkSession, root: str, version: str) -> None:
    fs, p = hadoop_path(spark, f"{root.rstrip('/')}/{COMMITS}/{version}")
    fs.create(p, False).close()


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``root`` and commit it; returns the version folder."""
    version = new_version()
    path = f"{root.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit(df.sparkSession, root, version)
    return path


def read_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The latest committed version of ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.format(fmt).load(path)
