"""Numbered versions of a table that several writers may extend at the same time.

A writer fills a folder of its own and then publishes it under the next number.
Only one writer gets each number.  The other learns that its work is based on an
older version and must start again from the new one, so no change is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cardwright.sources.snapshots import hadoop_path

PUBLISHED = "_published"


def latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the last published version; (0, None) if there is none."""
    fs, path = hadoop_path(spark, f"{root}/{PUBLISHED}")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, None
    _, marker = hadoop_path(spark, f"{root}/{PUBLISHED}/{number}")
    stream = fs.open(marker)
    try:
        return number, spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, number: int, folder: str) -> bool:
    """Makes ``folder`` version ``number``; false if another writer already has that number.

    The marker is renamed into place complete.  A rename that never replaces a
    file is one step on HDFS; object stores need a committer that offers the same.
    """
    fs, draft = hadoop_path(spark, f"{root}/{PUBLISHED}/draft-{uuid.uuid4().hex}")
    _, marker = hadoop_path(spark, f"{root}/{PUBLISHED}/{number}")
    stream = fs.create(draft, False)
    stream.writeBytes(folder)
    stream.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    never_replace = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, marker, never_replace)
        return True
    except Exception as error:
        if "FileAlreadyExistsException" not in str(error):
            raise
        fs.delete(draft, False)
        return False
