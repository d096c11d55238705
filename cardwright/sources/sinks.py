"""Writers for feeds and batch outputs, all committed as complete snapshots.

Every writer goes through ``snapshots.write_snapshot``: output lands in a new
version folder and readers switch to it only after the write finished, so a
failed run never replaces the previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.sources import snapshots

BOM = "﻿"

# CSV dialect of marketplace feeds: quote only where needed, quotes doubled,
# empty values unquoted, CRLF line ends, white space kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_feed(rows: DataFrame, root: str, headers: list[str], order_by: str) -> str:
    """Write ``rows`` as CSV with the given headers, UTF-8 with a byte order mark, sorted.

    Rows are range-partitioned by ``order_by`` so the part files hold
    consecutive keys; every part file starts with the byte order mark and the
    header, so each one is a complete feed file on its own.
    """
    ordered = rows.orderBy(order_by) if order_by in rows.columns else rows
    names = [BOM + headers[0]] + list(headers[1:])
    renamed = ordered.select(*[F.col(c).alias(h) for c, h in zip(rows.columns, names)])
    return snapshots.write_snapshot(renamed, root, fmt="csv", options=CSV_OPTIONS)


def write_json_records(records: DataFrame, root: str, partition_by: str, text_column: str = "record") -> str:
    """Write JSON text records as JSON lines, one folder per value of ``partition_by``."""
    out = records.select(F.col(text_column).alias("value"), partition_by)
    return snapshots.write_snapshot(out, root, fmt="text", partition_by=[partition_by])
