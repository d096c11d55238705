"""String expressions with the Unicode semantics the catalogue rules need.

All helpers but ``nfc`` return JVM-side Column expressions, so they stay inside
whole-stage code generation.  Spark has no Unicode normalization function, so
``nfc`` is a small Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters removed by a Unicode-aware strip: the White_Space property plus
# the information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
_RUNS = r"(?U)" + _WS + r"+"


def ustrip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP, "")


def collapse_ws(c: Column) -> Column:
    """Collapse runs of Unicode white space to one space and trim the ends."""
    return ustrip(F.regexp_replace(c, _RUNS, " "))


def casefold(c: Column) -> Column:
    """Caseless form for comparisons: upper then lower, so 'ß' folds to 'ss'."""
    return F.lower(F.upper(c))


def empty_to_null(c: Column) -> Column:
    """Null for null or empty strings, else the value."""
    return F.when(c != "", c)


def is_blank(c: Column) -> Column:
    """True for null or a string that is empty after stripping."""
    return c.isNull() | (ustrip(c) == "")


def clean(c: Column) -> Column:
    """Text with white space collapsed and trimmed; empty gives null."""
    return empty_to_null(collapse_ws(c))


def strip_or_null(c: Column) -> Column:
    """Stripped text; null when null or blank."""
    return empty_to_null(ustrip(c))


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def nfc(c: Column) -> Column:
    """Unicode NFC normalization, so precomposed and combining accents compare equal."""
    return _nfc(c)


def quote_regex(text: str) -> str:
    """Java regex literal matching ``text`` exactly."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
