"""Typed access to JSON values held as Spark VARIANT.

Delivered records keep the difference between an absent key, an explicit
``null`` and a wrongly typed value, which ``from_json`` would erase.  Bodies are
parsed once with ``try_parse_json`` and inspected with these helpers:

* an absent key reads as SQL NULL, an explicit JSON null as a variant null;
* ``try_variant_get`` coerces ("true" -> true, 5 -> "5"), so every read is
  guarded by the value's JSON type first.

Numbers: the parser stores integers as BIGINT (or DECIMAL(p,0) beyond 18
digits) and decimals with a fraction, including ``1.0``, as DECIMAL, so an
integer test looks at the type name, never at the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwright.functions.text import empty_to_null, ustrip

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_WIDE_INT = r"^DECIMAL\((19|2\d|3\d),0\)$"

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"


def parse(body: Column) -> Column:
    """Parse JSON text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(body)


def path_of(*keys: str) -> str:
    """Variant path for nested object keys."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def get(v: Column, *keys: str) -> Column:
    """Sub-value at ``keys``; SQL NULL when any key is absent or a parent is not an object."""
    return F.try_variant_get(v, path_of(*keys), "variant")


def jtype(v: Column) -> Column:
    """JSON type name of a variant (OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID, ...)."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    return v.isNotNull()


def is_null(v: Column) -> Column:
    """True for an explicit JSON null (not for an absent key)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    return F.coalesce(jtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(jtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(jtype(v) == "STRING", F.lit(False))


def is_bool(v: Column) -> Column:
    return F.coalesce(jtype(v) == "BOOLEAN", F.lit(False))


def is_integer(v: Column) -> Column:
    """JSON integer: booleans and numbers written with a fraction (1.0) are not."""
    t = jtype(v)
    return F.coalesce(t.isin(*_INT_TYPES) | t.rlike(_WIDE_INT), F.lit(False))


def is_number(v: Column) -> Column:
    t = jtype(v)
    return F.coalesce(
        t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit(False)
    )


def as_object(v: Column) -> Column:
    """The value as map<string,variant>; null unless it is a JSON object."""
    return F.try_variant_get(v, "$", OBJECT)


def as_array(v: Column) -> Column:
    """The value as array<variant>; null unless it is a JSON array."""
    return F.try_variant_get(v, "$", ARRAY)


def as_string(v: Column) -> Column:
    """The text of a JSON string; null for every other type."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.variant_get(v, "$", "double"))


def optional_string(v: Column) -> Column:
    """A JSON string stripped of Unicode white space; blank or non-string gives null."""
    return empty_to_null(ustrip(as_string(v)))


def is_true(v: Column) -> Column:
    """True only for the JSON literal ``true``."""
    return F.when(is_bool(v), F.variant_get(v, "$", "boolean")).eqNullSafe(F.lit(True))


def truthy(v: Column) -> Column:
    """Truth value of a JSON value: absent, null, false, 0, "", [] and {} are false."""
    t = jtype(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.variant_get(v, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(as_array(v)) > 0)
        .when(t.startswith("OBJECT"), F.size(as_object(v)) > 0)
        .when(is_number(v), F.variant_get(v, "$", "double") != 0)
        .otherwise(F.lit(False))
    )


def to_text(v: Column) -> Column:
    """JSON text of a variant (null stays null)."""
    return F.to_json(v)


def variant_of(c: Column) -> Column:
    """A scalar column (string, number, boolean) as a variant value."""
    return c.cast("variant")


def object_of(m: Column) -> Column:
    """A map<string,variant> (or struct) as a variant object."""
    return F.to_variant_object(m)


def set_keys(obj: Column, updates: dict[str, Column], drop: tuple[str, ...] = ()) -> Column:
    """A map<string,variant> with ``updates`` set (added or replaced) and ``drop`` removed."""
    remove = list(updates) + list(drop)
    kept = F.map_filter(obj, lambda k, _v: ~k.isin(*remove)) if remove else obj
    if not updates:
        return kept
    pairs = []
    for key, value in updates.items():
        pairs += [F.lit(key), value]
    return F.map_concat(kept, F.create_map(*pairs))
