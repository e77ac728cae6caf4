"""Extended-JSON documents as Spark column expressions.

The document store exports ids as ``{"$oid": "..."}`` and datetimes as ``{"$date": "...Z"}``.
The warehouse keeps documents as plain JSON text with string ids and whole-second datetimes.
The rewrite is done on the JSON text with JVM-side regular expressions, so it runs inside
whole-stage code generation and never leaves the executor's JVM.

A wrapper object can only match where the text has a literal ``{"$oid"``; inside a JSON string
value the quotes would be escaped (``{\\"$oid\\"``), so string contents are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# {"$oid": "<hex>"}  ->  "<hex>"
# Possessive, so that a text is matched in runs and not character by character.
OID_WRAPPER = r'\{\s*+"\$oid"\s*+:\s*+("[^"\\]*+(?:\\.[^"\\]*+)*+")\s*+\}'
# {"$date": "2025-10-01T10:47:11.200Z"}  ->  "2025-10-01 10:47:11"  (fraction dropped, not rounded)
DATE_WRAPPER = (
    r'\{\s*"\$date"\s*:\s*"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d*)?(?:Z|[+-]00:?00)?"\s*\}'
)


def normalize_extended_json(text: Column | str) -> Column:
    """Replace every ``$oid`` wrapper by its string and every ``$date`` wrapper by
    ``yyyy-MM-dd HH:mm:ss`` text, at any depth and inside arrays. Everything else is kept."""
    c = F.col(text) if isinstance(text, str) else text
    c = F.regexp_replace(c, OID_WRAPPER, "$1")
    return F.regexp_replace(c, DATE_WRAPPER, '"$1 $2"')


def unwrap_id(value: Column) -> Column:
    """A field read as text that may hold ``{"$oid": x}``: x; any other text unchanged. Applied
    to single fields, so loaders need not normalize whole documents to read a few ids."""
    wrapped = F.from_json(value, "`$oid` string")["$oid"]
    return F.when(value.startswith("{"), wrapped).otherwise(value)


def unwrap_date(value: Column) -> Column:
    """A field that may hold ``{"$date": t}``: t as 'yyyy-MM-dd HH:mm:ss' (fraction dropped);
    any other text unchanged."""
    inner = F.from_json(value, "`$date` string")["$date"]
    shape = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d*)?(?:Z|[+-]00:?00)?\R?\z"
    return F.when(value.startswith("{"), F.regexp_replace(inner, shape, "$1 $2")).otherwise(value)


def has_key(text: Column | str, key: str) -> Column:
    """True when the top-level JSON object holds ``key`` (even with a null value)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.array_contains(F.json_object_keys(c), F.lit(key)), F.lit(False))


def key_state(text: Column | str, key: str, value: Column) -> Column:
    """'absent', 'null' or 'value' for an optional JSON key; three states a loader must tell apart."""
    return (
        F.when(~has_key(text, key), F.lit("absent"))
        .when(value.isNull(), F.lit("null"))
        .otherwise(F.lit("value"))
    )


def parse(text: Column | str, schema: str) -> Column:
    """Parse JSON text with a fixed DDL schema. Numbers are declared as strings in the schemas of
    this package and cast afterwards, so a quoted ``"450"`` and a bare ``450`` read alike."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})


def once(value: Column) -> Column:
    """``value`` worked out a single time per row. Spark copies an expression into every place that uses its
    column, filters too, so a document would be parsed dozens of times; what a generator gives is not copied."""
    return F.explode(F.array(value))


def object_fields(text: Column | str) -> Column:
    """The top-level fields of a JSON object as a map from name to value; null for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_variant_get(F.try_parse_json(c), "$", "map<string, variant>")


def canonical_json(value: Column) -> Column:
    """A value, or a map of values, as JSON text that is equal for equal values: keys are sorted at every
    depth, escapes resolved where JSON allows it, and whole numbers written without a fraction."""
    whole = r'("(?:[^"\\]++|\\.)*+")|\.0(?![0-9E])'  # a string, kept as it is, or the fraction of a whole number
    return F.regexp_replace(F.to_json(value), whole, "$1")
