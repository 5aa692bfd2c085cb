"""JSON shape tests over Spark's VARIANT type.

Bodies and files are parsed once with ``try_parse_json``; every later test is
a cheap walk of the binary variant. A variant keeps what ``from_json`` loses:
an absent key reads as SQL NULL while an explicit JSON ``null`` reads as a
variant null, and a value's JSON type is visible through
``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
# Characters JSON allows around a value.
JSON_BLANKS = " \t\n\r"
# A whole JSON string; it never steps back, so long ones need no stack.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Stands behind a document while it is parsed.
LAST = "end-of-document"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text) -> Column:
    """Drop one leading byte-order mark."""
    t = _col(text)
    return F.when(F.startswith(t, F.lit(BOM)), F.substring(t, 2, 2147483647)).otherwise(t)


def parse_document(text) -> Column:
    """Parse text that must hold exactly one JSON value.

    Returns a struct ``(valid BOOLEAN, value VARIANT)``; ``value`` is NULL when
    the text is not one JSON value. ``try_parse_json`` alone stops after the
    first value and ignores what follows, so the text is parsed as the first
    of two array elements: only if exactly one value stood there is the
    second, closing element still in its place.
    """
    pair = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{LAST}"]'))), "$", "array<variant>"
    )
    valid = F.coalesce((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == LAST), F.lit(False))
    return F.struct(valid.alias("valid"), F.when(valid, F.get(pair, 0)).alias("value"))


def json_type(v) -> Column:
    """JSON type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (null), OBJECT<...> or ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(_col(v))


def is_object(v) -> Column:
    """True when the variant is a JSON object (false for null or absent)."""
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def is_array(v) -> Column:
    return F.coalesce(F.startswith(json_type(v), F.lit("ARRAY")), F.lit(False))


def is_json_null(v) -> Column:
    return F.coalesce(F.is_variant_null(_col(v)), F.lit(False))


def field(v, path: str) -> Column:
    """Sub-value at a JSON path as a variant; SQL NULL when absent."""
    return F.variant_get(_col(v), path, "variant")


# Spark types for JSON leaves, keyed by the JSON type name they accept.
_LEAF_TYPES = {"bigint": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}


def json_leaf(v, path: str, spark_type: str) -> Column:
    """Leaf at ``path`` when its JSON type matches ``spark_type``, else NULL.

    ``variant_get`` alone would convert "123" to 123 or 1.5 to 1; a value of
    the wrong JSON type must read as NULL instead.
    """
    x = field(v, path)
    return F.when(json_type(x) == _LEAF_TYPES[spark_type], F.variant_get(x, "$", spark_type))


def array_elements(v, path: str) -> Column:
    """The array at ``path`` as ARRAY<VARIANT>; NULL when absent or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def truthy(v) -> Column:
    """Truthiness of a JSON value: false for absent, null, false, 0, "", [] and {}."""
    x = _col(v)
    t = json_type(x)
    text = F.to_json(x)
    numeric = F.startswith(t, F.lit("DECIMAL")) | t.isin("BIGINT", "DOUBLE", "FLOAT")
    zero = numeric & (F.try_variant_get(x, "$", "double") == 0)
    falsy = text.isin("false", "null", '""', "[]", "{}") | F.coalesce(zero, F.lit(False))
    return x.isNotNull() & ~falsy


def without_blanks(text) -> Column:
    """Valid JSON text on one line: blanks between its tokens go, everything else stays as written.

    So numbers of any length, repeated keys and escapes survive.
    """
    return F.regexp_replace(_col(text), rf'({STRING})|[{JSON_BLANKS}]++', "$1")


def compact_json(v) -> Column:
    """One-line JSON text of a variant; unknown keys and array order kept."""
    return F.to_json(_col(v))
