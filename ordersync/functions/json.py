"""Typed access to JSON payload members.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``: NULL
for invalid JSON and for objects with a repeated member).  Members are then
read with ``try_variant_get``, after checking the member's JSON kind, because
the casts alone are too lenient for the payload rules: a JSON ``true`` reads
as int 1, ``1.5`` as int 1 and the text ``"7"`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersync.functions.text import _col, left_text

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_body(body) -> Column:
    """Raw reply text to VARIANT; NULL when the text is not one valid JSON value.

    The parser alone ignores text after the first value.  The body is therefore
    parsed as the first of two array elements; the second, a hash of the body,
    only comes next if the body is exactly one value."""
    text = _col(body)
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def member(v, path: str) -> Column:
    """A member as VARIANT (SQL NULL when missing, variant null for JSON null)."""
    return F.try_variant_get(_col(v), path, "variant")


_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
          "TINYINT": "integer", "SMALLINT": "integer", "INT": "integer", "BIGINT": "integer",
          "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number", "VOID": "null"}


def json_kind(v) -> Column:
    """Coarse JSON kind of a VARIANT: object, array, string, integer, number,
    boolean or null.  SQL NULL for a missing value.  The value's type name is
    computed once and looked up."""
    kinds = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    name = F.substring_index(F.substring_index(F.schema_of_variant(_col(v)), "<", 1), "(", 1)
    return F.try_element_at(kinds, name)


def is_object(v) -> Column:
    """True for a JSON object.  A cast to an empty struct is far cheaper than
    rendering the value's schema, which walks the whole nested value."""
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def is_number_kind(kind) -> Column:
    return _col(kind).isin("integer", "number")


def is_integer_kind(kind) -> Column:
    return _col(kind) == "integer"


def member_text(v, path: str, width: int | None = None) -> Column:
    """A member as text (a number or boolean as its JSON text), cut to ``width``."""
    t = F.try_variant_get(_col(v), path, "string")
    return t if width is None else left_text(t, width)


def member_int(v, path: str) -> Column:
    """A JSON integer, or text holding one; anything else is NULL."""
    m = member(v, path)
    k = json_kind(m)
    txt = F.try_variant_get(m, "$", "string")
    return (F.when(is_integer_kind(k), F.try_variant_get(m, "$", "int"))
            .when((k == "string") & txt.rlike(_INT_TEXT), F.trim(txt).try_cast("int")))


def int_member_ok_expr(v, path: str) -> Column:
    """True when a member is missing, null, a JSON integer or integer text."""
    m = member(v, path)
    k = json_kind(m)
    txt = F.try_variant_get(m, "$", "string")
    return (m.isNull() | (k == "null")
            | (is_integer_kind(k) & F.try_variant_get(m, "$", "int").isNotNull())
            | ((k == "string") & txt.rlike(_INT_TEXT) & F.trim(txt).try_cast("int").isNotNull()))


def member_decimal(v, path: str, precision: int, scale: int) -> Column:
    """A JSON number rounded half away from zero to ``scale`` decimals; NULL
    when missing, not a number, or too large for the precision."""
    m = member(v, path)
    return F.when(is_number_kind(json_kind(m)),
                  F.try_variant_get(m, "$", f"decimal({precision},{scale})"))


def member_bool(v, path: str) -> Column:
    """A JSON true or false; anything else is NULL."""
    m = member(v, path)
    return F.when(json_kind(m) == "boolean", F.try_variant_get(m, "$", "boolean"))


def member_timestamp(v, path: str) -> Column:
    """ISO date-time text as a timestamp without zone; NULL if invalid."""
    m = member(v, path)
    txt = F.try_variant_get(m, "$", "string")
    return F.when((json_kind(m) == "string") & txt.rlike(_ISO_TIMESTAMP),
                  F.regexp_replace(txt, "T", " ").try_cast("timestamp_ntz"))


def member_date(v, path: str) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL if invalid."""
    m = member(v, path)
    txt = F.try_variant_get(m, "$", "string")
    return F.when((json_kind(m) == "string") & txt.rlike(_ISO_DATE),
                  F.try_to_date(txt, "yyyy-MM-dd"))
