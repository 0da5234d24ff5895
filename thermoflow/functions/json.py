"""Kind-aware JSON field extraction.

Producers send the same field as a JSON integer, a float, a quoted string or
null.  Downstream rules depend on the JSON *kind* of each value (a quoted
"95.0" is not a temperature, a fractional timestamp is not a timestamp), so
payloads are parsed with ``from_json`` into ``VARIANT`` fields, which
keep the kind of every value, and each field is then read with the kind test
its consumer needs.  Where most payloads have the same kinds, these are parsed
straight into their types and only the others into variants.  Everything stays inside Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# JSON insignificant white space.
JSON_SPACE = " \t\n\r"

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}


def payload_text(value: Column) -> Column:
    """Binary payload as a string (bytes reinterpreted, not validated)."""
    return value.cast("string")


def utf8_text(value: Column) -> Column:
    """Binary payload as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` as a JSON object into a struct of VARIANT fields.

    Absent keys give SQL NULL; JSON null gives a variant null.  Syntax
    errors set the ``_corrupt_record`` field.
    """
    schema = T.StructType(
        [T.StructField(f, T.VariantType()) for f in fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(text, schema, _PARSE_OPTIONS)


def parse_typed(text: Column, fields: str) -> Column:
    """Parse ``text`` as a JSON object into a struct of the types in ``fields``.

    A value of another kind sets the ``_corrupt_record`` field, as a syntax
    error does, with two exceptions: see ``surely_string`` and ``surely_number``."""
    return F.from_json(text, f"{fields}, {CORRUPT} STRING", _PARSE_OPTIONS)


def surely_string(s: Column) -> Column:
    """True when a field parsed as STRING was a JSON string, null or absent: the
    text of any other value begins like a number, literal, array or object."""
    return s.isNull() | ~F.ascii(s).isin([ord(c) for c in '-+0123456789tfnNI{["'])


def surely_number(x: Column) -> Column:
    """True when a field parsed as DOUBLE was a JSON number, null or absent.
    Quoted texts such as "NaN" are taken for numbers, too, but never for finite
    ones.  Zero is left out for its sign, which variants drop."""
    return x.isNull() | ((F.abs(x) > 0) & (F.abs(x) < float("inf")))


def _stands_alone(text: Column) -> Column:
    """True when nothing but white space follows the first JSON value.

    The parser stops after one value.  In an array with a number behind it that
    depends on the text, a value followed by anything breaks the array or has
    another element in the number's place.  Only texts that go on after a
    closing brace are parsed again: in a branch of their own, as Spark computes
    an expression that an OR repeats for every row."""
    mark = F.xxhash64(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")), "array<variant>", _PARSE_OPTIONS)
    second = F.try_variant_get(F.get(pair, F.lit(1)), "$", "bigint")
    alone = F.coalesce((F.size(pair) == 2) & (second == mark), F.lit(False))
    return F.when(text.rlike(r"\}\s*\S"), alone).otherwise(F.lit(True))


def is_json_object(value: Column, text: Column, parsed: Column) -> Column:
    """True when the payload is exactly one UTF-8 JSON object.

    Null, empty, invalid UTF-8, arrays, scalars, a leading byte-order mark
    and unparsable text all fail.
    """
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    return F.coalesce(
        value.isNotNull()
        & F.is_valid_utf8(text)
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & parsed.isNotNull()
        & parsed[CORRUPT].isNull()
        & _stands_alone(text),
        F.lit(False),
    )


def kind(v: Column) -> Column:
    """JSON kind of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    OBJECT<...>, ARRAY<...> or VOID (JSON null); NULL when the key is absent."""
    return F.schema_of_variant(v)


def _is_number_kind(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL(")


def json_integer(v: Column) -> Column:
    """A JSON integer that fits a BIGINT, else NULL."""
    return F.when(kind(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def json_string(v: Column) -> Column:
    """A JSON string with escapes decoded, else NULL."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_string_or_integer(v: Column, text: Column, name: str) -> Column:
    """A JSON string, or the decimal text of a JSON integer of any length,
    else NULL.  ``v`` is the member ``name`` of the object ``text``, where
    numbers beyond a BIGINT are read as they are written."""
    k = kind(v)
    written = F.get_json_object(text, f"$.{name}")
    return F.when(k.isin("STRING", "BIGINT"), F.try_variant_get(v, "$", "string")).when(
        _is_number_kind(k) & written.rlike("^-?[0-9]+$"), written
    )


def json_number(v: Column) -> Column:
    """A JSON number (NaN and infinities included) as a double, else NULL."""
    return F.when(_is_number_kind(kind(v)), F.try_variant_get(v, "$", "double"))


DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def json_number_or_decimal_string(v: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number such as
    '77.50', as a double, else NULL."""
    k = kind(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(_is_number_kind(k), F.try_variant_get(v, "$", "double"))
        .when((k == "STRING") & s.rlike(DECIMAL_TEXT), s.try_cast("double"))
    )


def has_key(v: Column) -> Column:
    """True when the object has the key, whatever its value (JSON null too)."""
    return v.isNotNull()


def field(v: Column, path: str) -> Column:
    """A nested member of a variant object as a variant (NULL if absent)."""
    return F.try_variant_get(v, path, "variant")
