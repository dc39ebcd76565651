"""Typing of the top-level fields of a JSON quote record.

Raw records are kept as JSON text (schema on read). These helpers pull the
fields the models read and type them the way the staging model defines:

* a missing key, JSON ``null``, or a record that is not exactly one JSON object gives NULL;
* of a repeated key, the last value counts;
* prices accept a JSON number or a string holding a decimal number;
* the quote time must be an integer (epoch seconds);
* the currency code keeps strings exactly and renders any other JSON value as
  compact JSON text (``0``, ``false``, ``[]``).

``from_json`` into a struct of STRING fields does exactly that: a JSON string
becomes its text, any other value its compact JSON text, and key matching is
case-sensitive, so a misspelt ``varbid`` is not ``varBid``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.text import STRICT_JSON, keep_last_of_repeated_keys, once

# Top-level keys of a quote record that the models read, spelled as the feed spells them.
QUOTE_FIELDS = ("code", "codein", "high", "low", "varBid", "pctChange", "bid", "ask", "timestamp")

# Price fields, in the order the feed documents them.
PRICE_FIELDS = ("high", "low", "varBid", "pctChange", "bid", "ask")

# A decimal number written as text: optional sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# An integer written as text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# The quote currency counts only as a JSON string, so its type must stay known.
_STRING_SCHEMA = "struct<" + ", ".join(
    f"`{f}`: {'variant' if f == 'codein' else 'string'}" for f in QUOTE_FIELDS) + ">"
_VARIANT_SCHEMA = "struct<" + ", ".join(f"`{f}`: variant" for f in QUOTE_FIELDS) + ">"


def _only_record(raw: Column, schema: str) -> Column:
    """The record as a struct of ``schema``, or NULL unless the text is exactly one JSON object.

    A parser may stop after the first object, so the record is read as the first of two
    in an array: the second must follow right after it.
    """
    keep_last_of_repeated_keys(SparkSession.active())
    marked = schema.replace("struct<", "struct<`end of record`: boolean, ")
    pair = F.from_json(F.concat(F.lit("["), raw, F.lit(',{"end of record":true}]')), f"array<{marked}>", STRICT_JSON)
    return once(pair, lambda found: F.when(
        (F.size(found) == 2) & F.try_element_at(found, F.lit(2))["end of record"],
        F.element_at(found, 1).dropFields("`end of record`")))


def quote_fields(raw: Column) -> Column:
    """Struct of the quote fields of a JSON record, each as text or NULL; codein as VARIANT."""
    return _only_record(raw, _STRING_SCHEMA)


def quote_fields_typed(raw: Column) -> Column:
    """Struct of the quote fields of a JSON record, each as a VARIANT value.

    Keeps the JSON type of every value, for checks that must tell a string
    from a number or a boolean.
    """
    return _only_record(raw, _VARIANT_SCHEMA)


def decimal_or_null(text: Column) -> Column:
    """DOUBLE from decimal text; NULL for any other text."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def integer_or_null(text: Column) -> Column:
    """BIGINT from integer text; NULL for any other text or on overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, null, array or object."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def is_falsy_json(value: Column) -> Column:
    """True for a VARIANT value that is absent or falsy.

    Falsy values are JSON null, the empty string, the number zero, false, the
    empty array and the empty object. A blank string such as ``" "`` is not
    falsy.
    """
    kind = json_type(value)
    text = F.to_json(value)
    return (
        value.isNull()
        | (kind == "null")
        | ((kind == "string") & (text == '""'))
        | ((kind == "number") & (F.try_variant_get(value, "$", "double") == 0.0))
        | ((kind == "boolean") & (text == "false"))
        | ((kind == "array") & (text == "[]"))
        | ((kind == "object") & (text == "{}"))
    )
