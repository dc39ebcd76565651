"""Byte and text helpers for landed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def repair_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


# Parser options that refuse what is not JSON: 'text' in single quotes, NaN and Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END = "end of text"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT objects repeat a key, the last value counting, in all queries of the session.

    Spark has no option for this on the parsing function itself.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_elements(text: Column) -> Column:
    """Elements of the text's JSON array, or its one other value, each a VARIANT of its own.

    NULL unless the text is exactly one JSON value. As each element is parsed into a
    value of its own, only a single element, not the text, has to fit in a VARIANT.

    A parser may stop after the first value. Read as the first of two array
    elements, the text must end where the second one starts.
    """
    keep_last_of_repeated_keys(SparkSession.active())
    arrays = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END}"]]')), "array<array<variant>>", STRICT_JSON)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<variant>", STRICT_JSON)

    def ends(found: Column, last: Column) -> Column:
        return (F.size(found) == 2) & (F.try_variant_get(last, "$", "string") == _END)

    return F.when(starts_with(text, "["), once(arrays, lambda found: F.when(
        ends(found, F.try_element_at(F.try_element_at(found, F.lit(2)), F.lit(1))), F.element_at(found, 1)))
    ).otherwise(once(values, lambda found: F.when(
        ends(found, F.try_element_at(found, F.lit(2))), F.slice(found, 1, 1))))


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def starts_with(text: Column, *marks: str) -> Column:
    """Whether the text's first character that is no JSON blank is one of ``marks``."""
    return F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1).isin(*marks)


def is_valid_utf8(content: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def content_sha256(content: Column) -> Column:
    """Lower-case hex SHA-256 of the bytes."""
    return F.sha2(content, 256)
