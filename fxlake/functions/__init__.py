"""Column expressions shared by the jobs (all Spark built-ins, no Python UDFs)."""

from fxlake.functions.json_fields import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    QUOTE_FIELDS,
    decimal_or_null,
    integer_or_null,
    json_type,
    is_falsy_json,
    quote_fields,
)
from fxlake.functions.keys import epoch_to_timestamp, split_pair, surrogate_key
from fxlake.functions.text import content_sha256, repair_utf8, is_valid_utf8

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "QUOTE_FIELDS", "decimal_or_null", "integer_or_null",
    "json_type", "is_falsy_json", "quote_fields", "epoch_to_timestamp", "split_pair",
    "surrogate_key", "content_sha256", "repair_utf8", "is_valid_utf8",
]
