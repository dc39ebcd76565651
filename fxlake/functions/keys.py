"""Keys, times and pair codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59: the range of a valid quote time.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

EPOCH_ZERO = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def surrogate_key(code: Column, epoch: Column) -> Column:
    """Lower-case hex MD5 of ``code || '-' || epoch``; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) so that a missing part gives a missing key,
    which the not-null check then reports.
    """
    return F.md5(F.concat(code, F.lit("-"), epoch.cast("string")))


def epoch_to_timestamp(epoch: Column) -> Column:
    """Zone-free timestamp of epoch seconds; NULL outside years 1 to 9999.

    Adds seconds to the zone-free epoch instead of casting a zoned timestamp,
    so the result never depends on the session time zone.
    """
    in_range = epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_add("SECOND", epoch, F.expr(EPOCH_ZERO)))


def split_pair(pair: Column) -> Column:
    """Struct ``(valid, base, quote)`` from a ``BASE-QUOTE`` pair text.

    Text is kept exactly (no trimming or case change). A pair is valid when it
    has exactly two parts and both are non-empty.
    """
    parts = F.split(pair, "-", -1)
    base = F.element_at(parts, 1)
    quote = F.element_at(parts, 2)
    valid = F.coalesce((F.size(parts) == 2) & (F.length(base) > 0) & (F.length(quote) > 0),
                       F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, base).alias("base"),
        F.when(valid, quote).alias("quote"),
    )
