"""Time-range windows over long series that stay parallel.

For a frame defined by time (for example the seven days ending at each row), a
fixed time overlap is exact: rows are cut into time blocks per series, and each
row that lies within ``reach`` of the next block's start is copied into that
block. A range window partitioned by (series, block) is then exact on the rows
each block owns, and no task holds more than one block of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TBLOCK = "_time_block"
TOWN = "_time_own"


def time_blocks(df: DataFrame, keys: Sequence[str], position: Column, reach: int,
                block_len: int) -> DataFrame:
    """Assign rows to time blocks of ``block_len`` units of ``position``.

    ``position`` is a non-NULL integer time (for example microseconds). A row
    within ``reach`` units before the next block's start is also copied into
    that block with ``_time_own`` false. Requires ``block_len >= reach``.
    """
    if block_len < reach:
        raise ValueError("block_len must be at least reach")
    block = F.floor(position / F.lit(block_len))
    next_start = (block + 1) * F.lit(block_len)
    own = F.struct(block.alias("b"), F.lit(True).alias("o"))
    copy = F.struct((block + 1).alias("b"), F.lit(False).alias("o"))
    targets = F.when(position >= next_start - F.lit(reach), F.array(own, copy)) \
               .otherwise(F.array(own))
    cols = list(df.columns)
    return (df.select(*cols, F.explode(targets).alias("_t"))
              .select(*cols, F.col("_t.b").alias(TBLOCK), F.col("_t.o").alias(TOWN)))
