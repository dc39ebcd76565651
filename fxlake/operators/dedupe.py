"""Newest delivery per key.

Feeds redeliver the same quote many times; the models keep one row per key,
the newest delivery. Rows whose key is NULL cannot be matched to each other, so
they are all kept, except exact copies of one raw row, which are recognised by
their lineage columns.

``row_number() == 1`` over the key lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most one row
per key: a key delivered a million times costs no more shuffle than one
delivered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_newest_rank"


def newest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column],
                   copy_identity: Sequence[str]) -> DataFrame:
    """Keep the newest row of each non-NULL key.

    ``newest_first`` orders rows newest first; it must be a total order on
    distinct deliveries. Rows with a NULL in any key column are grouped by
    ``copy_identity`` instead, which identifies exact copies of one raw row, so
    they keep one copy each.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    partition = [F.col(k) for k in keys] + [F.when(null_key, F.col(c)) for c in copy_identity]
    w = Window.partitionBy(*partition).orderBy(*newest_first)
    return (df.withColumn(_RANK, F.row_number().over(w))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))
