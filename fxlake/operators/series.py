"""Row-ordered windows over long series that stay parallel.

A window partitioned by series key puts a whole series into one task. Quote
feeds have a few very long series (one currency may hold a large share of all
rows), so a plain window stops scaling with the cluster.

``series_blocks`` cuts every series into blocks of about ``block_rows`` rows and
copies into each block the rows just before it, as many as the widest window
frame reaches back (``overlap``). A window partitioned by series key and block
then gives, for every row the block owns, the same result as the window over the
whole series. The caller drops the copies afterwards.

Row positions come from per-bucket row counts: ``bucket`` is a coarse column
(for quotes, the day) that never decreases along the series order. The count
table has one row per series and bucket, small next to the data, so its prefix
sums are cheap; it is joined back on (series, bucket), which adaptive execution
turns into a broadcast join when it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.session import checkpoint_root

BLOCK = "_series_block"
OWN = "_series_own"
_BUCKET = "_series_bucket"


def series_blocks(df: DataFrame, keys: Sequence[str], bucket: Column, overlap: int,
                  block_rows: int = 2_000_000, materialize: bool = True) -> DataFrame:
    """Rows of ``df`` assigned to blocks, with copies of each block's predecessors.

    Adds ``_series_block`` (block number within the series) and ``_series_own``
    (False on the copies). ``bucket`` must be non-NULL and must not decrease
    along the series order. A window partitioned by ``keys + [_series_block]``,
    ordered by the series order, and reaching at most ``overlap`` rows back is
    exact on the rows where ``_series_own`` is true.

    The input is read twice (bucket counts, then the rows). With
    ``materialize`` it is checkpointed first, so whatever produced it (for
    quotes, parsing raw JSON) runs once, and the lineage is cut; pass False
    when the input is already materialized.
    """
    if overlap < 0:
        raise ValueError("overlap must be >= 0")
    if block_rows < 1:
        raise ValueError("block_rows must be >= 1")
    if materialize:
        df = checkpointed(df)
    tagged = df.withColumn(_BUCKET, bucket)
    key_cols = list(keys)
    in_series = Window.partitionBy(*key_cols)
    along = in_series.orderBy(_BUCKET)

    # The count table is small (one row per series and bucket); materialized, it
    # also tells whether any series is longer than a block. When none is, every
    # row belongs to block 0 and no join or copy is needed.
    counts = checkpointed(tagged.groupBy(*key_cols, _BUCKET).agg(F.count(F.lit(1)).alias("_n")))
    longest = (counts.groupBy(*key_cols).agg(F.sum("_n").alias("_len"))
                     .agg(F.max("_len")).first()[0])
    if longest is None or longest <= block_rows:
        return df.withColumn(BLOCK, F.lit(0).cast("long")).withColumn(OWN, F.lit(True))
    start = F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    # A block holds the buckets starting inside its row range. Blocks at least
    # ``overlap`` rows longer than the largest bucket are never shorter than
    # ``overlap``, so the rows a block needs all sit in the block just before it.
    size = F.greatest(F.lit(block_rows), F.lit(overlap) + F.max("_n").over(in_series))
    placed = (counts.withColumn("_start", start)
                    .withColumn(BLOCK, F.floor(F.col("_start") / size))
                    .withColumn("_next", F.lead(BLOCK).over(along)))
    in_block = Window.partitionBy(*key_cols, BLOCK)
    placed = (placed
              .withColumn("_rows_after", F.max(F.col("_start") + F.col("_n")).over(in_block)
                          - (F.col("_start") + F.col("_n")))
              .withColumn("_next_block", F.max("_next").over(in_block)))
    copy_to = F.when((F.col("_rows_after") < overlap) & (F.col("_next_block") > F.col(BLOCK)),
                     F.col("_next_block"))
    info = placed.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key_cols)],
                         F.col(_BUCKET).alias("_kb"), F.col(BLOCK), copy_to.alias("_copy_to"))

    cond = [tagged[k].eqNullSafe(info[f"_k{i}"]) for i, k in enumerate(key_cols)]
    cond.append(tagged[_BUCKET] == info["_kb"])
    joined = tagged.join(info, on=cond, how="inner")
    own = F.struct(F.col(BLOCK).alias("b"), F.lit(True).alias("o"))
    copy = F.struct(F.col("_copy_to").alias("b"), F.lit(False).alias("o"))
    targets = F.when(F.col("_copy_to").isNull(), F.array(own)).otherwise(F.array(own, copy))
    out_cols = [c for c in df.columns]
    return (joined.select(*out_cols, F.explode(targets).alias("_t"))
                  .select(*out_cols, F.col("_t.b").alias(BLOCK), F.col("_t.o").alias(OWN)))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def series_metrics(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                   metrics, reach: int, block_rows: int = 2_000_000,
                   materialize: bool = True) -> DataFrame:
    """Add window metrics over each series of ``keys`` in ``order``, in parallel blocks.

    ``metrics`` maps output names to functions of the series window (a
    ``Window`` already partitioned and ordered), e.g.
    ``{"prev": lambda w: F.lag("bid").over(w)}``; ``reach`` is how many rows
    back the widest of them looks, and ``bucket`` a coarse column that never
    decreases along ``order`` (for time series, the day).
    """
    from pyspark.sql import Window

    rows = series_blocks(df, keys, bucket, overlap=reach, block_rows=block_rows,
                         materialize=materialize)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    out = rows.select("*", *[fn(w).alias(name) for name, fn in metrics.items()])
    return out.where(F.col(OWN)).drop(BLOCK, OWN)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                   bucket: Column, out: str = "previous", **kw) -> DataFrame:
    """The preceding row's ``value`` within each series; NULL on the first row.

    NULL values are not skipped: a NULL in the preceding row gives NULL.
    """
    return series_metrics(df, keys, order, bucket, {out: lambda w: F.lag(value).over(w)},
                          reach=1, **kw)


def moving_average(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                   n: int, bucket: Column, out: str | None = None, **kw) -> DataFrame:
    """Mean of the non-NULL ``value`` over each row and the ``n - 1`` rows before it.

    Early rows use the rows they have; NULLs take a slot but are not averaged.
    """
    name = out or f"{value}_avg_{n}"
    return series_metrics(
        df, keys, order, bucket,
        {name: lambda w: F.avg(value).over(w.rowsBetween(-(n - 1), 0))}, reach=n - 1, **kw)
