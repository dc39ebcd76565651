"""Fact model: previous bid, percent change and a 7-row moving average per currency.

A series is every staging row of one currency (NULL currency is one series).
Rows are ordered by ``quoted_at`` ascending with NULL last, ties by the kept
delivery's ``inserted_at``, ``load_id``, ``source_file`` and ``row_pos``.

* ``prev_bid``: bid of the preceding row; NULL on the first row.
* ``pct_change``: ``(bid - prev_bid) / prev_bid * 100``, 0 when ``prev_bid`` is
  NULL, NULL when only ``bid`` is NULL; a zero ``prev_bid`` gives NULL, or fails
  the job in strict mode.
* ``bid_avg_7``: mean of the non-NULL bids of the row and the six rows before
  it: seven rows, not seven days.

The windows run per (currency, block) via ``series_blocks``, so a currency with
a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.series import BLOCK, OWN, series_blocks
from fxlake.plans.staging import (
    LINEAGE_COLUMNS,
    STAGING_LINEAGE_SQL,
    TYPED_RECORDS_SQL,
    staging_with_lineage,
)

# Columns of the published fact model, in order.
FACT_COLUMNS = ("quote_id", "currency", "bid", "prev_bid", "pct_change", "bid_avg_7", "ask",
                "high", "low", "quoted_at")

SERIES_KEY = "currency"

# Marks NULL quote times in the day bucket so they sort after every real day.
_NULL_TIME_BUCKET = 100_000_000


def series_order() -> list[Column]:
    """Order of rows within a series."""
    return [F.col("quoted_at").asc_nulls_last()] + [F.col(c).asc() for c in LINEAGE_COLUMNS]


def day_bucket() -> Column:
    """Day of the quote, or of the load for rows without a quote time, sorted last."""
    qday = F.unix_date(F.col("quoted_at").cast("date"))
    lday = F.coalesce(F.unix_date(F.col("inserted_at").cast("date")), F.lit(0))
    return F.when(F.col("quoted_at").isNotNull(), qday.cast("long")) \
            .otherwise(F.lit(_NULL_TIME_BUCKET) + lday.cast("long"))


def series_windows(staged: DataFrame, metrics: dict[str, Column], reach: int,
                   blocked: bool = True, block_rows: int = 2_000_000,
                   materialize: bool = True) -> DataFrame:
    """Add window ``metrics`` over each currency's series.

    ``metrics`` are built from ``series_window()``; ``reach`` is how many rows
    back the widest frame reaches. With ``blocked`` the series is cut into
    blocks (see ``series_blocks``); without it, one window per currency.
    """
    if blocked:
        rows = series_blocks(staged, [SERIES_KEY], day_bucket(), overlap=reach,
                             block_rows=block_rows, materialize=materialize)
        out = rows.select("*", *[m.alias(n) for n, m in metrics.items()])
        return out.where(F.col(OWN)).drop(BLOCK, OWN)
    return staged.select("*", *[m.alias(n) for n, m in metrics.items()])


def series_window(blocked: bool = True) -> Window:
    """The ordered window of a series (per block when ``blocked``)."""
    parts = [SERIES_KEY, BLOCK] if blocked else [SERIES_KEY]
    return Window.partitionBy(*parts).orderBy(*series_order())


def trailing_mean(value: str, rows: int, blocked: bool = True) -> Column:
    """Mean of non-NULL ``value`` over the row and the ``rows - 1`` rows before it."""
    return F.avg(value).over(series_window(blocked).rowsBetween(-(rows - 1), 0))


def pct_change(value: Column, previous: Column, strict: bool = False) -> Column:
    """Percent change against the previous value; 0 without a previous value."""
    change = (value - previous) / previous * 100
    if strict:
        zero = F.raise_error(F.lit("previous bid is zero: percent change undefined"))
        guarded = F.when(previous == 0, zero).otherwise(change)
    else:
        guarded = F.when(previous != 0, change)
    return F.when(previous.isNotNull(), guarded).otherwise(F.lit(0.0))


def fact_from_staging(staged: DataFrame, strict: bool = False, sort: bool = True,
                      blocked: bool = True, block_rows: int = 2_000_000,
                      keep: Sequence[str] = (), materialize: bool = True) -> DataFrame:
    """Fact rows from staging rows that carry lineage columns."""
    metrics = {
        "prev_bid": F.lag("bid").over(series_window(blocked)),
        "bid_avg_7": trailing_mean("bid", 7, blocked),
    }
    rows = series_windows(staged, metrics, reach=6, blocked=blocked, block_rows=block_rows,
                          materialize=materialize)
    fact = rows.select(
        "quote_id", "currency", "bid", "prev_bid",
        pct_change(F.col("bid"), F.col("prev_bid"), strict).alias("pct_change"),
        "bid_avg_7", "ask", "high", "low", "quoted_at", *keep,
    )
    if sort:
        fact = fact.orderBy(F.col("currency").asc_nulls_last(),
                            F.col("quoted_at").desc_nulls_first())
    return fact


def fact_quotes(raw: DataFrame, dedupe: bool = True, strict: bool = False, sort: bool = True,
                blocked: bool = True, block_rows: int = 2_000_000) -> DataFrame:
    """The fact model over a raw table.

    ``dedupe=False`` computes it over every raw delivery, as originally coded.
    ``sort`` returns rows by currency ascending (NULL last), then quoted_at
    descending (NULL first); consumers that re-aggregate pass ``sort=False``.
    """
    staged = staging_with_lineage(raw, dedupe=dedupe, strict=strict)
    return fact_from_staging(staged, strict=strict, sort=sort, blocked=blocked,
                             block_rows=block_rows)


def _fact_lineage_sql(staging_sql: str) -> str:
    return f"""
select quote_id, currency, bid, prev_bid,
       case when prev_bid is not null
            then case when prev_bid <> 0 then (bid - prev_bid) / prev_bid * 100 end
            else 0 end as pct_change,
       bid_avg_7, ask, high, low, quoted_at, source_pct_change,
       inserted_at, load_id, source_file, row_pos
from (
    select *,
           lag(bid) over w as prev_bid,
           avg(bid) over (w rows between 6 preceding and current row) as bid_avg_7
    from ({staging_sql}) staged
    window w as (partition by currency
                 order by quoted_at asc nulls last, inserted_at, load_id, source_file, row_pos)
) windowed
"""


def _fact_sql(staging_sql: str) -> str:
    return f"""
select quote_id, currency, bid, prev_bid,
       case when prev_bid is not null
            then case when prev_bid <> 0 then (bid - prev_bid) / prev_bid * 100 end
            else 0 end as pct_change,
       bid_avg_7, ask, high, low, quoted_at
from (
    select *,
           lag(bid) over w as prev_bid,
           avg(bid) over (w rows between 6 preceding and current row) as bid_avg_7
    from ({staging_sql}) staged
    window w as (partition by currency
                 order by quoted_at asc nulls last, inserted_at, load_id, source_file, row_pos)
) windowed
order by currency asc nulls last, quoted_at desc nulls first
"""


# DuckDB SQL: the fact model over the deduplicated staging rows.
FACT_QUOTES_SQL = _fact_sql(STAGING_LINEAGE_SQL)

# DuckDB SQL: unsorted fact rows with the feed's percent change and the kept lineage.
FACT_LINEAGE_SQL = _fact_lineage_sql(STAGING_LINEAGE_SQL)

# DuckDB SQL: the fact model over every raw delivery.
FACT_QUOTES_AS_CODED_SQL = _fact_sql(TYPED_RECORDS_SQL)
