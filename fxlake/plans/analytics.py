"""Analyses of the quote models: prices, coverage, freshness, moves and sketches.

All of them start from the staging or fact model (or the typed raw rows) and
are plain aggregations or windows. Long per-currency windows go through the
blocked operators so a dominant currency does not end up in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.series import OWN, checkpointed, series_blocks
from fxlake.operators.timeblocks import TBLOCK, TOWN, time_blocks
from fxlake.plans.fact import (
    FACT_LINEAGE_SQL,
    SERIES_KEY,
    day_bucket,
    fact_from_staging,
    series_windows,
    series_window,
    trailing_mean,
)
from fxlake.plans.staging import (
    LINEAGE_COLUMNS,
    STAGING_LINEAGE_SQL,
    TYPED_RECORDS_SQL,
    STAGING_COLUMNS,
    dedupe_deliveries,
    staging_with_lineage,
    type_records,
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def micros(ts: Column) -> Column:
    """Zone-free microseconds since 1970-01-01 of a TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(_MICROS_PER_HOUR))


def month_of(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


# ---------------------------------------------------------------- sketches

def approx_distinct_quotes_per_currency(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct quotes per currency (HyperLogLog++, ``rsd`` error)."""
    typed = type_records(raw)
    return typed.groupBy("currency").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("quote_id", rsd).cast("double").alias("approx_quotes"))


def approx_bid_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th bid percentiles per currency (rank error 1/accuracy)."""
    staged = staging_with_lineage(raw)
    rows = staged.where(F.col("currency").isNotNull() & F.col("bid").isNotNull())
    q = F.percentile_approx("bid", [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy("currency")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("currency", "n", F.col("_q")[0].alias("p05"),
                        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def approx_top_currencies(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` currencies with the most raw rows.

    Counting per currency is a partially aggregated group-by, so each task
    sends one row per currency whatever the skew; the counts are exact, which
    is within any error bound, and the top-k keeps k rows per task.
    """
    typed = type_records(raw).where(F.col("currency").isNotNull())
    counts = typed.groupBy("currency").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    top = counts.orderBy(F.col("est_rows").desc(), F.col("currency").asc()).limit(k)
    w = Window.orderBy(F.col("est_rows").desc(), F.col("currency").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "currency", "est_rows")


def sample_quotes_per_currency(raw: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` staging rows per currency, drawn uniformly without replacement.

    Each row gets a pseudo-random priority from a hash of the seed and its
    identity, and the ``k`` smallest priorities per currency are kept. The
    draw does not depend on partitioning, and a partial top-k before the
    shuffle keeps at most ``k`` rows per currency per task.
    """
    staged = staging_with_lineage(raw).where(F.col("currency").isNotNull())
    prio = F.xxhash64(F.lit(seed), F.col("quote_id"), *[F.col(c) for c in LINEAGE_COLUMNS])
    w = Window.partitionBy("currency").orderBy(prio, *[F.col(c) for c in LINEAGE_COLUMNS])
    return (staged.withColumn("_rank", F.row_number().over(w))
                  .where(F.col("_rank") <= k)
                  .select(*STAGING_COLUMNS))


# ---------------------------------------------------------------- raw audits

def quote_time_anomalies(raw: DataFrame) -> DataFrame:
    """Raw rows whose quote time is missing, in milliseconds, or after their load."""
    typed = type_records(raw)
    ms_bound = 31_536_000_000
    reason = (F.when(F.col("epoch").isNull(), F.lit("missing"))
               .when(F.col("epoch") >= ms_bound, F.lit("milliseconds"))
               .when(F.col("quoted_at") > F.col("inserted_at"), F.lit("after_load")))
    return (typed.select("load_id", "source_file", "row_pos", "currency", "epoch",
                         reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))


def pair_code_collisions(raw: DataFrame) -> DataFrame:
    """quote_id values shared by records of different quote currencies."""
    typed = type_records(raw).where(F.col("quote_id").isNotNull())
    rows = typed.select("quote_id", "currency", "quoted_at", "codein")
    return (rows.groupBy("quote_id")
                .agg(F.min("currency").alias("currency"), F.min("quoted_at").alias("quoted_at"),
                     F.array_sort(F.collect_set("codein")).alias("codeins"),
                     F.count(F.lit(1)).alias("records"))
                .where(F.size("codeins") >= 2))


def quote_corrections(raw: DataFrame) -> DataFrame:
    """Quotes delivered more than once with differing bids: first and newest bid."""
    typed = type_records(raw).where(F.col("quote_id").isNotNull())
    order = F.struct(*[F.col(c) for c in LINEAGE_COLUMNS])
    per_bid = (typed.groupBy("quote_id", "bid")
                    .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"),
                         F.max(order).alias("_last"), F.min("currency").alias("_cur")))
    return (per_bid.groupBy("quote_id")
                   .agg(F.min("_cur").alias("currency"),
                        F.sum("_n").alias("deliveries"),
                        F.count("bid").alias("distinct_bids"),
                        F.min_by("bid", "_first").alias("first_bid"),
                        F.max_by("bid", "_last").alias("latest_bid"),
                        F.min("_first.inserted_at").alias("first_loaded_at"),
                        F.max("_last.inserted_at").alias("latest_loaded_at"))
                   .where(F.col("distinct_bids") >= 2)
                   .select("quote_id", "currency", "deliveries", "distinct_bids", "first_bid",
                           "latest_bid", "first_loaded_at", "latest_loaded_at"))


def redelivery_summary(raw: DataFrame) -> DataFrame:
    """Per currency: raw rows, distinct quotes, keyless rows, redelivered and revised quotes."""
    typed = type_records(raw)
    per_quote = (typed.groupBy("currency", "quote_id")
                      .agg(F.count(F.lit(1)).alias("_n"),
                           F.count_distinct(F.when(F.col("quote_id").isNotNull(), F.col("bid")))
                            .alias("_bids")))
    keyed = F.col("quote_id").isNotNull()
    out = per_quote.groupBy("currency").agg(
        F.sum("_n").alias("raw_rows"),
        F.count_if(keyed).alias("quotes"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(keyed & (F.col("_n") > 1)).alias("redelivered"),
        F.count_if(keyed & (F.col("_bids") >= 2)).alias("revised"))
    ratio = F.when(F.col("quotes") > 0,
                   (F.col("raw_rows") - F.col("null_keys")) / F.col("quotes"))
    return out.select("currency", F.col("raw_rows").cast("bigint"), "quotes",
                      F.col("null_keys").cast("bigint"), "redelivered", "revised",
                      ratio.cast("double").alias("repeat_ratio"))


def late_quote_report(raw: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Quotes first loaded more than ``max_delay_hours`` after their quote time."""
    typed = type_records(raw).where(F.col("quote_id").isNotNull() & F.col("quoted_at").isNotNull())
    first = (typed.groupBy("quote_id")
                  .agg(F.min("currency").alias("currency"), F.min("quoted_at").alias("quoted_at"),
                       F.min("inserted_at").alias("first_loaded_at")))
    delay = hours_between(F.col("quoted_at"), F.col("first_loaded_at"))
    return (first.select("quote_id", "currency", "quoted_at", "first_loaded_at",
                         delay.alias("delay_hours"))
                 .where(F.col("delay_hours") > max_delay_hours))


def currency_pair_catalog(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (currency, codein) seen in raw records, with volume, time range and request flag."""
    typed = type_records(raw)
    rows = typed.select("currency", "codein", "quote_id", "quoted_at")
    per_quote = (rows.groupBy("currency", "codein", "quote_id")
                     .agg(F.count(F.lit(1)).alias("_n"), F.min("quoted_at").alias("_first"),
                          F.max("quoted_at").alias("_last")))
    catalog = per_quote.groupBy("currency", "codein").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("quote_id").alias("quotes"),
        F.min("_first").alias("first_quoted_at"),
        F.max("_last").alias("last_quoted_at"))
    active = (requests.where(F.col("active")).select("pair").distinct()
                      .withColumn("_requested", F.lit(True)))
    joined = catalog.join(active, F.concat(catalog["currency"], F.lit("-"), catalog["codein"])
                          == active["pair"], "left")
    return joined.select("currency", "codein", "rows", "quotes", "first_quoted_at",
                         "last_quoted_at",
                         F.coalesce("_requested", F.lit(False)).alias("requested"))


def request_coverage(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid active requested pair: matching raw rows and their freshness."""
    from fxlake.functions.keys import split_pair

    pairs = (requests.where(F.col("active"))
                     .select("pair", split_pair(F.col("pair")).alias("_p"))
                     .where(F.col("_p.valid"))
                     .select("pair", F.col("_p.base").alias("base"),
                             F.col("_p.quote").alias("quote"))
                     .distinct())
    typed = type_records(raw)
    seen = (typed.select("currency", "codein", "quoted_at", "inserted_at")
                 .where(F.col("currency").isNotNull() & F.col("codein").isNotNull())
                 .groupBy("currency", "codein")
                 .agg(F.count(F.lit(1)).alias("raw_rows"),
                      F.max("quoted_at").alias("last_quoted_at"),
                      F.max("inserted_at").alias("last_loaded_at")))
    joined = pairs.join(seen, (pairs["base"] == seen["currency"])
                        & (pairs["quote"] == seen["codein"]), "left")
    return joined.select("pair", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                         "last_quoted_at", "last_loaded_at")


# ---------------------------------------------------------------- prices

def price_sanity_violations(raw: DataFrame) -> DataFrame:
    """Deduplicated quotes whose prices contradict each other or are not positive."""
    staged = staging_with_lineage(raw).where(F.col("quote_id").isNotNull())
    bid, ask, high, low = F.col("bid"), F.col("ask"), F.col("high"), F.col("low")
    rules = [
        ("high_below_low", high < low),
        ("bid_outside_range", bid.isNotNull() & low.isNotNull() & high.isNotNull() & ((bid < low) | (bid > high))),
        ("ask_below_bid", ask < bid),
        ("not_positive", F.coalesce(bid <= 0, F.lit(False)) | F.coalesce(ask <= 0, F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in rules]), lambda x: x.isNotNull())
    return (staged.select("quote_id", F.explode(broken).alias("rule"), "currency", "quoted_at",
                          "bid", "ask", "high", "low"))


def bid_ask_spread_stats(raw: DataFrame) -> DataFrame:
    """Per currency and month: quotes, mean and max spread in basis points, inverted quotes."""
    staged = staging_with_lineage(raw)
    rows = staged.where(F.col("quoted_at").isNotNull() & F.col("ask").isNotNull()
                        & (F.col("bid") > 0))
    spread = (F.col("ask") - F.col("bid")) / F.col("bid") * 10000
    return (rows.select("currency", month_of(F.col("quoted_at")).alias("month"),
                        spread.alias("_s"), (F.col("ask") < F.col("bid")).alias("_inv"))
                .groupBy("currency", "month")
                .agg(F.count(F.lit(1)).alias("quotes"), F.avg("_s").alias("avg_spread_bps"),
                     F.max("_s").alias("max_spread_bps"), F.count_if("_inv").alias("inverted")))


def daily_bid_ohlc(raw: DataFrame) -> DataFrame:
    """Per currency and UTC day: open, high, low and close bid and the quote count."""
    staged = staging_with_lineage(raw)
    rows = staged.where(F.col("currency").isNotNull() & F.col("quoted_at").isNotNull()
                        & F.col("bid").isNotNull())
    return (rows.withColumn("day", F.col("quoted_at").cast("date"))
                .groupBy("currency", "day")
                .agg(F.min_by("bid", "quoted_at").alias("open_bid"),
                     F.max("bid").alias("max_bid"), F.min("bid").alias("min_bid"),
                     F.max_by("bid", "quoted_at").alias("close_bid"),
                     F.count(F.lit(1)).alias("quotes"))
                .select("currency", "day", "open_bid", "max_bid", "min_bid", "close_bid",
                        "quotes"))


def daily_close_filled(raw: DataFrame) -> DataFrame:
    """Gap-free daily closing bid per currency, carrying the last close over empty days.

    Days are aggregated first; each quoted day then expands into itself and
    the empty days up to the next quoted day, so no calendar table is joined.
    """
    staged = staging_with_lineage(raw)
    rows = staged.where(F.col("currency").isNotNull() & F.col("quoted_at").isNotNull()
                        & F.col("bid").isNotNull())
    daily = (rows.withColumn("day", F.col("quoted_at").cast("date"))
                 .groupBy("currency", "day")
                 .agg(F.max_by("bid", "quoted_at").alias("close_bid"),
                      F.count(F.lit(1)).alias("quotes")))
    nxt = F.lead("day").over(Window.partitionBy("currency").orderBy("day"))
    spans = daily.withColumn("_next", nxt)
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("day"))
    days = F.sequence(F.col("day"), last_day, F.expr("INTERVAL 1 DAY"))
    out = spans.select("currency", "close_bid", "quotes", F.col("day").alias("_quoted"),
                       F.explode(days).alias("day"))
    filled = F.col("day") != F.col("_quoted")
    return out.select("currency", "day", "close_bid", filled.alias("filled"),
                      F.when(filled, F.lit(0)).otherwise(F.col("quotes")).cast("bigint")
                       .alias("quotes"))


def monthly_coverage(raw: DataFrame) -> DataFrame:
    """Per currency and month: quotes, distinct quoted days, first and last quote time."""
    staged = staging_with_lineage(raw).where(F.col("quoted_at").isNotNull())
    per_day = (staged.select("currency", F.col("quoted_at").cast("date").alias("_d"),
                             "quoted_at")
                     .groupBy("currency", "_d")
                     .agg(F.count(F.lit(1)).alias("_n"), F.min("quoted_at").alias("_f"),
                          F.max("quoted_at").alias("_l")))
    return (per_day.groupBy("currency", F.trunc("_d", "month").alias("month"))
                   .agg(F.sum("_n").cast("bigint").alias("quotes"),
                        F.count(F.lit(1)).alias("days_with_quotes"),
                        F.min("_f").alias("first_quoted_at"),
                        F.max("_l").alias("last_quoted_at")))


# ---------------------------------------------------------------- series

def bid_moving_averages(raw: DataFrame, block_rows: int = 2_000_000) -> DataFrame:
    """Row-based moving averages of the bid over 7, 30 and 90 quotes per currency."""
    staged = staging_with_lineage(raw)
    metrics = {f"avg_{n}": trailing_mean("bid", n) for n in (7, 30, 90)}
    rows = series_windows(staged, metrics, reach=89, block_rows=block_rows)
    return rows.select("quote_id", "currency", "quoted_at", "bid", "avg_7", "avg_30", "avg_90")


def rolling_volatility_30(raw: DataFrame, block_rows: int = 2_000_000) -> DataFrame:
    """Sample standard deviation of the fact's percent change over the last 30 quotes."""
    from fxlake.plans.fact import pct_change

    staged = staging_with_lineage(raw)
    rows = series_blocks(staged, [SERIES_KEY], day_bucket(), overlap=30, block_rows=block_rows)
    w = series_window(True)
    with_change = rows.withColumn(
        "pct_change", pct_change(F.col("bid"), F.lag("bid").over(w)))
    vol = F.stddev_samp("pct_change").over(w.rowsBetween(-29, 0))
    return (with_change.select("*", vol.alias("vol_30")).where(F.col(OWN))
                       .select("quote_id", "currency", "quoted_at", "pct_change", "vol_30"))


def series_gaps(raw: DataFrame, min_gap_hours: float = 96.0,
                block_rows: int = 2_000_000) -> DataFrame:
    """Gaps longer than ``min_gap_hours`` between consecutive quotes of a currency."""
    staged = staging_with_lineage(raw).where(F.col("currency").isNotNull()
                                             & F.col("quoted_at").isNotNull())
    rows = series_blocks(staged, [SERIES_KEY], day_bucket(), overlap=1, block_rows=block_rows)
    prev = F.lag("quoted_at").over(series_window(True))
    gaps = (rows.select("currency", prev.alias("gap_start"), F.col("quoted_at").alias("gap_end"),
                        F.col(OWN).alias("_own"))
                .where(F.col("_own") & F.col("gap_start").isNotNull()))
    hours = hours_between(F.col("gap_start"), F.col("gap_end"))
    return (gaps.select("currency", "gap_start", "gap_end", hours.alias("gap_hours"))
                .where(F.col("gap_hours") > min_gap_hours))


def calendar_7day_average(raw: DataFrame, days: int = 7, block_days: int = 28) -> DataFrame:
    """Per quote, the mean bid over the ``days`` days of time ending at the quote.

    The frame is (quoted_at - days, quoted_at]: a range window over
    microseconds. Rows are cut into ``block_days`` time blocks per currency,
    and the last ``days`` of each block are copied into the next one.
    """
    staged = staging_with_lineage(raw).where(F.col("quote_id").isNotNull()
                                             & F.col("quoted_at").isNotNull())
    width = days * _MICROS_PER_DAY
    rows = staged.withColumn("_us", micros(F.col("quoted_at")))
    blocked = time_blocks(rows, [SERIES_KEY], F.col("_us"), reach=width,
                          block_len=max(block_days, days) * _MICROS_PER_DAY)
    w = (Window.partitionBy(SERIES_KEY, TBLOCK).orderBy("_us")
               .rangeBetween(-(width - 1), 0))
    return (blocked.select("*", F.avg("bid").over(w).alias("bid_avg_7d"),
                           F.count("bid").over(w).alias("quotes_7d"))
                   .where(F.col(TOWN))
                   .select("quote_id", "currency", "quoted_at", "bid", "bid_avg_7d", "quotes_7d"))


def previous_day_change(raw: DataFrame) -> DataFrame:
    """Per quote, percent change against the close of the currency's previous quoted day.

    Daily closes (one row per currency and day) get the previous quoted day's
    close with a window over days, then join back to the quotes; the quotes
    are materialized once because both sides read them.
    """
    staged = staging_with_lineage(raw)
    rows = checkpointed(staged.where(F.col("quote_id").isNotNull()
                                     & F.col("quoted_at").isNotNull() & F.col("bid").isNotNull())
                              .select("quote_id", "currency", "quoted_at", "bid")
                              .withColumn("_day", F.col("quoted_at").cast("date")))
    closes = (rows.groupBy("currency", "_day")
                  .agg(F.max_by("bid", "quoted_at").alias("_close")))
    prev = F.lag("_close").over(Window.partitionBy("currency").orderBy("_day"))
    closes = closes.select(F.col("currency").alias("_c"), F.col("_day").alias("_d"),
                           prev.alias("prev_day_close"))
    joined = rows.join(closes, rows["currency"].eqNullSafe(closes["_c"])
                       & (rows["_day"] == closes["_d"]), "inner")
    p = F.col("prev_day_close")
    pct = F.when(p.isNotNull() & (p != 0), (F.col("bid") - p) / p * 100)
    return joined.select("quote_id", "currency", "quoted_at", "bid", "prev_day_close",
                         pct.alias("pct_vs_prev_day"))


# ---------------------------------------------------------------- forecasts

FORECAST_MODELS = ("naive", "ma7", "drift")


def bid_forecast_next_quote(raw: DataFrame, block_rows: int = 2_000_000) -> DataFrame:
    """Forecast every quote's bid from the quotes before it, and score the forecast.

    Over deduplicated quotes with currency, quote time and bid, in series
    order. Three one-step-ahead forecasts use only earlier quotes:

    * ``naive``: the previous bid;
    * ``ma7``: the mean of the previous seven bids;
    * ``drift``: the previous bid plus the mean step over the last seven steps.

    ``error_*`` is the actual bid minus the forecast; forecasts (and errors)
    are NULL while a currency has too little history.
    """
    staged = staging_with_lineage(raw).where(F.col("currency").isNotNull()
                                             & F.col("quoted_at").isNotNull()
                                             & F.col("bid").isNotNull())
    w = series_window(True)
    last = F.lag("bid", 1).over(w)
    metrics = {
        "forecast_naive": last,
        "forecast_ma7": F.when(F.count("bid").over(w.rowsBetween(-7, -1)) == 7,
                               F.avg("bid").over(w.rowsBetween(-7, -1))),
        "forecast_drift": last + (last - F.lag("bid", 8).over(w)) / 7,
    }
    rows = series_windows(staged, metrics, reach=8, block_rows=block_rows)
    errors = [(F.col("bid") - F.col(f"forecast_{m}")).alias(f"error_{m}") for m in FORECAST_MODELS]
    return rows.select("quote_id", "currency", "quoted_at", "bid",
                       *[f"forecast_{m}" for m in FORECAST_MODELS], *errors)


def bid_forecast_accuracy(raw: DataFrame) -> DataFrame:
    """Per currency: how well each forecast of ``bid_forecast_next_quote`` did.

    ``scored`` counts quotes with all three forecasts; mean absolute and root
    mean squared errors are over those quotes, and ``best_model`` has the
    lowest mean absolute error (ties to the simpler model).
    """
    scored = bid_forecast_next_quote(raw).where(
        F.col("forecast_naive").isNotNull() & F.col("forecast_ma7").isNotNull()
        & F.col("forecast_drift").isNotNull())
    aggs = [F.count(F.lit(1)).alias("scored")]
    for m in FORECAST_MODELS:
        aggs.append(F.avg(F.abs(F.col(f"error_{m}"))).alias(f"mae_{m}"))
        aggs.append(F.sqrt(F.avg(F.col(f"error_{m}") * F.col(f"error_{m}"))).alias(f"rmse_{m}"))
    out = scored.groupBy("currency").agg(*aggs)
    best = F.when((F.col("mae_naive") <= F.col("mae_ma7"))
                  & (F.col("mae_naive") <= F.col("mae_drift")), F.lit("naive")) \
            .when(F.col("mae_ma7") <= F.col("mae_drift"), F.lit("ma7")).otherwise(F.lit("drift"))
    return out.withColumn("best_model", best)


# ---------------------------------------------------------------- cross rates

def cross_rates(raw: DataFrame, base: str = "EUR", quote: str = "USD",
                via: str = "BRL") -> DataFrame:
    """Cross rate ``base``/``quote`` from two series quoted in ``via``.

    Over deduplicated quotes with codein ``via``, a quote time and a positive
    bid. For every ``base`` quote, the ``quote`` series' latest quote at or
    before it (an as-of match) gives ``cross_bid = base_bid / quote_bid`` and
    the match's age in seconds; without an earlier ``quote`` quote the match
    columns are NULL.

    The as-of match runs per UTC day: a window over each day's rows of both
    series finds the match within the day, and a small one-row-per-day table
    of the ``quote`` series' last quote supplies it from earlier days. No
    task holds more than one day of the two series.
    """
    # Two pairs may share a code and second, so only deliveries in ``via`` compete.
    typed = dedupe_deliveries(type_records(raw).where(
        F.col("currency").isin(base, quote) & (F.col("codein") == via)))
    rows = typed.where(F.col("quoted_at").isNotNull() & (F.col("bid") > 0))
    rows = checkpointed(rows.select(
        "quote_id", "currency", "bid", "quoted_at", *LINEAGE_COLUMNS,
        F.col("quoted_at").cast("date").alias("_day"),
        (F.col("currency") == quote).alias("_is_quote")))
    match = F.struct(F.col("quoted_at").alias("t"), F.col("bid").alias("bid"),
                     F.col("quote_id").alias("id"))
    in_day = (Window.partitionBy("_day")
                    .orderBy("quoted_at", F.col("_is_quote").desc(),
                             *[F.col(c) for c in LINEAGE_COLUMNS])
                    .rowsBetween(Window.unboundedPreceding, 0))
    same_day = F.last(F.when(F.col("_is_quote"), match), ignorenulls=True).over(in_day)
    tagged = rows.select("*", same_day.alias("_same"))
    daily_last = (rows.where(F.col("_is_quote")).groupBy("_day")
                      .agg(F.max_by(match, F.struct("quoted_at", *LINEAGE_COLUMNS))
                           .alias("_last")))
    # One row per quoted day (a calendar-sized table): the last quote of the
    # latest earlier day, for base quotes with no match earlier on their own day.
    days = rows.select("_day").distinct().join(daily_last, "_day", "left")
    earlier = F.last("_last", ignorenulls=True).over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select(F.col("_day").alias("_d"), earlier.alias("_prev"))
    base_rows = tagged.where(~F.col("_is_quote"))
    joined = base_rows.join(carried, base_rows["_day"] == carried["_d"], "left")
    m = F.coalesce(F.col("_same"), F.col("_prev"))
    return joined.select(
        "quoted_at", F.col("quote_id").alias("base_quote_id"), F.col("bid").alias("base_bid"),
        m["id"].alias("quote_quote_id"), m["bid"].alias("quote_bid"),
        m["t"].alias("quote_quoted_at"), (F.col("bid") / m["bid"]).alias("cross_bid"),
        F.timestamp_diff("SECOND", m["t"], F.col("quoted_at")).alias("lag_seconds"))


# ---------------------------------------------------------------- fact views

def pct_change_vs_source(raw: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Quotes whose computed percent change differs from the feed's pctChange.

    The staging rows already carry the feed's value, so it rides along
    through the fact windows and no join is needed.
    """
    staged = staging_with_lineage(raw)
    fact = fact_from_staging(staged.withColumnRenamed("source_pct_change", "_src"),
                             sort=False, keep=("_src",))
    diff = F.col("pct_change") - F.col("_src")
    return (fact.where(F.col("quote_id").isNotNull() & F.col("pct_change").isNotNull()
                       & F.col("_src").isNotNull())
                .select("quote_id", "currency", "quoted_at", "pct_change",
                        F.col("_src").alias("source_pct_change"), diff.alias("diff"))
                .where(F.abs(F.col("diff")) > threshold))


def latest_quote_per_currency(raw: DataFrame) -> DataFrame:
    """The newest fact row of each currency."""
    fact = fact_from_staging(staging_with_lineage(raw), sort=False)
    rows = fact.where(F.col("currency").isNotNull() & F.col("quoted_at").isNotNull())
    w = Window.partitionBy("currency").orderBy(F.col("quoted_at").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .select("currency", "quote_id", "quoted_at", "bid", "ask", "prev_bid",
                        "pct_change", "bid_avg_7"))


def largest_moves(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fact rows with the largest absolute percent change."""
    fact = fact_from_staging(staging_with_lineage(raw), sort=False)
    rows = fact.where(F.col("quote_id").isNotNull() & F.col("pct_change").isNotNull())
    order = [F.abs(F.col("pct_change")).desc(), F.col("quote_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "quote_id", "currency", "quoted_at", "bid", "prev_bid", "pct_change")


def stale_series(raw: DataFrame, max_lag_days: float = 3.0) -> DataFrame:
    """Currencies whose newest quote lags the newest quote overall by over ``max_lag_days``."""
    staged = staging_with_lineage(raw).where(F.col("currency").isNotNull()
                                             & F.col("quoted_at").isNotNull())
    # One row per currency, materialized so the overall maximum does not recompute staging.
    last = checkpointed(staged.groupBy("currency")
                              .agg(F.max("quoted_at").alias("last_quoted_at")))
    as_of = last.select(F.max("last_quoted_at")).scalar()
    lag_days = F.timestamp_diff("MICROSECOND", F.col("last_quoted_at"), as_of) \
        / F.lit(float(_MICROS_PER_DAY))
    return (last.select("currency", "last_quoted_at", lag_days.alias("lag_days"))
                .where(F.col("lag_days") > max_lag_days))


def _ntz(value) -> Column:
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def fact_for_period(raw: DataFrame, start="2025-07-01 00:00:00",
                    end="2026-01-01 00:00:00", keep=()) -> DataFrame:
    """Fact rows quoted in [start, end), computed with the quotes before ``start``.

    Rows quoted at or after ``end`` (and rows without a quote time, which sort
    last) cannot change earlier rows' windows, so they are filtered out before
    the windows run.
    """
    lo, hi = _ntz(start), _ntz(end)
    staged = staging_with_lineage(raw).where(F.col("quoted_at") < hi)
    fact = fact_from_staging(staged, sort=False, keep=tuple(keep))
    return fact.where(F.col("quote_id").isNotNull() & (F.col("quoted_at") >= lo))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one analysis returns, over tables registered under
# their own names; tests compare the Spark jobs with them.

_TYPED = f"typed as ({TYPED_RECORDS_SQL})"
_STAGING = f"staging as ({STAGING_LINEAGE_SQL})"
_FACT = f"fact as ({FACT_LINEAGE_SQL})"
_SERIES_ORDER = "quoted_at asc nulls last, inserted_at, load_id, source_file, row_pos"

APPROX_TOP_CURRENCIES_SQL = f"""
with {_TYPED}
select row_number() over (order by n desc, currency)::int as rank, currency, n::double as est_rows
from (select currency, count(*) as n from typed where currency is not null group by currency)
order by n desc, currency limit 10
"""

QUOTE_TIME_ANOMALIES_SQL = f"""
with {_TYPED}
select * from (
    select load_id, source_file, row_pos, currency, epoch,
           case when epoch is null then 'missing'
                when epoch >= 31536000000 then 'milliseconds'
                when quoted_at > inserted_at then 'after_load' end as reason
    from typed) flagged
where reason is not null
"""

PAIR_CODE_COLLISIONS_SQL = f"""
with {_TYPED}
select quote_id, min(currency) as currency, min(quoted_at) as quoted_at,
       list_sort(list(distinct codein_str) filter (where codein_str is not null)) as codeins,
       count(*) as records
from typed where quote_id is not null
group by quote_id having count(distinct codein_str) >= 2
"""

QUOTE_CORRECTIONS_SQL = f"""
with {_TYPED},
ordered as (
    select *,
        first_value(bid) over (partition by quote_id order by inserted_at, load_id, source_file, row_pos
            rows between unbounded preceding and unbounded following) as first_bid,
        last_value(bid) over (partition by quote_id order by inserted_at, load_id, source_file, row_pos
            rows between unbounded preceding and unbounded following) as latest_bid
    from typed where quote_id is not null
)
select quote_id, min(currency) as currency, count(*) as deliveries,
       count(distinct bid) as distinct_bids, min(first_bid) as first_bid,
       min(latest_bid) as latest_bid, min(inserted_at) as first_loaded_at,
       max(inserted_at) as latest_loaded_at
from ordered group by quote_id having count(distinct bid) >= 2
"""

REDELIVERY_SUMMARY_SQL = f"""
with {_TYPED},
per_quote as (
    select currency, quote_id, count(*) as n, count(distinct bid) as bids
    from typed group by currency, quote_id
)
select currency, sum(n)::bigint as raw_rows, count(quote_id) as quotes,
       coalesce(sum(n) filter (where quote_id is null), 0)::bigint as null_keys,
       count(*) filter (where quote_id is not null and n > 1) as redelivered,
       count(*) filter (where quote_id is not null and bids >= 2) as revised,
       case when count(quote_id) > 0 then
           (sum(n) - coalesce(sum(n) filter (where quote_id is null), 0)) / count(quote_id)
       end::double as repeat_ratio
from per_quote group by currency
"""

LATE_QUOTE_REPORT_SQL = f"""
with {_TYPED},
firsts as (
    select quote_id, min(currency) as currency, min(quoted_at) as quoted_at,
           min(inserted_at) as first_loaded_at
    from typed where quote_id is not null and quoted_at is not null group by quote_id
)
select * from (
    select quote_id, currency, quoted_at, first_loaded_at,
           (epoch_us(first_loaded_at) - epoch_us(quoted_at)) / 3600000000.0 as delay_hours
    from firsts) delays
where delay_hours > 48
"""

CURRENCY_PAIR_CATALOG_SQL = f"""
with {_TYPED}
select currency, codein_str as codein, count(*) as rows, count(distinct quote_id) as quotes,
       min(quoted_at) as first_quoted_at, max(quoted_at) as last_quoted_at,
       coalesce(bool_or(exists (select 1 from pair_requests p
                where p.active and p.pair = typed.currency || '-' || typed.codein_str)), false)
           as requested
from typed group by currency, codein_str
"""

REQUEST_COVERAGE_SQL = f"""
with {_TYPED},
pairs as (
    select distinct pair, string_split(pair, '-')[1] as base, string_split(pair, '-')[2] as quote
    from pair_requests
    where active and len(string_split(pair, '-')) = 2
      and length(string_split(pair, '-')[1]) > 0 and length(string_split(pair, '-')[2]) > 0
)
select p.pair, count(t.currency)::bigint as raw_rows, max(t.quoted_at) as last_quoted_at,
       max(t.inserted_at) as last_loaded_at
from pairs p left join typed t on t.currency = p.base and t.codein_str = p.quote
group by p.pair
"""

PRICE_SANITY_VIOLATIONS_SQL = f"""
with {_STAGING},
keyed as (select * from staging where quote_id is not null)
select quote_id, 'high_below_low' as rule, currency, quoted_at, bid, ask, high, low
from keyed where high < low
union all
select quote_id, 'bid_outside_range', currency, quoted_at, bid, ask, high, low
from keyed where (bid < low or bid > high) and bid is not null and low is not null and high is not null
union all
select quote_id, 'ask_below_bid', currency, quoted_at, bid, ask, high, low
from keyed where ask < bid
union all
select quote_id, 'not_positive', currency, quoted_at, bid, ask, high, low
from keyed where coalesce(bid <= 0, false) or coalesce(ask <= 0, false)
"""

BID_ASK_SPREAD_STATS_SQL = f"""
with {_STAGING}
select currency, date_trunc('month', quoted_at)::date as month, count(*) as quotes,
       avg((ask - bid) / bid * 10000) as avg_spread_bps,
       max((ask - bid) / bid * 10000) as max_spread_bps,
       count(*) filter (where ask < bid) as inverted
from staging where quoted_at is not null and ask is not null and bid > 0
group by all
"""

DAILY_BID_OHLC_SQL = f"""
with {_STAGING}
select currency, quoted_at::date as day, arg_min(bid, quoted_at) as open_bid,
       max(bid) as max_bid, min(bid) as min_bid, arg_max(bid, quoted_at) as close_bid,
       count(*) as quotes
from staging where currency is not null and quoted_at is not null and bid is not null
group by all
"""

DAILY_CLOSE_FILLED_SQL = f"""
with {_STAGING},
daily as (
    select currency, quoted_at::date as d, arg_max(bid, quoted_at) as close_bid, count(*) as n
    from staging where currency is not null and quoted_at is not null and bid is not null
    group by all
),
bounds as (select currency, min(d) as lo, max(d) as hi from daily group by currency),
calendar as (
    select currency, unnest(generate_series(lo, hi, interval 1 day))::date as day from bounds
)
select c.currency, c.day,
       last_value(d.close_bid ignore nulls) over (partition by c.currency order by c.day
           rows between unbounded preceding and current row) as close_bid,
       d.d is null as filled, coalesce(d.n, 0)::bigint as quotes
from calendar c left join daily d on d.currency = c.currency and d.d = c.day
"""

MONTHLY_COVERAGE_SQL = f"""
with {_STAGING}
select currency, date_trunc('month', quoted_at)::date as month, count(*) as quotes,
       count(distinct quoted_at::date) as days_with_quotes,
       min(quoted_at) as first_quoted_at, max(quoted_at) as last_quoted_at
from staging where quoted_at is not null group by all
"""

BID_MOVING_AVERAGES_SQL = f"""
with {_STAGING}
select quote_id, currency, quoted_at, bid,
       avg(bid) over (w rows between 6 preceding and current row) as avg_7,
       avg(bid) over (w rows between 29 preceding and current row) as avg_30,
       avg(bid) over (w rows between 89 preceding and current row) as avg_90
from staging window w as (partition by currency order by {_SERIES_ORDER})
"""

ROLLING_VOLATILITY_30_SQL = f"""
with {_FACT}
select quote_id, currency, quoted_at, pct_change,
       stddev_samp(pct_change) over (partition by currency order by {_SERIES_ORDER}
           rows between 29 preceding and current row) as vol_30
from fact
"""

SERIES_GAPS_SQL = f"""
with {_STAGING},
steps as (
    select currency, lag(quoted_at) over (partition by currency order by {_SERIES_ORDER})
               as gap_start, quoted_at as gap_end
    from staging where currency is not null and quoted_at is not null
)
select * from (
    select currency, gap_start, gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 as gap_hours
    from steps where gap_start is not null) gaps
where gap_hours > 96
"""

CALENDAR_7DAY_AVERAGE_SQL = f"""
with {_STAGING}
select quote_id, currency, quoted_at, bid,
       avg(bid) over w as bid_avg_7d, count(bid) over w as quotes_7d
from staging where quote_id is not null and quoted_at is not null
window w as (partition by currency order by epoch_us(quoted_at)
             range between 604799999999 preceding and current row)
"""

PREVIOUS_DAY_CHANGE_SQL = f"""
with {_STAGING},
rows_ as (
    select *, quoted_at::date as d from staging
    where quote_id is not null and quoted_at is not null and bid is not null
),
closes as (
    select currency, d, lag(close_bid) over (partition by currency order by d) as prev_day_close
    from (select currency, d, arg_max(bid, quoted_at) as close_bid from rows_ group by all)
)
select r.quote_id, r.currency, r.quoted_at, r.bid, c.prev_day_close,
       case when c.prev_day_close <> 0 then (r.bid - c.prev_day_close) / c.prev_day_close * 100
       end as pct_vs_prev_day
from rows_ r join closes c on c.currency is not distinct from r.currency and c.d = r.d
"""

PCT_CHANGE_VS_SOURCE_SQL = f"""
with {_FACT}
select quote_id, currency, quoted_at, pct_change, source_pct_change,
       pct_change - source_pct_change as diff
from fact
where quote_id is not null and pct_change is not null and source_pct_change is not null
  and abs(pct_change - source_pct_change) > 0.01
"""

LATEST_QUOTE_PER_CURRENCY_SQL = f"""
with {_FACT}
select currency, quote_id, quoted_at, bid, ask, prev_bid, pct_change, bid_avg_7
from fact where currency is not null and quoted_at is not null
qualify row_number() over (partition by currency order by quoted_at desc) = 1
"""

LARGEST_MOVES_SQL = f"""
with {_FACT}
select row_number() over (order by abs(pct_change) desc, quote_id)::int as rank,
       quote_id, currency, quoted_at, bid, prev_bid, pct_change
from fact where quote_id is not null and pct_change is not null
order by abs(pct_change) desc, quote_id limit 20
"""

STALE_SERIES_SQL = f"""
with {_STAGING},
lasts as (
    select currency, max(quoted_at) as last_quoted_at from staging
    where currency is not null and quoted_at is not null group by currency
)
select * from (
    select currency, last_quoted_at,
           (epoch_us((select max(last_quoted_at) from lasts)) - epoch_us(last_quoted_at))
               / 86400000000.0 as lag_days
    from lasts) lags
where lag_days > 3
"""

FACT_FOR_PERIOD_SQL = f"""
with {_FACT}
select quote_id, currency, bid, prev_bid, pct_change, bid_avg_7, ask, high, low, quoted_at
from fact
where quote_id is not null and quoted_at >= TIMESTAMP '2025-07-01 00:00:00'
  and quoted_at < TIMESTAMP '2026-01-01 00:00:00'
"""

BID_FORECAST_NEXT_QUOTE_SQL = f"""
with {_STAGING},
series as (
    select * from staging
    where currency is not null and quoted_at is not null and bid is not null
),
f as (
    select quote_id, currency, quoted_at, bid,
           lag(bid, 1) over w as forecast_naive,
           case when count(bid) over (w rows between 7 preceding and 1 preceding) = 7
                then avg(bid) over (w rows between 7 preceding and 1 preceding) end
               as forecast_ma7,
           lag(bid, 1) over w + (lag(bid, 1) over w - lag(bid, 8) over w) / 7 as forecast_drift
    from series
    window w as (partition by currency order by {_SERIES_ORDER})
)
select *, bid - forecast_naive as error_naive, bid - forecast_ma7 as error_ma7,
       bid - forecast_drift as error_drift
from f
"""

CROSS_RATES_SQL = f"""
with in_brl as (
    select * from ({TYPED_RECORDS_SQL}) typed where codein_text = 'BRL' and quote_id is not null
    qualify row_number() over (partition by quote_id
        order by inserted_at desc, load_id desc, source_file desc, row_pos desc) = 1
),
legs as (
    select quote_id, currency, bid, quoted_at from in_brl where quoted_at is not null and bid > 0
),
base_leg as (select * from legs where currency = 'EUR'),
quote_leg as (select * from legs where currency = 'USD')
select b.quoted_at, b.quote_id as base_quote_id, b.bid as base_bid,
       q.quote_id as quote_quote_id, q.bid as quote_bid, q.quoted_at as quote_quoted_at,
       b.bid / q.bid as cross_bid,
       (epoch_us(b.quoted_at) - epoch_us(q.quoted_at)) // 1000000 as lag_seconds
from base_leg b asof left join quote_leg q on b.quoted_at >= q.quoted_at
"""
