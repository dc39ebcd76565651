"""Ready-to-run jobs over a folder of project tables.

Each function takes a session and the folder holding the Parquet tables
(``raw_quotes``, ``landing_files``, ``api_responses``, ``pair_requests``,
``check_rules``), runs one job with its default parameters and returns the
result as a DataFrame. Jobs that write tables write below the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.plans import (analytics, conversion, quality,
                          reconciliation, recovery)
from fxlake.plans import check_history as _check_history
from fxlake.plans.fact import FACT_COLUMNS
from fxlake.plans.fact import fact_quotes as _fact_quotes
from fxlake.plans.staging import staging_quotes as _staging_quotes
from fxlake.sources import endpoint
from fxlake.operators import checks
from fxlake.session import new_work_dir
from fxlake.sources.tables import publish_view, read_table, read_versioned, replace_table, table_path


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_quotes")


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_rules")


# ------------------------------------------------------------ models and checks

def staging_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(_staging_quotes(_raw(spark, folder)), "staging_quotes")


def staging_quotes_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return _staging_quotes(_raw(spark, folder), dedupe=False)


def fact_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(_fact_quotes(_raw(spark, folder)), "fact_quotes")


def fact_quotes_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_quotes(_raw(spark, folder), dedupe=False)


def quality_check_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_check_report(_raw(spark, folder), _rules(spark, folder))


def quality_check_report_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_check_report(_raw(spark, folder), _rules(spark, folder), dedupe=False)


def check_unique_quote_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_quote_ids(_raw(spark, folder))


def check_not_null_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null_failures(_raw(spark, folder), _rules(spark, folder))


def check_accepted_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_currencies(_raw(spark, folder), _rules(spark, folder))


def check_history(spark: SparkSession, folder: str) -> DataFrame:
    return _check_history.check_history(_raw(spark, folder), checks.load_rules(_rules(spark, folder)))


# ------------------------------------------------------------ analyses

def approx_distinct_quotes_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_quotes_per_currency(_raw(spark, folder))


def approx_bid_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_bid_quantiles(_raw(spark, folder))


def approx_top_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_currencies(_raw(spark, folder))


def sample_quotes_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sample_quotes_per_currency(_raw(spark, folder))


def quote_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quote_time_anomalies(_raw(spark, folder))


def pair_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pair_code_collisions(_raw(spark, folder))


def quote_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quote_corrections(_raw(spark, folder))


def redelivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.redelivery_summary(_raw(spark, folder))


def late_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_quote_report(_raw(spark, folder))


def currency_pair_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.currency_pair_catalog(_raw(spark, folder),
                                           read_table(spark, folder, "pair_requests"))


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.request_coverage(_raw(spark, folder),
                                      read_table(spark, folder, "pair_requests"))


def price_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_sanity_violations(_raw(spark, folder))


def bid_ask_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bid_ask_spread_stats(_raw(spark, folder))


def daily_bid_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_bid_ohlc(_raw(spark, folder))


def daily_close_filled(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_close_filled(_raw(spark, folder))


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_coverage(_raw(spark, folder))


def bid_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bid_moving_averages(_raw(spark, folder))


def rolling_volatility_30(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_volatility_30(_raw(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.series_gaps(_raw(spark, folder))


def calendar_7day_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.calendar_7day_average(_raw(spark, folder))


def previous_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.previous_day_change(_raw(spark, folder))


def pct_change_vs_source(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pct_change_vs_source(_raw(spark, folder))


def latest_quote_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_quote_per_currency(_raw(spark, folder))


def largest_moves(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.largest_moves(_raw(spark, folder))


def stale_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stale_series(_raw(spark, folder))


def cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cross_rates(_raw(spark, folder))


def bid_forecast_next_quote(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bid_forecast_next_quote(_raw(spark, folder))


def bid_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bid_forecast_accuracy(_raw(spark, folder))


def quotes_in_brl(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.quotes_in_brl(_raw(spark, folder))


# ------------------------------------------------------------ raw table audits


# ------------------------------------------------------------ fetching and landing

def validate_pair_requests(spark: SparkSession, folder: str) -> DataFrame:
    return endpoint.validate_requests(read_table(spark, folder, "pair_requests"))


def repair_response_records(spark: SparkSession, folder: str) -> DataFrame:
    return endpoint.repaired_records(read_table(spark, folder, "api_responses"))


def failed_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return endpoint.failed_fetches(read_table(spark, folder, "api_responses"))


# ------------------------------------------------------------ jobs that write tables


def recover_lost_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recover_lost_quotes(
        _raw(spark, folder), read_table(spark, folder, "landing_files"),
        read_table(spark, folder, "api_responses"), f"{new_work_dir(spark, 'recovery')}/raw")


def reconcile_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.reconcile_with_feed(
        read_table(spark, folder, "pair_requests"), read_table(spark, folder, "api_responses"),
        _raw(spark, folder))


# ------------------------------------------------------------ streaming jobs
