"""Shape of the physical plans: shared windows, pruned scans, no Python evaluation."""

import pytest

from fxlake import queries
from fxlake.plans.fact import fact_quotes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_metrics_share_one_window(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_quotes.parquet")
    plan = _plan(fact_quotes(raw, sort=False, blocked=False))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    metric_windows = [w for w in windows if "lag(" in w or "avg(" in w]
    assert len(metric_windows) == 1
    assert "lag(" in metric_windows[0] and "avg(" in metric_windows[0]


def test_newest_delivery_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(queries.staging_quotes(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_on_typed_columns_do_not_parse_twice(spark, data_root):
    from pyspark.sql import functions as F

    from fxlake.plans.staging import type_records
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_quotes.parquet")
    typed = type_records(raw).where(F.col("quote_id").isNotNull() & F.col("bid").isNotNull())
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
