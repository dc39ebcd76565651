"""Stored quotes against the endpoint's latest answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.keys import split_pair
from fxlake.functions.text import json_elements
from fxlake.operators.series import checkpointed
from fxlake.plans.staging import staging_quotes, type_records
from fxlake.sources import endpoint

PRICES = ("bid", "ask", "high", "low")
_KEYS = ("quote_id", "currency", "quoted_at")


def feed_quotes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Typed quotes of every requested pair's latest usable answer, the last record of each quote."""
    plan = endpoint.landing_plan(endpoint.requested_pairs(requests), responses)
    records = plan.where(F.col("reason").isNull()).select(
        "pair", F.posexplode(json_elements(F.col("content"))).alias("row_pos", "record"))
    raw = records.select(
        "pair", F.col("row_pos").cast("bigint"), F.to_json("record").alias("raw_data"),
        F.lit(0).cast("bigint").alias("load_id"), F.col("pair").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("inserted_at"))
    last = Window.partitionBy("pair", "quote_id").orderBy(F.col("row_pos").desc())
    return (type_records(raw, keep=("pair",))
            .where(F.col("quote_id").isNotNull() & F.col("quoted_at").isNotNull())
            .withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
            .select("pair", *_KEYS, *PRICES))


def reconcile_with_feed(requests: DataFrame, responses: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per pair and quote on which the staging model and the pair's answer disagree.

    ``status`` is ``missing`` (not stored), ``differs`` (bid, ask, high or low) or
    ``withdrawn``: stored for the pair's base currency within the answer's time range,
    but no longer in the answer. ``feed_`` columns hold the answer's prices. Quotes outside
    an answer's range are not judged.
    """
    feed = checkpointed(feed_quotes(requests, responses))
    stored = checkpointed(staging_quotes(raw).where(F.col("quote_id").isNotNull())
                          .select(*_KEYS, F.struct(*PRICES).alias("stored")))
    answers = feed.select("pair", *_KEYS, F.struct(*PRICES).alias("feed"))
    both = answers.join(stored.select("quote_id", "stored"), "quote_id", "left")
    judged = both.withColumn("status", F.when(F.col("stored").isNull(), "missing")
                             .when(~F.col("stored").eqNullSafe(F.col("feed")), "differs"))
    ranges = feed.groupBy("pair").agg(F.min("quoted_at").alias("since"), F.max("quoted_at").alias("until")) \
        .withColumn("currency", split_pair(F.col("pair"))["base"])
    withdrawn = (stored.join(ranges, "currency").where(F.col("quoted_at").between(F.col("since"), F.col("until")))
                 .join(answers.select("pair", "quote_id"), ["pair", "quote_id"], "left_anti")
                 .withColumn("status", F.lit("withdrawn")))
    found = judged.where(F.col("status").isNotNull()).unionByName(
        withdrawn.drop("since", "until"), allowMissingColumns=True)
    prices = [F.col(f"{side}.{p}").alias(name) for p in PRICES for side, name in (("stored", p), ("feed", f"feed_{p}"))]
    return found.select("pair", "quote_id", "status", "currency", "quoted_at", *prices)
