"""Quotes that the models lack although some layer still holds them.

A record without a currency code, or with an empty one, has no key and never reaches
the models as a quote. The file it came from names the pair, so its code can be
filled. Other quotes sit in landing files or endpoint answers that were never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.keys import split_pair
from fxlake.functions.records import fill_codes
from fxlake.functions.text import json_elements
from fxlake.operators.series import checkpointed
from fxlake.plans.refresh import append_load, next_load_id, next_load_time
from fxlake.plans.staging import type_records
from fxlake.sources.endpoint import repaired_records
from fxlake.sources.landing import scan_landing_records

# Layers in order of preference when several hold a quote of the same time.
LAYERS = ("raw", "landing", "response")


def _repaired(rows: DataFrame) -> DataFrame:
    """``raw_data`` with codes filled from the pair that ``source_file`` names, if valid."""
    name = F.regexp_replace(F.regexp_extract("source_file", r"([^/]*)$", 1), r"\.json$", "")
    parsed = rows.withColumn("_p", split_pair(name)).withColumn("_d", json_elements(F.col("raw_data")))
    fixed = fill_codes(F.col("_d")[0], F.col("_p.base"), F.col("_p.quote"))["record"]
    record = F.when(F.col("_p.valid") & F.col("_d").isNotNull(), fixed).otherwise(F.col("raw_data"))
    return parsed.withColumn("raw_data", record).drop("_p", "_d")


def _without_sure_key(raw: DataFrame) -> DataFrame:
    """Raw rows that a repair could give a key that they do not have yet.

    A record with a key and a code that is text keeps both in a repair, so the models have
    its quote already. A code that looks like another JSON value may be one, and
    be filled or spelt anew.
    """
    is_text = F.col("currency").rlike(r"^[^-0-9\[{]") & ~F.col("currency").isin("true", "false")
    return type_records(raw, keep=("raw_data",)).where(~F.coalesce(F.col("quote_id").isNotNull() & is_text, F.lit(False)))


def lost_quotes(raw: DataFrame, landing_files: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per quote that the staging model over ``raw`` lacks, from its newest record.

    Columns: the typed quote, the ``layer`` and source it was found in, and
    ``record``, the repaired JSON text; ``source_file`` is the path it belongs to.
    """
    columns = ("load_id", "source_file", "row_pos", "inserted_at", "raw_data")
    landed = scan_landing_records(landing_files).select(
        F.col("file_id").alias("load_id"), F.col("path").alias("source_file"),
        F.col("pos").alias("row_pos"), F.col("modified_at").alias("inserted_at"),
        F.col("record").alias("raw_data"))
    answered = repaired_records(responses).join(
        responses.select("response_id", "requested_at"), "response_id").select(
        F.col("response_id").alias("load_id"),
        F.concat(F.lit("landing/"), F.col("pair"), F.lit(".json")).alias("source_file"),
        F.col("pos").alias("row_pos"), F.col("requested_at").alias("inserted_at"),
        F.col("record").alias("raw_data"))
    layers = (_repaired(_without_sure_key(raw).select(*columns)), _repaired(landed), answered)
    found = None
    for rank, rows in enumerate(layers):
        rows = rows.withColumn("rank", F.lit(-rank))
        found = rows if found is None else found.unionByName(rows)
    known = type_records(raw).select("quote_id").where(F.col("quote_id").isNotNull()).distinct()
    typed = type_records(found, keep=("rank", "raw_data")) \
        .where(F.col("quote_id").isNotNull() & F.col("quoted_at").isNotNull())
    newest = Window.partitionBy("quote_id").orderBy(
        *[F.col(c).desc() for c in ("inserted_at", "rank", "load_id", "source_file", "row_pos")])
    layer = F.element_at(F.array(*[F.lit(name) for name in LAYERS]), 1 - F.col("rank"))
    return (typed.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
                 .join(known, "quote_id", "left_anti")
                 .select("quote_id", "currency", "quoted_at", "bid", layer.alias("layer"),
                         F.col("load_id").alias("source_id"), F.col("row_pos").alias("pos"),
                         F.col("raw_data").alias("record"), "source_file"))


def recover_lost_quotes(raw: DataFrame, landing_files: DataFrame, responses: DataFrame,
                        raw_folder: str) -> DataFrame:
    """Append the lost quotes to the raw table in ``raw_folder`` as one load; returns them.

    ``raw`` is all that was loaded so far. The new rows name layer, source and path in
    ``source_file``, so they never pass for a load of the file itself. A second run,
    over the enlarged table, finds and appends nothing.
    """
    lost = checkpointed(lost_quotes(raw, landing_files, responses))
    if not lost.isEmpty():
        source = F.concat_ws("/", F.lit("recovered"), "layer", "source_id", "source_file")
        append_load(lost.select(source.alias("source_file"),
                                F.sha2("record", 256).alias("content_hash"),
                                F.col("pos").alias("row_pos"), F.col("record").alias("raw_data")),
                    raw_folder, next_load_id(raw), next_load_time(raw))
    return lost.drop("source_file")
