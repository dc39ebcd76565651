"""Quotes of every pair in one currency, each at the rate of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.series import checkpointed
from fxlake.plans.staging import LINEAGE_COLUMNS, TYPED_RECORDS_SQL, type_records


def quotes_in_brl(raw: DataFrame, target: str = "BRL") -> DataFrame:
    """Every quote with its bid in ``target``, one row per currency, codein and time.

    A quote in another currency takes the latest positive bid of that currency in
    ``target`` at or before its own time; rate, its time and the result are NULL
    without one. Records without a currency, a codein string or a time are left out.

    Rates meet quotes within one hour of one currency; a table of one row per
    currency and hour brings the last rate of earlier hours.
    """
    pair = ["currency", "codein", "quoted_at"]
    newest = Window.partitionBy(*pair).orderBy(*[F.col(c).desc() for c in LINEAGE_COLUMNS])
    quotes = (type_records(raw).dropna(subset=pair).withColumn("_r", F.row_number().over(newest))
              .where(F.col("_r") == 1).select(*pair, "bid"))
    quotes = checkpointed(quotes)
    hour = F.date_trunc("hour", F.col("quoted_at")).alias("_hour")
    rate = F.struct(F.col("quoted_at").alias("at"), F.col("bid").alias("rate"))
    rates = quotes.where((F.col("codein") == target) & (F.col("bid") > 0)) \
        .select(F.col("currency").alias("_key"), hour, "quoted_at", rate.alias("_rate"))
    foreign = quotes.where(F.col("codein") != target) \
        .select(F.col("codein").alias("_key"), hour, *pair, "bid")
    both = foreign.unionByName(rates, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_hour").orderBy("quoted_at")  # equal times count as well
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_hour").agg(F.max("_rate").alias("_last")) \
        .select("_key", "_hour", F.max("_last").over(earlier).alias("_earlier"))
    matched = (both.withColumn("_same", F.max("_rate").over(so_far)).where(F.col("currency").isNotNull())
                   .join(carried, ["_key", "_hour"])
                   .withColumn("_m", F.coalesce("_same", "_earlier"))
                   .select(*pair, "bid", F.col("_m.rate").alias("rate"),
                           F.col("_m.at").alias("rate_quoted_at")))
    own = quotes.where(F.col("codein") == target).select(
        *pair, "bid", F.lit(1.0).alias("rate"),
        F.lit(None).cast("timestamp_ntz").alias("rate_quoted_at"))
    return own.unionByName(matched).withColumn("bid_brl", F.col("bid") * F.col("rate"))


# DuckDB SQL over raw_quotes: every quote at the latest BRL rate of its time.
QUOTES_IN_BRL_SQL = f"""
with quotes as (
    select currency, codein_str as codein, quoted_at, bid from ({TYPED_RECORDS_SQL}) typed_rows
    where currency is not null and codein_str is not null and quoted_at is not null
    qualify row_number() over (partition by currency, codein_str, quoted_at
        order by inserted_at desc, load_id desc, source_file desc, row_pos desc) = 1
), rates as (select * from quotes where codein = 'BRL' and bid > 0)
select q.currency, q.codein, q.quoted_at, q.bid,
       case when q.codein = 'BRL' then 1.0::double else r.bid end as rate,
       case when q.codein <> 'BRL' then r.quoted_at end as rate_quoted_at,
       q.bid * case when q.codein = 'BRL' then 1 else r.bid end as bid_brl
from quotes q asof left join rates r on r.currency = q.codein and r.quoted_at <= q.quoted_at
"""
