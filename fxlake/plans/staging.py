"""Staging model: raw JSON records to typed quote rows.

Each raw record is typed field by field (see ``fxlake.functions.json_fields``),
given a surrogate key ``quote_id = md5(currency || '-' || epoch)`` and a zone-free
quote time. The deduplicated model keeps the newest delivery of each quote: the
row with the latest ``inserted_at``, then the greatest ``load_id``,
``source_file`` and ``row_pos``. Keyless rows all stay, one copy per raw row.
The model without deduplication keeps every raw row.

Lenient typing turns a value that is not a number into NULL. Strict typing
fails the job on such a value instead, so a bad delivery cannot slip into the
models unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.json_fields import (
    PRICE_FIELDS,
    decimal_or_null,
    integer_or_null,
    json_type,
    quote_fields,
    quote_fields_typed,
)
from fxlake.functions.keys import epoch_to_timestamp, surrogate_key
from fxlake.operators.dedupe import newest_per_key

# Columns of the published staging model, in order.
STAGING_COLUMNS = ("quote_id", "currency", "high", "low", "bid_change", "source_pct_change",
                   "bid", "ask", "quoted_at")

# Lineage columns of a raw row; they identify one delivery.
LINEAGE_COLUMNS = ("inserted_at", "load_id", "source_file", "row_pos")

# Raw table columns.
RAW_COLUMNS = ("load_id", "source_file", "content_hash", "row_pos", "inserted_at", "raw_data")

# Feed field behind each typed price column.
_PRICE_COLUMNS = {"high": "high", "low": "low", "bid_change": "varBid",
                  "source_pct_change": "pctChange", "bid": "bid", "ask": "ask"}


def _checked(value, text, field: str, strict: bool):
    if not strict:
        return value
    bad = text.isNotNull() & value.isNull()
    message = F.concat(F.lit(f"non-numeric {field} in raw record: "), text)
    return F.when(bad, F.raise_error(message)).otherwise(value)


def type_records(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed quote columns for every raw row, plus lineage columns.

    Output: the staging columns, ``epoch``, ``codein`` (NULL unless a JSON
    string), the lineage columns and any extra raw columns named in ``keep``.
    """
    rec = quote_fields(F.col("raw_data"))
    cols = [F.col(c) for c in LINEAGE_COLUMNS] + [F.col(c) for c in keep]
    # The parsed record comes out of a generator: filters that later jobs put on
    # typed columns cannot be pushed beneath it, so each record is parsed once
    # (pushed through a plain projection, the parse would run again in the filter).
    fields = raw.select(*cols, F.inline(F.array(rec)))
    prices = {}
    for out, field in _PRICE_COLUMNS.items():
        text = F.col(field)
        prices[out] = _checked(decimal_or_null(text), text, field, strict)
    ts_text = F.col("timestamp")
    epoch = _checked(integer_or_null(ts_text), ts_text, "timestamp", strict)
    step = fields.select(
        *[F.col(c) for c in LINEAGE_COLUMNS], *[F.col(c) for c in keep],
        F.col("code").alias("currency"),
        F.when(json_type(F.col("codein")) == "string",
               F.variant_get("codein", "$", "string")).alias("codein"),
        *[v.alias(k) for k, v in prices.items()],
        epoch.alias("epoch"),
    )
    return step.select(
        surrogate_key(F.col("currency"), F.col("epoch")).alias("quote_id"),
        "currency", "high", "low", "bid_change", "source_pct_change", "bid", "ask",
        epoch_to_timestamp(F.col("epoch")).alias("quoted_at"),
        "epoch", "codein", *LINEAGE_COLUMNS, *keep,
    )


def newest_first():
    """Order of deliveries, newest first."""
    return [F.col(c).desc() for c in LINEAGE_COLUMNS]


def dedupe_deliveries(typed: DataFrame) -> DataFrame:
    """Keep the newest delivery of each quote_id and one copy of each keyless raw row."""
    return newest_per_key(typed, ["quote_id"], newest_first(),
                          copy_identity=["load_id", "source_file", "row_pos"])


def staging_with_lineage(raw: DataFrame, dedupe: bool = True, strict: bool = False) -> DataFrame:
    """Staging rows with the kept delivery's lineage columns (used by the fact model)."""
    typed = type_records(raw, strict=strict)
    rows = dedupe_deliveries(typed) if dedupe else typed
    return rows.select(*STAGING_COLUMNS, *LINEAGE_COLUMNS)


def staging_quotes(raw: DataFrame, dedupe: bool = True, strict: bool = False) -> DataFrame:
    """The staging model: typed quotes, newest delivery of each quote.

    ``dedupe=False`` gives one row per raw row, as the original model computed it.
    """
    return staging_with_lineage(raw, dedupe=dedupe, strict=strict).select(*STAGING_COLUMNS)


def unparseable_fields(raw: DataFrame) -> DataFrame:
    """Raw fields a strict staging run rejects, one row per record and field.

    A field is rejected when present and not JSON null but neither a number
    nor a string holding a decimal number; the quote time must be an integer.
    ``value`` is the offending JSON value as compact JSON text.
    """
    keys = ("load_id", "source_file", "row_pos", "raw_data")

    def rejected(name: str) -> Column:
        parsed = integer_or_null(F.col(name)) if name == "timestamp" else decimal_or_null(F.col(name))
        return F.when(F.col(name).isNotNull() & parsed.isNull(), F.struct(F.lit(name).alias("field"),
                                                                          F.col(name).alias("text")))

    fields = raw.select(*keys, F.inline(F.array(quote_fields(F.col("raw_data")))))
    found = fields.select(*keys, F.explode(F.array_compact(F.array(
        *[rejected(name) for name in (*PRICE_FIELDS, "timestamp")]))).alias("bad"))
    # Only rejected records are parsed again, for the JSON type: strings are quoted
    # anew, other values keep their own compact text and key order.
    typed = found.select("*", F.inline(F.array(quote_fields_typed(F.col("raw_data")))))
    value = F.coalesce(*[F.when(F.col("bad.field") == name, F.col(name)) for name in (*PRICE_FIELDS, "timestamp")])
    return typed.select("load_id", "source_file", "row_pos", "bad.field",
                        F.when(json_type(value) == "string", F.to_json(value)).otherwise(F.col("bad.text")).alias("value"))


# DuckDB SQL over a table named raw_quotes: every raw row typed, with lineage.
TYPED_RECORDS_SQL = r"""
with parsed as (
    select load_id, source_file, content_hash, row_pos, inserted_at, raw_data,
           case when json_valid(raw_data) and json_type(raw_data) = 'OBJECT'
                then raw_data::json end as j
    from raw_quotes
), texts as (
    select *,
           json_extract_string(j, '$."code"') as currency,
           json_extract_string(j, '$."codein"') as codein_text,
           case when json_type(j, '$."codein"') = 'VARCHAR'
                then json_extract_string(j, '$."codein"') end as codein_str,
           json_extract_string(j, '$."high"') as high_t,
           json_extract_string(j, '$."low"') as low_t,
           json_extract_string(j, '$."varBid"') as varbid_t,
           json_extract_string(j, '$."pctChange"') as pct_t,
           json_extract_string(j, '$."bid"') as bid_t,
           json_extract_string(j, '$."ask"') as ask_t,
           json_extract_string(j, '$."timestamp"') as ts_t
    from parsed
), typed as (
    select load_id, source_file, content_hash, row_pos, inserted_at, raw_data, currency,
        codein_text, codein_str,
        case when regexp_full_match(high_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then try_cast(high_t as double) end as high,
        case when regexp_full_match(low_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then try_cast(low_t as double) end as low,
        case when regexp_full_match(varbid_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then try_cast(varbid_t as double) end as bid_change,
        case when regexp_full_match(pct_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then try_cast(pct_t as double) end as source_pct_change,
        case when regexp_full_match(bid_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then try_cast(bid_t as double) end as bid,
        case when regexp_full_match(ask_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then try_cast(ask_t as double) end as ask,
        case when regexp_full_match(ts_t, '[+-]?[0-9]+') then try_cast(ts_t as bigint) end as epoch
    from texts
)
select md5(currency || '-' || cast(epoch as varchar)) as quote_id,
       currency, high, low, bid_change, source_pct_change, bid, ask,
       case when epoch between -62135596800 and 253402300799
            then make_timestamp(epoch * 1000000) end as quoted_at,
       epoch, codein_text, codein_str, load_id, source_file, content_hash, row_pos,
       inserted_at, raw_data
from typed
"""

# DuckDB SQL: the deduplicated staging rows with the kept delivery's lineage.
STAGING_LINEAGE_SQL = f"""
select * from (
    select *, row_number() over (
        partition by quote_id,
                     case when quote_id is null then load_id end,
                     case when quote_id is null then source_file end,
                     case when quote_id is null then row_pos end
        order by inserted_at desc, load_id desc, source_file desc, row_pos desc) as rn
    from ({TYPED_RECORDS_SQL}) typed_rows
) ranked where rn = 1
"""

# DuckDB SQL: the staging model.
STAGING_QUOTES_SQL = f"""
select quote_id, currency, high, low, bid_change, source_pct_change, bid, ask, quoted_at
from ({STAGING_LINEAGE_SQL}) staged
"""

# DuckDB SQL: the staging model without deduplication.
STAGING_QUOTES_AS_CODED_SQL = f"""
select quote_id, currency, high, low, bid_change, source_pct_change, bid, ask, quoted_at
from ({TYPED_RECORDS_SQL}) typed_rows
"""
