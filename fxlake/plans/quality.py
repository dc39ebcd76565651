"""Data checks on the published models.

The rule list lives in a ``check_rules`` table (rule_id, model, column_name,
rule, accepted_values). ``staging`` and ``fact`` name the two models; the
variants without deduplication evaluate the same rules on models that keep every delivery,
which shows the unique-key failures that redelivered quotes cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxlake.operators import checks
from fxlake.operators.series import checkpointed
from fxlake.plans.fact import FACT_COLUMNS, FACT_QUOTES_AS_CODED_SQL, FACT_QUOTES_SQL, fact_from_staging
from fxlake.plans.staging import (
    STAGING_COLUMNS,
    STAGING_QUOTES_AS_CODED_SQL,
    STAGING_QUOTES_SQL,
    staging_with_lineage,
)


def models(raw: DataFrame, dedupe: bool = True, strict: bool = False) -> dict[str, DataFrame]:
    """The staging and fact models over ``raw``, sharing one materialized staging.

    Every check and the fact read the staging rows, so they are computed once
    and checkpointed rather than re-parsed from raw JSON by each consumer.
    """
    staged = checkpointed(staging_with_lineage(raw, dedupe=dedupe, strict=strict))
    return {
        "staging": staged.select(*STAGING_COLUMNS),
        "fact": fact_from_staging(staged, strict=strict, sort=False, materialize=False),
    }


def quality_check_report(raw: DataFrame, rules: DataFrame, dedupe: bool = True) -> DataFrame:
    """Failure count and verdict of every declared rule on staging and fact."""
    return checks.check_report(models(raw, dedupe=dedupe), checks.load_rules(rules))


def run_checks(raw: DataFrame, rules: DataFrame, report_path: str, dedupe: bool = True) -> list:
    """Write the check report to ``report_path``, then fail if any rule failed."""
    return checks.enforce(quality_check_report(raw, rules, dedupe=dedupe), report_path)


def check_unique_quote_ids(raw: DataFrame) -> DataFrame:
    """quote_id values occurring more than once in the staging model without deduplication."""
    staged = staging_with_lineage(raw, dedupe=False)
    return checks.repeated_values(staged, "quote_id").select("quote_id", "n")


def check_not_null_failures(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Every model row failing a not_null rule, with its quote_id, currency, quoted_at and bid."""
    return checks.not_null_failures(models(raw), checks.load_rules(rules),
                                    ["quote_id", "currency", "quoted_at", "bid"])


def accepted_currencies(rules: list[checks.Rule]) -> tuple[str, ...]:
    """The accepted list of the fact model's currency rule."""
    for r in rules:
        if (r.model, r.column_name, r.rule) == ("fact", "currency", "accepted_values"):
            return r.accepted_values or ()
    raise ValueError("no accepted_values rule on fact.currency")


def check_accepted_currencies(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Fact currencies outside the accepted list, with their row counts."""
    accepted = accepted_currencies(checks.load_rules(rules))
    fact = models(raw)["fact"]
    return checks.values_outside(fact, "currency", accepted).select("currency", "n")


def _long_rows(model: str, columns) -> str:
    return "\n    union all\n    ".join(
        f"select '{model}' as model, '{c}' as column_name, {c}::varchar as v from {model}"
        for c in columns)


def _report_sql(staging_sql: str, fact_sql: str) -> str:
    return f"""
with staging as ({staging_sql}),
fact as ({fact_sql}),
long_rows as (
    {_long_rows("staging", STAGING_COLUMNS)}
    union all
    {_long_rows("fact", FACT_COLUMNS)}
),
nulls as (
    select model, column_name, count(*) filter (where v is null) as n
    from long_rows group by all
),
value_counts as (
    select model, column_name, v, count(*) as n
    from long_rows where v is not null group by all
),
scored as (
    select r.rule_id, r.model, r.column_name, r.rule,
        (case r.rule
            when 'not_null' then coalesce((select n from nulls s
                where s.model = r.model and s.column_name = r.column_name), 0)
            when 'unique' then (select count(*) from value_counts s
                where s.model = r.model and s.column_name = r.column_name and s.n > 1)
            when 'accepted_values' then (select count(*) from value_counts s
                where s.model = r.model and s.column_name = r.column_name
                  and not list_contains(r.accepted_values, s.v))
        end)::bigint as failures
    from check_rules r
)
select rule_id, model, column_name, rule, failures, failures = 0 as passed from scored
"""


# DuckDB SQL: the check report on the deduplicated models.
QUALITY_CHECK_REPORT_SQL = _report_sql(STAGING_QUOTES_SQL, FACT_QUOTES_SQL)

# DuckDB SQL: the check report on the models without deduplication.
QUALITY_CHECK_REPORT_AS_CODED_SQL = _report_sql(STAGING_QUOTES_AS_CODED_SQL,
                                                FACT_QUOTES_AS_CODED_SQL)

# DuckDB SQL: quote_id values repeated in the staging model without deduplication.
CHECK_UNIQUE_QUOTE_IDS_SQL = f"""
select quote_id, count(*) as n
from ({STAGING_QUOTES_AS_CODED_SQL}) staged
where quote_id is not null group by quote_id having count(*) > 1
"""

# DuckDB SQL: rows failing each not_null rule.
CHECK_NOT_NULL_FAILURES_SQL = f"""
with staging as ({STAGING_QUOTES_SQL}), fact as ({FACT_QUOTES_SQL}),
both_models as (
    select 'staging' as model, quote_id, currency, quoted_at, bid, null::double as bid_avg_7
    from staging
    union all
    select 'fact', quote_id, currency, quoted_at, bid, bid_avg_7 from fact
)
select r.rule_id, m.quote_id, m.currency, m.quoted_at, m.bid
from check_rules r join both_models m on m.model = r.model
where r.rule = 'not_null' and (
    (r.column_name = 'quote_id' and m.quote_id is null) or
    (r.column_name = 'currency' and m.currency is null) or
    (r.column_name = 'quoted_at' and m.quoted_at is null) or
    (r.column_name = 'bid' and m.bid is null) or
    (r.column_name = 'bid_avg_7' and m.model = 'fact' and m.bid_avg_7 is null))
"""

# DuckDB SQL: fact currencies outside the accepted list.
CHECK_ACCEPTED_CURRENCIES_SQL = f"""
select currency, count(*) as n
from ({FACT_QUOTES_SQL}) fact
where currency is not null and not list_contains(
    (select accepted_values from check_rules
     where model = 'fact' and column_name = 'currency' and rule = 'accepted_values'), currency)
group by currency
"""
