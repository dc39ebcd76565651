"""Declared data checks: not_null, unique and accepted_values.

A check fails on the rows or values it reports:

* ``not_null``: rows whose column is NULL;
* ``unique``: distinct non-NULL values that occur in more than one row;
* ``accepted_values``: distinct non-NULL values outside the list, compared
  exactly (case and blanks matter).

NULL never fails ``unique`` or ``accepted_values``, and an empty model passes
every rule. ``check_report`` evaluates a whole rule list in one query: every
not_null and accepted_values rule of a model shares one aggregation pass, and
each unique rule is a grouped count whose partial aggregation runs before the
shuffle, so a value repeated a million times costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_KINDS = ("not_null", "unique", "accepted_values")

REPORT_SCHEMA = ("rule_id BIGINT, model STRING, column_name STRING, rule STRING, "
                 "failures BIGINT, passed BOOLEAN")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    rule: str
    accepted_values: tuple[str, ...] | None = None


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table (rule_id, model, column_name, rule, accepted_values)."""
    rows = rules.collect()  # declared rules are configuration, not data
    out = []
    for r in rows:
        if r["rule"] not in RULE_KINDS:
            raise ValueError(f"unknown rule {r['rule']!r} in rule {r['rule_id']}")
        values = r["accepted_values"] if "accepted_values" in r else None
        out.append(Rule(int(r["rule_id"]), r["model"], r["column_name"], r["rule"],
                        tuple(values) if values is not None else None))
    return out


def _null_failures(col: str):
    return F.count_if(F.col(col).isNull())


def _outside_failures(col: str, values: Sequence[str]):
    c = F.col(col)
    outside = c.isNotNull() & ~c.isin(list(values)) if values else c.isNotNull()
    return F.count_distinct(F.when(outside, c))


def _repeated_values(model: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` occurring in more than one row, with counts."""
    return (model.where(F.col(col).isNotNull())
                 .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1))


def check_report(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule_id, model, column_name, rule, failures, passed."""
    spark = next(iter(models.values())).sparkSession
    parts: list[DataFrame] = []
    for name in sorted({r.model for r in rules}):
        if name not in models:
            raise ValueError(f"check rules name unknown model {name!r}")
        model = models[name]
        mine = [r for r in rules if r.model == name]
        for r in mine:
            if r.column_name not in model.columns:
                raise ValueError(f"rule {r.rule_id}: model {name!r} has no column {r.column_name!r}")
        pass_rules = [r for r in mine if r.rule in ("not_null", "accepted_values")]
        if pass_rules:
            aggs = []
            for r in pass_rules:
                expr = (_null_failures(r.column_name) if r.rule == "not_null"
                        else _outside_failures(r.column_name, r.accepted_values or ()))
                aggs.append(expr.cast("bigint").alias(f"r{r.rule_id}"))
            counts = model.agg(*aggs)
            stack = F.explode(F.array(*[
                F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                         F.col(f"r{r.rule_id}").alias("failures"))
                for r in pass_rules]))
            parts.append(counts.select(stack.alias("x")).select("x.rule_id", "x.failures"))
        for r in mine:
            if r.rule == "unique":
                dup = _repeated_values(model, r.column_name)
                parts.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                                .select(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                        "failures"))
    meta = spark.createDataFrame(
        [(r.rule_id, r.model, r.column_name, r.rule) for r in rules],
        "rule_id BIGINT, model STRING, column_name STRING, rule STRING")
    if not parts:
        return meta.select("*", F.lit(0).cast("bigint").alias("failures"),
                           F.lit(True).alias("passed"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return (F.broadcast(meta).join(results, "rule_id", "left")
            .select("rule_id", "model", "column_name", "rule",
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def not_null_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule],
                      columns: Sequence[str]) -> DataFrame:
    """Rows failing each not_null rule, tagged with rule_id, showing ``columns``."""
    parts = []
    for r in rules:
        if r.rule != "not_null":
            continue
        model = models[r.model]
        parts.append(model.where(F.col(r.column_name).isNull())
                          .select(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                  *columns))
    if not parts:
        raise ValueError("no not_null rules")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def values_outside(model: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted``, with their row counts ``n``."""
    c = F.col(column)
    return (model.where(c.isNotNull() & ~c.isin(list(accepted)))
                 .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def repeated_values(model: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values occurring in more than one row, with counts ``n``."""
    return _repeated_values(model, column)


class ChecksFailed(RuntimeError):
    """Raised after a report is written when at least one rule failed."""


def enforce(report: DataFrame, report_path: str | None = None) -> list:
    """Write the report (when a path is given), then fail if any rule failed.

    Returns the collected report rows; a rule report is one row per rule.
    """
    rows = report.orderBy("rule_id").collect()
    if report_path:
        report.sparkSession.createDataFrame(rows, report.schema) \
            .coalesce(1).write.mode("overwrite").parquet(report_path)
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['rule_id']}:{r['model']}.{r['column_name']} {r['rule']}"
                          f" ({r['failures']})" for r in failed)
        raise ChecksFailed(f"{len(failed)} check rule(s) failed: {names}")
    return rows
