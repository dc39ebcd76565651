"""The declared checks on the models as they stood after each load.

No model is rebuilt load by load. Every row of a model stands from the load that brought
it to the load that replaced it. So a load changes the number of rows with a value by the
rows that begin and end there, and a running sum per value tells when the value
starts or stops to fail a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.checks import Rule
from fxlake.operators.series import checkpointed
from fxlake.plans.history import fact_history, newest_in_load
from fxlake.plans.staging import LINEAGE_COLUMNS, STAGING_COLUMNS, type_records

_LOAD = ("loaded_at", "load_id")


def _load(at: str, number: str) -> Column:
    return F.struct(F.col(at).alias("loaded_at"), F.col(number).alias("load_id"))


def staging_history(typed: DataFrame) -> DataFrame:
    """Staging rows with ``begin`` and ``end``, the loads between which they stood (no ``end``: they still do)."""
    newest, along = newest_in_load(typed)
    load = _load("inserted_at", "load_id")
    # A keyless row delivered again under the same load number stays the row that it was, in its newest copy.
    return newest.select(*STAGING_COLUMNS, load.alias("begin"), F.lead(load).over(along).alias("end"))


def _value(model: DataFrame, name: str) -> Column:
    """The column as text; both zeros of a double are one value."""
    column = F.col(name) + 0.0 if model.schema[name].dataType.typeName() == "double" else F.col(name)
    return column.cast("string")


def _failure_changes(model: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """How much each load changes the failures of each rule: rule_id, loaded_at, load_id, change."""
    touched = []
    for r in rules:
        value, null = _value(model, r.column_name), F.col(r.column_name).isNull()
        counts = {"not_null": null, "unique": ~null,
                  "accepted_values": ~null & ~F.col(r.column_name).isin(list(r.accepted_values or ()))}[r.rule]
        limit = {"not_null": -1, "unique": 1, "accepted_values": 0}[r.rule]
        touched.append(F.when(counts, F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                               F.lit(limit).alias("limit"), value.alias("value"))))
    steps = F.array(F.struct(F.col("begin").alias("load"), F.lit(1).alias("step")),
                    F.struct(F.col("end").alias("load"), F.lit(-1).alias("step")))
    events = (model.select(F.explode(F.array_compact(F.array(*touched))).alias("t"), steps.alias("steps"))
              .select("t.*", F.inline("steps")).where(F.col("load").isNotNull())
              .groupBy("rule_id", "limit", "value", "load").agg(F.sum("step").alias("step"))
              .where("step <> 0"))  # mostly rows that a load replaced by their next version
    upto = F.sum("step").over(Window.partitionBy("rule_id", "value").orderBy("load"))

    def failures(rows: Column) -> Column:  # every NULL fails; else a value fails once, beyond its limit
        return F.when(F.col("limit") < 0, rows).otherwise((rows > F.col("limit")).cast("bigint"))

    changed = events.withColumn("rows", upto).withColumn(
        "change", failures(F.col("rows")) - failures(F.col("rows") - F.col("step")))
    return changed.groupBy("rule_id", "load").agg(F.sum("change").alias("change")).select("rule_id", "load.*", "change")


def check_history(raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per load and rule: loaded_at, load_id, rule_id, failures, change, passed.

    A load is a distinct (``inserted_at``, ``load_id``). ``failures`` is what the check
    report gives on the models after it, ``change`` the difference to the load before.
    """
    typed = checkpointed(type_records(raw).select(*STAGING_COLUMNS, *LINEAGE_COLUMNS))
    models = {
        "staging": staging_history(typed),
        "fact": fact_history(typed).withColumns({
            "begin": _load("first_loaded_at", "first_load_id"),
            "end": F.when(F.col("until_load_id").isNotNull(), _load("until_loaded_at", "until_load_id"))}),
    }
    loads = typed.select(F.col("inserted_at").alias("loaded_at"), "load_id").distinct()
    ids = F.array(*[F.lit(r.rule_id).cast("bigint") for r in rules]) if rules else F.expr("array(0L)")
    found = loads.select("*", F.explode(ids).alias("rule_id"), F.lit(0).cast("bigint").alias("change"))
    if not rules:
        found = found.limit(0)
    for name, model in models.items():
        mine = [r for r in rules if r.model == name]
        if mine:
            found = found.unionByName(_failure_changes(model, mine))
    per_rule = Window.partitionBy("rule_id").orderBy(*_LOAD)
    return (found.groupBy(*_LOAD, "rule_id").agg(F.sum("change").alias("change"))
                 .withColumn("failures", F.sum("change").over(per_rule))
                 .select(*_LOAD, "rule_id", "failures", "change", (F.col("failures") == 0).alias("passed")))
