"""Editing JSON quote records held as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.functions.json_fields import is_falsy_json
from fxlake.functions.text import json_elements, starts_with


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def top_level_records(text: Column) -> Column:
    """Records of a JSON text: an array's elements, or a lone object; NULL for anything else."""
    return F.when(starts_with(text, "[", "{"), json_elements(text))


def fill_codes(record: Column, base: Column, quote: Column) -> Column:
    """Struct ``(record, filled_code, filled_codein)`` with codes filled from a pair.

    ``code`` is set to ``base`` and ``codein`` to ``quote`` when the key is
    absent or its value is falsy (null, "", 0, false, [] or {}); any other
    value stays, as do all other fields. Non-object records pass unchanged.
    ``record`` is the JSON text of the repaired record (keys sorted).
    """
    obj = is_object(record)
    fields = record.try_cast("map<string,variant>")
    fill_code = obj & is_falsy_json(F.element_at(fields, F.lit("code")))
    fill_codein = obj & is_falsy_json(F.element_at(fields, F.lit("codein")))
    kept = F.map_filter(fields, lambda k, _: ~((k == "code") & fill_code)
                        & ~((k == "codein") & fill_codein))
    added = F.map_concat(
        kept,
        F.when(fill_code, F.create_map(F.lit("code"), base.cast("variant")))
         .otherwise(F.create_map().cast("map<string,variant>")),
        F.when(fill_codein, F.create_map(F.lit("codein"), quote.cast("variant")))
         .otherwise(F.create_map().cast("map<string,variant>")),
    )
    text = F.when(obj, F.to_json(F.to_variant_object(added))).otherwise(F.to_json(record))
    return F.struct(text.alias("record"), fill_code.alias("filled_code"),
                    fill_codein.alias("filled_codein"))
