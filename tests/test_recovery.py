"""Recovering lost quotes, and starting afresh from the landing files."""

import datetime as dt
import hashlib
import json

import pytest

from fxlake import queries
from fxlake.plans import recovery
from fxlake.plans.fact import fact_quotes
from tests.builders import quote, raw_rows


def test_only_records_that_a_repair_can_rekey_are_repaired(spark):
    records = [quote("USD", "1704067200", "5"), quote("Ä", 1704067200, "5"), quote("", "1704067200", "5"),
               quote(0, "1704067200", "5"), quote(False, "1704067200", "5"), quote([], "1704067200", "5"),
               quote(1.5, "1704067200", "5"), quote("USD", 1.7e9, "5"), "no record"]
    found = recovery._without_sure_key(raw_rows(spark, records))
    assert sorted(r.row_pos for r in found.collect()) == [2, 3, 4, 5, 6, 7, 8]
