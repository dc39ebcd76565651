"""Stored quotes against answers, compared with a plain Python version."""

import datetime as dt
import json

import pytest

from fxlake.plans.reconciliation import reconcile_with_feed
from fxlake.plans.staging import staging_quotes
from tests.builders import quote, raw_rows


def test_each_kind_of_disagreement(spark):
    # Made-up quotes and one made-up answer.
    raw = raw_rows(spark, [quote("USD", "100", "1"), quote("USD", "200", "2"), quote("USD", "300", "3"),
                           quote("USD", "900", "9")])
    body = json.dumps([quote("", "100", "1"), quote("USD", "300", "5"), quote("USD", "300", "4"), quote("USD", "400", "4")])
    requests = spark.createDataFrame([("USD-BRL", True)], "pair STRING, active BOOLEAN")
    answers = spark.createDataFrame(
        [(1, "USD-BRL", 5, dt.datetime(2024, 2, 1), 200, body)],
        "response_id BIGINT, pair STRING, days INT, requested_at TIMESTAMP_NTZ, status INT, body STRING")
    got = reconcile_with_feed(requests, answers, raw).orderBy("quoted_at").collect()
    assert [(r["status"], r["bid"], r["feed_bid"]) for r in got] == [
        ("withdrawn", 2.0, None), ("differs", 3.0, 4.0), ("missing", None, 4.0)]
