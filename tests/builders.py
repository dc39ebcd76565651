"""Small raw tables built inside tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

RAW_SCHEMA = ("load_id BIGINT, source_file STRING, content_hash STRING, row_pos BIGINT, "
              "inserted_at TIMESTAMP_NTZ, raw_data STRING")


def quote(code, ts, bid, **extra):
    """A quote record as the feed sends it (values made up for tests)."""
    rec = {"code": code, "codein": "BRL", "high": "9.9", "low": "0.1", "varBid": "0.0",
           "pctChange": "0.0", "bid": bid, "ask": bid, "timestamp": ts}
    for k, v in extra.items():
        if v is _DROP:
            rec.pop(k, None)
        else:
            rec[k] = v
    return rec


_DROP = object()
DROP = _DROP


def raw_rows(spark, records, load_id=1, source_file="landing/USD-BRL.json",
             inserted_at=dt.datetime(2024, 2, 1, 8, 0)):
    """One raw row per record of one load, positions counting from 0."""
    text = json.dumps(records)
    digest = hashlib.sha256(text.encode()).hexdigest()
    rows = [(load_id, source_file, digest, i, inserted_at,
             r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, RAW_SCHEMA)
