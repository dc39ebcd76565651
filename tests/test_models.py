"""Staging and fact models on small hand-built raw tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake.plans.fact import fact_quotes
from fxlake.plans.staging import staging_quotes
from tests.builders import DROP, quote, raw_rows

# Eight made-up USD quotes at midnight UTC with a weekend gap, oldest first.
GOLDEN = [
    (1704067200, "5.0", "ec55ee5c02b4f2816c7249925f8bffcc", None, 0.0, 5.0),
    (1704153600, "5.1", "fdcd6a28883f61071b137359c44ccfb7", 5.0, 2.0, 5.05),
    (1704240000, "5.2", "e855480b19882e4f5168dac1281c6634", 5.1, 1.960784, 5.1),
    (1704326400, "5.1", "e967cab047095fc9d2a854a8645fa9cd", 5.2, -1.923077, 5.1),
    (1704412800, "5.0", "acfc434ba33d57369e2a8bc0c869036a", 5.1, -1.960784, 5.08),
    (1704672000, "5.5", "5f4537684076c12d43537471ef08f5c6", 5.0, 10.0, 5.15),
    (1704758400, "5.4", "02a5d17054b05a755a23443599d27e73", 5.5, -1.818182, 5.185714),
    (1704844800, "6.0", "a497dba07e9ee4cb9aee85f7c7ad9859", 5.4, 11.111111, 5.328571),
]


def golden_raw(spark):
    recs = [quote("USD", str(ts), bid) for ts, bid, *_ in GOLDEN]
    recs.append(quote("EUR", "1704067200", "6.0"))
    recs.append(quote("BTC", "1704067200", "230000.0"))
    return raw_rows(spark, recs)


@pytest.mark.parametrize("blocked", [True, False])
def test_golden_series(spark, blocked):
    rows = fact_quotes(golden_raw(spark), blocked=blocked, block_rows=3).collect()
    usd = [r for r in rows if r["currency"] == "USD"]
    assert [r["quoted_at"] for r in usd] == sorted((r["quoted_at"] for r in usd), reverse=True)
    for r, (ts, bid, key, prev, pct, avg) in zip(reversed(usd), GOLDEN):
        assert r["quote_id"] == key
        assert r["quoted_at"] == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
        assert r["bid"] == float(bid)
        assert r["prev_bid"] == prev
        assert r["pct_change"] == pytest.approx(pct, abs=1e-6)
        assert r["bid_avg_7"] == pytest.approx(avg, abs=1e-6)
    keys = {r["currency"]: r for r in rows if r["currency"] != "USD"}
    assert keys["EUR"]["quote_id"] == "7ef0a23c91a49fdfd1b4b44fd5bc0f58"
    assert keys["BTC"]["quote_id"] == "373a88a8450be6acba4c85f393ca050d"
    assert keys["EUR"]["prev_bid"] is None and keys["BTC"]["prev_bid"] is None
    assert [r["currency"] for r in rows] == sorted(r["currency"] for r in rows)


def test_session_time_zone_does_not_move_quote_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = staging_quotes(raw_rows(spark, [quote("USD", "1704067200", "5")])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["quoted_at"] == dt.datetime(2024, 1, 1)


def test_field_typing(spark):
    recs = [
        quote("USD", 1704067200, 5.25),                       # JSON numbers
        quote("USD", "1704153600", "x"),                      # non-numeric bid
        quote("USD", "1704240000", ""),                       # empty bid
        {"code": "USD", "varbid": "1", "bid": "1", "timestamp": "1704326400"},  # wrong case
        quote(0, "1704412800", "1"),                          # non-string code
        quote(" usd ", "1704499200", "1"),                    # blanks and case kept
        quote("USD", DROP, "1", timestamp=DROP),              # missing time
        quote("USD", "1704585600000", "1"),                   # milliseconds
        "null",                                               # JSON null record
        "[1, 2]",                                             # not an object
    ]
    rows = staging_quotes(raw_rows(spark, recs), dedupe=False).collect()
    assert rows[0]["bid"] == 5.25 and rows[0]["quoted_at"] == dt.datetime(2024, 1, 1)
    assert rows[1]["bid"] is None and rows[2]["bid"] is None
    assert rows[3]["bid_change"] is None and rows[3]["bid"] == 1.0
    assert rows[4]["currency"] == "0"
    assert rows[5]["currency"] == " usd "
    assert rows[6]["quote_id"] is None and rows[6]["quoted_at"] is None
    assert rows[7]["quote_id"] is not None and rows[7]["quoted_at"] is None
    assert all(v is None for v in rows[8]) and all(v is None for v in rows[9])


def test_strict_mode_rejects_bad_prices(spark):
    raw = raw_rows(spark, [quote("USD", "1704067200", "n/d")])
    with pytest.raises(Exception, match="non-numeric"):
        staging_quotes(raw, strict=True).collect()
    assert staging_quotes(raw).first()["bid"] is None


def test_zero_previous_bid(spark):
    raw = raw_rows(spark, [quote("USD", "1704067200", "0"), quote("USD", "1704153600", "5")])
    rows = fact_quotes(raw, sort=False).orderBy("quoted_at").collect()
    assert [r["pct_change"] for r in rows] == [0.0, None]
    with pytest.raises(Exception, match="previous bid is zero"):
        fact_quotes(raw, strict=True).collect()


def test_null_bids_take_a_slot(spark):
    raw = raw_rows(spark, [quote("USD", "1704067200", "5"), quote("USD", "1704153600", None),
                           quote("USD", "1704240000", "6")])
    rows = fact_quotes(raw, sort=False).orderBy("quoted_at").collect()
    assert [r["pct_change"] for r in rows] == [0.0, None, 0.0]
    assert [r["bid_avg_7"] for r in rows] == [5.0, 5.0, 5.5]


def test_first_null_bid_has_no_average(spark):
    raw = raw_rows(spark, [quote("USD", "1704067200", None), quote("USD", "1704153600", "5")])
    rows = fact_quotes(raw, sort=False).orderBy("quoted_at").collect()
    assert rows[0]["bid_avg_7"] is None and rows[1]["bid_avg_7"] == 5.0


def test_newest_delivery_wins_and_keyless_rows_stay(spark):
    first = raw_rows(spark, [quote("USD", "1704067200", "5"),
                             quote("USD", DROP, "7", timestamp=DROP)],
                     load_id=1, inserted_at=dt.datetime(2024, 1, 2, 8))
    again = raw_rows(spark, [quote("USD", "1704067200", "5.5"),
                             quote("USD", DROP, "7", timestamp=DROP)],
                     load_id=2, inserted_at=dt.datetime(2024, 1, 3, 8))
    raw = first.unionByName(again).unionByName(again)  # load 2 appended twice
    rows = staging_quotes(raw).collect()
    keyed = [r for r in rows if r["quote_id"] is not None]
    assert len(keyed) == 1 and keyed[0]["bid"] == 5.5
    assert len([r for r in rows if r["quote_id"] is None]) == 2
    assert staging_quotes(raw, dedupe=False).count() == 6


def test_keyless_rows_sort_last(spark):
    raw = raw_rows(spark, [quote("USD", DROP, "9", timestamp=DROP),
                           quote("USD", "1704067200", "5"), quote("USD", "1704153600", "6")])
    rows = fact_quotes(raw, sort=False).collect()
    ordered = sorted(rows, key=lambda r: (r["quoted_at"] is None, r["quoted_at"] or 0))
    assert ordered[-1]["prev_bid"] == 6.0


def test_empty_raw_table(spark):
    raw = raw_rows(spark, []).where(F.lit(False))
    assert staging_quotes(raw).count() == 0
    assert fact_quotes(raw).count() == 0


def test_unparseable_fields_keep_their_text(spark):
    from fxlake.plans.staging import unparseable_fields
    recs = [quote("USD", "1704067200", {"b": 1, "a": [2]}, ask="1"),
            quote("USD", "1.5", "x", ask="1"), quote("USD", "1704067200", True, ask="1"),
            quote("USD", "1704067200", "1e3", ask="1")]
    rows = sorted((r["row_pos"], r["field"], r["value"])
                  for r in unparseable_fields(raw_rows(spark, recs)).collect())
    assert rows == [(0, "bid", '{"b":1,"a":[2]}'), (1, "bid", '"x"'), (1, "timestamp", '"1.5"'),
                    (2, "bid", "true")]


def test_cross_rates_as_of(spark):
    from fxlake.plans.analytics import cross_rates
    day = 86400
    t0 = 1704067200
    recs = [quote("EUR", str(t0 + 10), "6.0"),                 # before any USD quote
            quote("USD", str(t0 + 20), "5.0"),
            quote("EUR", str(t0 + 20), "6.0"),                 # same second as USD
            quote("EUR", str(t0 + 3 * day), "6.6"),            # USD last seen days earlier
            quote("USD", str(t0 + 3 * day + 5), "5.5", codein="EUR")]  # other quote currency
    rows = sorted(cross_rates(raw_rows(spark, recs)).collect(), key=lambda r: r["quoted_at"])
    assert [r["cross_bid"] for r in rows] == [None, 1.2, pytest.approx(1.32)]
    assert [r["lag_seconds"] for r in rows] == [None, 0, 3 * day - 20]


@pytest.mark.parametrize("zone,parts", [("UTC", 1), ("Asia/Kolkata", 5), ("America/Sao_Paulo", 3)])
def test_models_do_not_depend_on_partitioning_or_zone(spark, data_root, zone, parts):
    raw = spark.read.parquet(f"{data_root}/odd/raw_quotes.parquet")
    want = sorted(map(tuple, fact_quotes(raw, sort=False).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(map(tuple, fact_quotes(raw.repartition(parts), sort=False).collect()),
                     key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(x == y or abs(x - y) < 1e-9 * max(1.0, abs(y)) for x, y in zip(a, b))


def test_records_that_are_not_one_json_object_give_no_values(spark):
    # Made-up records: single quotes, text after the object, two objects, NaN; the last one repeats a key.
    good = '{"code": "USD", "bid": "1", "timestamp": 5}'
    texts = ["{'code': 'USD', 'bid': '1', 'timestamp': 5}", f"{good} x", f"{good},{good}", '{"code": "USD", "bid": NaN}',
             f"[{good}]", '{"code": "EUR", "timestamp": 5, "bid": "1", "bid": "2"}']
    rows = staging_quotes(raw_rows(spark, texts), dedupe=False).select("currency", "bid").collect()
    assert sorted(map(str, map(tuple, rows))) == ["('EUR', 2.0)"] + ["(None, None)"] * 5
