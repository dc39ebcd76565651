"""Blocked series windows equal one window per series, for any block size."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxlake.plans.analytics import bid_moving_averages, series_gaps
from fxlake.plans.fact import fact_from_staging, series_window, series_windows, trailing_mean
from fxlake.operators.timeblocks import time_blocks

STAGED = ("quote_id STRING, currency STRING, high DOUBLE, low DOUBLE, bid_change DOUBLE, "
          "source_pct_change DOUBLE, bid DOUBLE, ask DOUBLE, quoted_at TIMESTAMP_NTZ, "
          "inserted_at TIMESTAMP_NTZ, load_id BIGINT, source_file STRING, row_pos BIGINT")

row = st.tuples(
    st.sampled_from(["USD", "EUR", None]),
    st.one_of(st.none(), st.integers(0, 40)),          # day offset, NULL = no quote time
    st.one_of(st.none(), st.integers(1, 50)),          # bid
    st.integers(0, 3),                                  # load
)


def _staged(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = []
    for i, (cur, day, bid, load) in enumerate(rows):
        t = None if day is None else base + dt.timedelta(days=day, seconds=i)
        data.append((f"k{i}", cur, None, None, None, None, None if bid is None else float(bid),
                     None, t, base + dt.timedelta(days=100 + load), load, "f", i))
    return spark.createDataFrame(data, STAGED)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=0, max_size=60), st.integers(1, 12))
def test_blocked_fact_equals_plain(spark, rows, block_rows):
    staged = _staged(spark, rows)
    cols = ["quote_id", "prev_bid", "pct_change", "bid_avg_7"]
    blocked = fact_from_staging(staged, sort=False, block_rows=block_rows, materialize=False)
    plain = fact_from_staging(staged, sort=False, blocked=False)
    assert _rows(blocked, cols) == _rows(plain, cols)


@settings(max_examples=6, deadline=None)
@given(st.lists(row, min_size=1, max_size=80), st.integers(1, 5))
def test_blocked_long_frames_equal_plain(spark, rows, block_rows):
    staged = _staged(spark, rows)
    metrics = lambda b: {"a30": trailing_mean("bid", 30, b), "a90": trailing_mean("bid", 90, b),
                         "p": F.lag("bid").over(series_window(b))}
    blocked = series_windows(staged, metrics(True), reach=89, block_rows=block_rows,
                             materialize=False)
    plain = series_windows(staged, metrics(False), reach=89, blocked=False)
    cols = ["quote_id", "a30", "a90", "p"]
    assert _rows(blocked, cols) == _rows(plain, cols)


def test_time_blocks_copy_the_reach(spark):
    df = spark.createDataFrame([(0,), (5,), (9,), (10,), (19,), (20,)], "pos BIGINT")
    out = time_blocks(df, [], F.col("pos"), reach=3, block_len=10).collect()
    copies = sorted((r["pos"], r["_time_block"]) for r in out if not r["_time_own"])
    assert copies == [(9, 1), (19, 2)]


def test_registered_windows_on_odd_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_quotes.parquet")
    a = bid_moving_averages(raw, block_rows=50)
    b = bid_moving_averages(raw)
    cols = ["quote_id", "currency", "quoted_at", "bid", "avg_7", "avg_30", "avg_90"]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    ra = sorted((tuple(r[c] for c in cols) for r in a.collect()), key=key)
    rb = sorted((tuple(r[c] for c in cols) for r in b.collect()), key=key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert (u == v) or (abs(u - v) < 1e-9 * max(1.0, abs(v)))
    assert series_gaps(raw, block_rows=50).count() == series_gaps(raw).count()


def test_generic_series_operators(spark):
    from fxlake.operators.series import moving_average, previous_value
    # Made-up readings of two sensors, one value missing.
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0), ("b", 1, 10.0), ("b", 2, 20.0)],
        "k STRING, t INT, v DOUBLE")
    prev = previous_value(df, ["k"], [F.col("t")], "v", F.col("t"), block_rows=1,
                          materialize=False)
    assert sorted((r["k"], r["t"], r["previous"]) for r in prev.collect()) == [
        ("a", 1, None), ("a", 2, 1.0), ("a", 3, None), ("b", 1, None), ("b", 2, 10.0)]
    avg = moving_average(df, ["k"], [F.col("t")], "v", 2, F.col("t"), block_rows=1,
                         materialize=False)
    assert sorted((r["k"], r["t"], r["v_avg_2"]) for r in avg.collect()) == [
        ("a", 1, 1.0), ("a", 2, 1.0), ("a", 3, 3.0), ("b", 1, 10.0), ("b", 2, 15.0)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3),
                          st.integers(0, 2), st.integers(0, 5)), max_size=40),
       st.integers(1, 4))
def test_newest_per_key_is_idempotent_and_order_free(spark, rows, parts):
    from fxlake.operators.dedupe import newest_per_key
    # Made-up deliveries: (key, load, position, value); copies share load and position.
    df = spark.createDataFrame(rows, "k STRING, load INT, pos INT, v INT")
    order = [F.col("load").desc(), F.col("pos").desc()]
    once = newest_per_key(df, ["k"], order, ["load", "pos"])
    twice = newest_per_key(once, ["k"], order, ["load", "pos"])
    shuffled = newest_per_key(df.repartition(parts).orderBy(F.rand(1)), ["k"], order,
                              ["load", "pos"])
    keyed = sorted((r["k"], r["load"], r["pos"]) for r in once.collect() if r["k"] is not None)
    assert len({k for k, _, _ in keyed}) == len(keyed)
    for k, load, pos in keyed:
        assert (load, pos) == max((r[1], r[2]) for r in rows if r[0] == k)
    def key(r):
        return (r["k"] is None, r["k"] or "", r["load"], r["pos"])
    a = sorted(key(r) for r in once.collect())
    assert a == sorted(key(r) for r in twice.collect())
    assert a == sorted(key(r) for r in shuffled.collect())
