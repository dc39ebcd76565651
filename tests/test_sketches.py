"""Approximate jobs stay within their error bounds; the sample is uniform and repeatable."""

import math
from collections import Counter, defaultdict

import pytest

from fxlake import queries
from fxlake.plans import analytics
from fxlake.plans.staging import staging_with_lineage, type_records


def _typed(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_quotes.parquet")
    return raw, [r.asDict() for r in type_records(raw).select("currency", "quote_id").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_quotes_within_five_percent(spark, data_root, scale):
    raw, rows = _typed(spark, f"{data_root}/{scale}")
    rows_per, keys = Counter(), defaultdict(set)
    for r in rows:
        rows_per[r["currency"]] += 1
        if r["quote_id"] is not None:
            keys[r["currency"]].add(r["quote_id"])
    got = {r["currency"]: r for r in analytics.approx_distinct_quotes_per_currency(raw).collect()}
    assert set(got) == set(rows_per)
    for cur, r in got.items():
        assert r["raw_rows"] == rows_per[cur]
        exact = len(keys[cur])
        assert (r["approx_quotes"] == 0) if exact == 0 else \
            abs(r["approx_quotes"] - exact) <= 0.05 * exact


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values):
        if i + 1 >= need - 1e-12:
            return v
    return values[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bid_quantiles_within_rank_bound(spark, data_root, scale):
    raw = spark.read.parquet(f"{data_root}/{scale}/raw_quotes.parquet")
    bids = defaultdict(list)
    for r in staging_with_lineage(raw).select("currency", "bid").collect():
        if r["currency"] is not None and r["bid"] is not None:
            bids[r["currency"]].append(r["bid"])
    for r in analytics.approx_bid_quantiles(raw).collect():
        vals = bids[r["currency"]]
        assert r["n"] == len(vals)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            lo = _exact_quantile(vals, max(q - 0.01, 0.0))
            hi = _exact_quantile(vals, min(q + 0.01, 1.0))
            assert lo <= r[name] <= hi and r[name] in vals


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_currencies(spark, data_root, scale):
    _, rows = _typed(spark, f"{data_root}/{scale}")
    counts = Counter(r["currency"] for r in rows if r["currency"] is not None)
    n = sum(counts.values())
    got = queries.approx_top_currencies(spark, f"{data_root}/{scale}").collect()
    assert [r["rank"] for r in got] == list(range(1, min(10, len(counts)) + 1))
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    for r in got:
        assert abs(r["est_rows"] - counts[r["currency"]]) <= 0.001 * n
        assert counts[r["currency"]] >= kth - 0.002 * n
    returned = {r["currency"] for r in got}
    assert all(c in returned for c, v in counts.items() if v > kth + 0.002 * n)


def test_sample_sizes_and_repeatability(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_quotes.parquet")
    staged = staging_with_lineage(raw)
    per = Counter(r["currency"] for r in staged.select("currency").collect()
                  if r["currency"] is not None)
    a = analytics.sample_quotes_per_currency(raw, k=20, seed=7).collect()
    b = analytics.sample_quotes_per_currency(raw.repartition(3), k=20, seed=7).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    got = Counter(r["currency"] for r in a)
    assert got == {c: min(20, n) for c, n in per.items()}
    assert len({tuple(r) for r in a}) <= len(a)
    c = analytics.sample_quotes_per_currency(raw, k=20, seed=8).collect()
    assert sorted(map(tuple, a), key=str) != sorted(map(tuple, c), key=str)


def test_sample_is_uniform(spark):
    # Made-up single-currency staging rows: each of 10 rows should be drawn about k/n of the time.
    from tests.builders import quote, raw_rows
    raw = raw_rows(spark, [quote("USD", str(1704067200 + i), "1") for i in range(10)])
    hits = Counter()
    trials = 60
    for seed in range(trials):
        for r in analytics.sample_quotes_per_currency(raw, k=3, seed=seed).collect():
            hits[r["quote_id"]] += 1
    expected = trials * 3 / 10
    assert len(hits) == 10
    assert all(abs(v - expected) <= 4 * math.sqrt(expected) for v in hits.values())
