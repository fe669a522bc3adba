"""Approximate jobs meet their stated error bounds against exact answers."""

import math
from collections import Counter

from dimflow.plans import approx
from dimflow.sources.tables import read_table


def test_heavy_hitters_bounds(spark, sf001):
    p = read_table(spark, sf001, "purchases")
    keys = [r[0] for r in p.select("customer_id").collect()]
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    got = {r["customer_id"]: r["count"] for r in approx.approx_hot_keys(spark, sf001).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, c in got.items():
        assert exact[k] >= 0.005 * n
        assert exact[k] <= c <= exact[k] + 0.001 * n


def test_distinct_buyers_within_ten_percent(spark, sf001):
    p = read_table(spark, sf001, "purchases").collect()
    exact = {}
    for r in p:
        exact.setdefault(r["purchased_at"].date(), set())
        if r["customer_id"] is not None:
            exact[r["purchased_at"].date()].add(r["customer_id"])
    got = {r["day"]: r["buyers"] for r in approx.approx_distinct_buyers_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        assert abs(got[d] - len(s)) <= 0.1 * len(s)


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= tol


def test_credit_score_quantiles(spark, sf001):
    d = read_table(spark, sf001, "customer_dim").collect()
    groups = {}
    for r in d:
        if r["credit_score"] is not None:
            groups.setdefault(r["segment"], []).append(r["credit_score"])
    got = approx.approx_credit_score_quantiles(spark, sf001).collect()
    assert {r["segment"] for r in got} == set(groups)
    for r in got:
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(groups[r["segment"]], r[col], p)


def test_amount_quantiles(spark, sf001):
    rows = {r["purchase_id"]: r for r in read_table(spark, sf001, "purchases").collect()}
    groups = {}
    for r in rows.values():
        if r["amount_cents"] is not None:
            cur = r["currency"].strip().upper() if r["currency"] is not None else None
            groups.setdefault(cur, []).append(r["amount_cents"])
    got = approx.approx_amount_quantiles(spark, sf001).collect()
    assert {r["currency"] for r in got} == set(groups)
    for r in got:
        assert _rank_ok(groups[r["currency"]], r["p50"], 0.5)
        assert _rank_ok(groups[r["currency"]], r["p95"], 0.95)


def test_sampled_shares(spark, sf001):
    keys = [r[0] for r in read_table(spark, sf001, "purchases").select("customer_id").collect()]
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    got = {r["customer_id"]: r["est_share"] for r in approx.sampled_key_shares(spark, sf001).collect()}
    for k, c in exact.items():
        if c >= 0.05 * n:
            assert abs(got[k] - c / n) <= 0.015
    for k in got:
        assert exact[k] >= 0.01 * n
    again = {r["customer_id"]: r["est_share"] for r in approx.sampled_key_shares(spark, sf001).collect()}
    assert again == got
