"""Re-chained compaction of stored history: clean intervals, merged runs, idempotent."""

import os
from collections import Counter

import pytest

from dimflow.operators import history as hi
from dimflow.plans import reports
from dimflow.sources.tables import read_table

ATTRS = ["name", "address", "city", "segment", "credit_score"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"{d} is missing")
    return d


def test_compact_chained_laws(spark, base):
    out = reports.scd2_compact_chained(spark, base)
    assert hi.integrity_report(out).count() == 0
    history = read_table(spark, base, "customer_history")
    assert out.count() <= history.count()
    assert {r[0] for r in out.select("customer_id").distinct().collect()} == \
        {r[0] for r in history.select("customer_id").distinct().collect()}
    by_key = {}
    for r in out.collect():
        by_key.setdefault(r["customer_id"], []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: (r["effective_date"], r["end_date"] is None, r["end_date"]))
        for a, b in zip(rows, rows[1:]):
            assert a["end_date"] == b["effective_date"]
            assert tuple(a[c] for c in ATTRS) != tuple(b[c] for c in ATTRS)
    again = hi.compact(out)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == sorted((tuple(r) for r in out.collect()), key=repr)


def test_compaction_shuffles_versions_once_and_treats_large_keys_alike(spark, sf0001):
    history = read_table(spark, sf0001, "customer_history")
    got = hi.compact(history)
    rows = Counter(got.collect())
    assert got._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1
    assert Counter(hi.compact(history, large=1).collect()) == rows
