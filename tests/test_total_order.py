"""Merges give the same rows with and without the attribute tie-break when the order is total.

The change feed orders by effective date then sequence number, and rows sharing a
sequence number are identical copies, so dropping the tie-break must change nothing.
"""

import os
from collections import Counter

import pytest

from dimflow.operators import changes as ch, scd1, scd2, scd3
from dimflow.sources.tables import read_table

ORDER = ["effective_date", "seq"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"{d} is missing")
    return d


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _merges(spark, base):
    dim = read_table(spark, base, "customer_dim")
    hist = read_table(spark, base, "customer_history")
    feed = read_table(spark, base, "customer_changes")
    return {
        "collapse": lambda t: ch.collapse_updates(feed, order_by=ORDER, total_order=t),
        "overlay": lambda t: ch.overlay_updates(dim, feed, order_by=ORDER, total_order=t),
        "type1": lambda t: scd1.scd1_apply(dim, feed, order_by=ORDER, total_order=t),
        "type2": lambda t: scd2.scd2_apply(hist, feed, order_by=ORDER, run_date="2026-01-01", total_order=t),
        "type2_chained": lambda t: scd2.scd2_apply_chained(hist, feed, order_by=ORDER, total_order=t),
        "type3": lambda t: scd3.scd3_apply(dim, feed, order_by=ORDER, total_order=t),
    }


@pytest.mark.parametrize("name", ["collapse", "overlay", "type1", "type2", "type2_chained", "type3"])
def test_total_order_changes_nothing(spark, base, name):
    build = _merges(spark, base)[name]
    assert _bag(build(True)) == _bag(build(False))
