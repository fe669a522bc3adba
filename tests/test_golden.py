import datetime as dt

from dimflow.operators.changes import upsert_stats
from dimflow.operators.scd1 import scd1_apply
from dimflow.operators.scd2 import scd2_apply, scd2_init, scd2_stats
from dimflow.operators.scd3 import scd3_apply

from tests import golden as g


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_type1_batch1(spark):
    dim, b1, _ = g.frames(spark)
    out = scd1_apply(dim, b1)
    assert out.columns == dim.columns
    assert rows(out) == sorted(g.TYPE1_AFTER_1, key=repr)
    assert [tuple(r) for r in upsert_stats(dim, b1).collect()] == [(7, 1)]


def test_type1_idempotent(spark):
    dim, b1, _ = g.frames(spark)
    once = scd1_apply(dim, b1)
    assert rows(scd1_apply(once, b1)) == rows(once)


def test_type2_run_date_two_batches(spark):
    dim, b1, b2 = g.frames(spark)
    h0 = scd2_init(dim)
    assert [tuple(r) for r in scd2_stats(h0, b1).collect()] == [(13, 1, 5, 7, 0)]
    h1 = scd2_apply(h0, b1, run_date=dt.date(2024, 6, 15))
    assert [tuple(r) for r in scd2_stats(h1, b2).collect()] == [(14, 11, 1, 1, 1)]
    h2 = scd2_apply(h1, b2, run_date="2024-09-15")
    want = sorted([r[:6] for r in g.TYPE2_AFTER_2], key=repr)
    assert rows(h2) == want


def test_type2_chained_two_batches(spark):
    dim, b1, b2 = g.frames(spark)
    h1 = scd2_apply(scd2_init(dim), b1, close_at="next_effective")
    h2 = scd2_apply(h1, b2, close_at="next_effective")
    want = sorted([(*r[:5], r[6]) for r in g.TYPE2_AFTER_2], key=repr)
    assert rows(h2) == want


def test_type3_two_batches(spark):
    dim, b1, b2 = g.frames(spark)
    s1 = scd3_apply(dim, b1)
    s2 = scd3_apply(s1, b2)
    assert s2.columns == [*dim.columns, "previous_segment", "change_date"]
    assert rows(s2) == sorted(g.TYPE3_AFTER_2, key=repr)
