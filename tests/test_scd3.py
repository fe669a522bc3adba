"""Type 3 jobs against a row-at-a-time model over whole tables."""

import os

import pytest

from dimflow.operators.scd3 import scd3_apply, scd3_apply_batches, scd3_init
from dimflow.plans import loads, merges, reports
from dimflow.sources.ingest import clean_changes
from dimflow.sources.tables import read_table

from tests import models

COLS = [*models.DIM, "previous_segment", "change_date"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _as_tuples(state):
    return sorted((tuple(v[c] for c in COLS) for v in state.values()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"{d} is missing")
    return d


def test_scd3_apply_matches_model(spark, base):
    dim = _rows(read_table(spark, base, "customer_dim"))
    ch = _rows(read_table(spark, base, "customer_changes"))
    got = sorted((tuple(r) for r in merges.scd3_apply(spark, base).collect()), key=repr)
    assert got == _as_tuples(models.type3(dim, ch))


def test_scd3_load_all_batches_matches_model(spark, base):
    dim = _rows(read_table(spark, base, "customer_dim"))
    ch = models.clean(_rows(read_table(spark, base, "customer_changes")))
    want = models.type3(dim, ch, order=("batch_id", "effective_date", "seq"))
    got = sorted((tuple(r) for r in loads.scd3_load_all_batches(spark, base).collect()), key=repr)
    assert got == _as_tuples(want)
    trans = {}
    for v in want.values():
        if v["change_date"] is not None:
            k = (v["previous_segment"], v["segment"])
            trans[k] = trans.get(k, 0) + 1
    got_t = {(r[0], r[1]): r[2] for r in reports.segment_transitions(spark, base).collect()}
    assert got_t == trans


def test_scd3_load_batch_matches_model(spark, base):
    dim = _rows(read_table(spark, base, "customer_dim"))
    ch = [r for r in models.clean(_rows(read_table(spark, base, "customer_changes"))) if r["batch_id"] == 1]
    got = sorted((tuple(r) for r in loads.scd3_load_batch(spark, base).collect()), key=repr)
    assert got == _as_tuples(models.type3(dim, ch))


def test_type3_rules_on_small_cases(spark):
    import datetime as dt
    d = dt.date
    schema = "customer_id string, segment string, effective_date date, seq long"
    dim = spark.createDataFrame([("C1", "A", d(2024, 1, 1), 0), ("C2", None, d(2024, 1, 1), 0)], schema).drop("seq")
    # A -> B -> A leaves previous B; a stored NULL is set; a new key with a NULL first value.
    upd = spark.createDataFrame([
        ("C1", "B", d(2024, 2, 1), 1), ("C1", None, d(2024, 3, 1), 2), ("C1", "A", d(2024, 4, 1), 3),
        ("C1", "A", d(2024, 5, 1), 4), ("C2", "X", d(2024, 2, 1), 5), ("C3", None, d(2024, 2, 1), 6),
        ("C3", "Y", d(2024, 3, 1), 7), ("C3", "Y", d(2024, 4, 1), 8)], schema)
    got = {r["customer_id"]: (r["segment"], r["previous_segment"], r["change_date"])
           for r in scd3_apply(dim, upd).collect()}
    assert got == {"C1": ("A", "B", d(2024, 4, 1)), "C2": ("X", None, d(2024, 2, 1)),
                   "C3": ("Y", None, d(2024, 3, 1))}


def test_current_and_previous_values_of_the_whole_feed(spark, sf0001):
    from dimflow.plans.merges import scd3_current_previous
    from dimflow.sources.tables import read_table
    dim = [r.asDict() for r in read_table(spark, sf0001, "customer_dim").collect()]
    changes = [r.asDict() for r in read_table(spark, sf0001, "customer_changes").collect()]
    want = models.type3(dim, changes)
    got = scd3_current_previous(spark, sf0001).collect()
    assert [r["customer_id"] for r in got] == sorted(r["customer_id"] for r in got)
    for r in got:
        v = want[r["customer_id"]]
        assert (r["segment"], r["previous_segment"], r["change_date"]) == (
            v["segment"], v["previous_segment"], v["change_date"])


def test_union_of_parts_keeps_repeats_and_goes_by_name(spark):
    from dimflow.operators.common import union_parts
    a, b = spark.createDataFrame([(1, "x")], "i int, t string"), spark.createDataFrame([("x", 1)], "t string, i int")
    assert [tuple(r) for r in union_parts(a, b, a).collect()] == [(1, "x")] * 3


def test_batches_in_one_pass_equal_batches_one_after_another(spark, base):
    dim = read_table(spark, base, "customer_dim")
    changes = clean_changes(read_table(spark, base, "customer_changes"))
    got = scd3_apply_batches(scd3_init(dim), changes, total_order=True).select(COLS)
    want = models.type3(_rows(dim), _rows(changes), order=("batch_id", "effective_date", "seq"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _as_tuples(want)
