"""Groups of identical copies: repeated generation, Type 2 replays and salted joins."""

import datetime as dt
from collections import Counter

import pytest

from dimflow.functions.copies import repeat_rows
from dimflow.operators import scd2, skew as sk
from pyspark.sql import functions as F


@pytest.mark.parametrize("chunk", [1, 3, 100])
def test_repeat_rows_matches_brute_force(spark, chunk):
    rows = [("a", 1), ("b", 7), ("c", 0), ("d", None), ("e", -2), ("f", 10), ("f", 3), (None, 4)]
    df = spark.createDataFrame(rows, "k string, n int")
    got = Counter(tuple(r) for r in repeat_rows(df, F.col("n"), by=["k"], chunk=chunk).collect())
    want = Counter()
    for k, n in rows:
        if n is not None and n > 0:
            want[(k, n)] += n
    assert got == want


def test_repeat_rows_rejects_empty_chunk(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    with pytest.raises(ValueError):
        repeat_rows(df, F.col("n"), by=["k"], chunk=0)


HIST = "customer_id string, segment string, effective_date date, is_current boolean, end_date date"
CHANGES = "customer_id string, segment string, effective_date date, seq long"


def test_type2_replayed_last_change_opens_once(spark):
    d = dt.date
    hist = spark.createDataFrame([("C1", "A", d(2020, 1, 1), True, None),
                                  ("C2", "B", d(2020, 1, 1), True, None)], HIST)
    # C1's last change is delivered seven times; an earlier change twice; C2 once.
    rows = ([("C1", "X", d(2021, 1, 1), 5)] * 7 + [("C1", "W", d(2020, 6, 1), 2)] * 2
            + [("C2", None, d(2021, 2, 1), 9)])
    changes = spark.createDataFrame(rows, CHANGES)
    out = scd2.scd2_apply(hist, changes, order_by=["effective_date", "seq"], run_date="2022-01-01",
                          total_order=True)
    got = Counter(tuple(r) for r in out.collect())
    run = d(2022, 1, 1)
    assert got == Counter({
        ("C1", "A", d(2020, 1, 1), False, run): 1,
        ("C1", "W", d(2020, 6, 1), False, run): 2,
        ("C1", "X", d(2021, 1, 1), True, None): 1,
        ("C1", "X", d(2021, 1, 1), False, run): 6,
        ("C2", "B", d(2020, 1, 1), False, run): 1,
        ("C2", None, d(2021, 2, 1), True, None): 1,
    })


def test_skew_join_keeps_copies_of_one_row(spark):
    big = spark.createDataFrame([(1, "hot")] * 400 + [(2, "cold")], "purchase_id long, k string")
    other = spark.createDataFrame([("hot", "x"), ("cold", "y")], "k string, v string")
    got = sk.skew_join(big, other, "k", "purchase_id", n=4, hot=[("hot",)])
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        {(1, "hot", "x"): 400, (2, "cold", "y"): 1})


def test_repeat_rows_numbers_each_copy(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), ("c", 0)], "k string, n int")
    got = sorted((r["k"], r["i"]) for r in repeat_rows(df, F.col("n"), by=["k"], chunk=2, index="i").collect())
    assert got == [("a", 1), ("b", 1), ("b", 2), ("b", 3), ("b", 4), ("b", 5)]


def test_type2_batches_in_one_pass_equal_batch_by_batch(spark):
    d = dt.date
    # Stored history: a current row, a closed row missing its end date, a key never touched.
    hist = spark.createDataFrame([("C1", "A", d(2020, 1, 1), True, None),
                                  ("C1", "Z", d(2019, 1, 1), False, None),
                                  ("C2", "B", d(2020, 1, 1), True, None),
                                  ("C3", "C", d(2020, 1, 1), True, None)], HIST)
    schema = CHANGES + ", batch_id int"
    rows = [("C1", "X", d(2021, 1, 1), 1, 1), ("C1", "Y", d(2021, 2, 1), 2, 1), ("C1", "Y", d(2021, 2, 1), 2, 1),
            ("C2", "P", d(2021, 3, 1), 3, 2), (None, "N", d(2021, 3, 1), 4, 2),
            ("C1", "W", d(2020, 6, 1), 5, 4), ("C1", "W", d(2020, 6, 1), 5, 4), ("C2", None, d(2021, 5, 1), 6, 4)]
    changes = spark.createDataFrame(rows, schema)

    def run_date(b):
        return F.add_months(F.lit("2022-01-01").cast("date"), b.cast("int"))

    got = scd2.scd2_apply_batches(hist, changes, run_date, order_by=["effective_date", "seq"], first_batch=1,
                                  total_order=True)
    current = hist
    for b in (1, 2, 3, 4):
        batch = changes.where(F.col("batch_id") == b)
        merged = scd2.scd2_apply(current, batch, order_by=["effective_date", "seq"], total_order=True,
                                 run_date=run_date(F.lit(b)))
        current = spark.createDataFrame(merged.collect(), hist.schema)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in current.collect())
