"""One dimension with a history type per attribute: the same versions however many changes a key has."""

import datetime as dt
from collections import Counter

from dimflow.operators.mixed import mixed_apply
from dimflow.sources.ingest import clean_changes
from dimflow.sources.tables import SCHEMAS, read_table


def test_each_row_is_shuffled_once_by_key_and_large_keys_are_treated_alike(spark, sf0001):
    dim, changes = read_table(spark, sf0001, "customer_dim"), clean_changes(read_table(spark, sf0001, "customer_changes"))
    path = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(path)
    spark.conf.set(path, "-1")
    try:
        made = mixed_apply(dim, changes)
        plan = made._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(path, before)
    # Rows for the versions; changes, dimension and result of the final values.
    assert plan.count("Exchange hashpartitioning(customer_id") <= 4, plan
    assert Counter(mixed_apply(dim, changes, large=1).collect()) == Counter(made.collect())


def test_values_that_come_back_and_values_that_are_missing(spark):
    def row(key, address, segment, month, *rest):
        return (key, "N", address, "X", segment, 1, month and dt.date(2024, month, 1), True, *rest)

    dim = spark.createDataFrame([row("C001", "a", "A", 1), row("C002", None, None, 1), row("C004", "a", "A", 1)],
                                SCHEMAS["customer_dim"])
    loaded = dt.datetime(2024, 9, 1)
    changes = spark.createDataFrame([
        row("C001", "b", "B", 2, 1, 1, loaded), row("C001", None, None, 3, 2, 1, loaded),
        row("C001", "a", "A", 4, 3, 1, loaded), row("C001", "a", "A", 5, 4, 1, loaded),
        row("C002", "c", "C", None, 5, 1, loaded), row("C003", None, None, 2, 6, 1, loaded),
        row("C003", "d", "D", 3, 7, 1, loaded)], SCHEMAS["customer_changes"])
    d = dt.date
    want = [("C001", "a", "A", d(2024, 1, 1), d(2024, 2, 1), "B", d(2024, 4, 1)),
            ("C001", "b", "A", d(2024, 2, 1), d(2024, 4, 1), "B", d(2024, 4, 1)),
            ("C001", "a", "A", d(2024, 4, 1), None, "B", d(2024, 4, 1)),
            ("C002", None, "C", d(2024, 1, 1), d(2024, 1, 1), None, None),
            ("C002", "c", "C", d(2024, 1, 1), None, None, None),
            ("C003", None, "D", d(2024, 2, 1), d(2024, 3, 1), None, d(2024, 3, 1)),
            ("C003", "d", "D", d(2024, 3, 1), None, None, d(2024, 3, 1)),
            ("C004", "a", "A", d(2024, 1, 1), None, None, None)]
    for large in (1, 100):
        got = mixed_apply(dim, changes, large=large).select(
            "customer_id", "address", "segment", "effective_date", "end_date", "previous_segment", "change_date")
        assert Counter(tuple(r) for r in got.collect()) == Counter(want)
