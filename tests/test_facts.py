"""Purchases stored with customer versions or salts."""

import os

import pytest
from pyspark.sql import functions as F

from dimflow.operators import activity, as_of
from dimflow.operators.activity import purchase_sessions
from dimflow.plans import facts, skew
from dimflow.sources.tables import PURCHASE_COLUMNS, read_table

from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_refer_to_the_version_of_their_day(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    stored = facts.purchase_fact_load(spark, base)
    assert_same(stored.select("purchase_id", "version_date"), duck(base), facts.PURCHASE_VERSION_DATES_SQL)
    assert_same(stored.select(*PURCHASE_COLUMNS), duck(base), "SELECT DISTINCT * FROM purchases")
    known = stored.where("version_date IS NOT NULL")
    assert stored.where("(version_date IS NULL) <> (customer_key = -1) OR customer_key < -1").count() == 0
    pairs = known.select("customer_id", "version_date", "customer_key").distinct()
    assert pairs.count() == pairs.select("customer_key").distinct().count() \
        == pairs.select("customer_id", "version_date").distinct().count()


def test_version_keys_stay_when_history_grows(spark, sf0001):
    history = read_table(spark, sf0001, "customer_history")
    old = facts.keyed_versions(history.where("effective_date < '2023-01-01'")).select("customer_key", "customer_id",
                                                                                     "effective_date")
    assert old.count() and old.join(facts.keyed_versions(history), old.columns, "left_anti").count() == 0


@pytest.mark.parametrize("n", [1, 10])
def test_salted_store_keeps_rows_and_spreads_hot_buyers(spark, sf001, n):
    stored = skew.salted_purchase_store(spark, sf001, n)
    assert_same(stored.drop("salt"), duck(sf001), "SELECT * FROM purchases")
    assert stored.groupBy("purchase_id").agg(F.countDistinct("salt").alias("n")).where("n > 1").count() == 0
    shares = [r["count"] for r in stored.distinct().where("customer_id = 'C007'").groupBy("salt").count().collect()]
    assert len(shares) == n and max(shares) <= max(0.15, 1 / n) * sum(shares)


def test_sessions_are_read_off_in_order_without_grouping(spark, sf0001):
    plan = purchase_sessions(read_table(spark, sf0001, "purchases"))._jdf.queryExecution().sparkPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert grouped and all("=[purchase_id#" in line for line in grouped)


def test_more_purchases_are_sorted_by_more_tasks(spark, sf0001, monkeypatch):
    purchases = read_table(spark, sf0001, "purchases")
    want = sorted(purchase_sessions(purchases).collect())
    monkeypatch.setattr(activity, "_PURCHASES_PER_TASK", 100)
    tasks = -(-purchases.count() // 100)
    sessions = purchase_sessions(purchases)
    plan = sessions._jdf.queryExecution().sparkPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert tasks > 8 and shuffles and all(f", {tasks})" in line for line in shuffles)
    assert sorted(sessions.collect()) == want


def test_purchases_are_shuffled_once_for_monthly_revenue(spark, sf0001, monkeypatch):
    """Also when there are several tasks and a busy buyer's purchases are divided among them."""
    monkeypatch.setattr(facts, "_PURCHASES_PER_TASK", 500)
    monkeypatch.setattr(as_of, "_ROWS_PER_PART", 10)
    made = facts.closed_month_restatement(spark, sf0001)
    lines = made._jdf.queryExecution().executedPlan().toString().splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    union = next(i for i, line in enumerate(lines) if i > window and "Union" in line)
    # The daily sums stay where the purchases were brought together.
    assert not any("Exchange" in line for line in lines[window:union]), lines
    assert_same(made, duck(sf0001), facts.RESTATED_MONTHS_SQL)
