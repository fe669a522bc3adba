"""Batches taken out of history and loaded again."""

import pytest

from dimflow.operators.provenance import load_changes, with_origin, withdraw_batch
from dimflow.plans import loads
from dimflow.sources.ingest import clean_changes
from dimflow.sources.tables import HISTORY_COLUMNS, read_table


def rows(df):
    return sorted(map(repr, map(tuple, df.select(HISTORY_COLUMNS).collect())))


@pytest.mark.parametrize("batch", [3])
def test_a_withdrawn_batch_can_be_loaded_again(spark, sf0001, batch):
    history = with_origin(read_table(spark, sf0001, "customer_history"))
    changes = clean_changes(read_table(spark, sf0001, "customer_changes")).where("batch_id <= 5")
    loaded = load_changes(history, changes).checkpoint()
    without = withdraw_batch(loaded, batch).checkpoint()
    assert rows(without) == rows(load_changes(history, changes.where(f"batch_id <> {batch}")))
    assert rows(load_changes(without, changes.where(f"batch_id = {batch}"))) == rows(loaded)
    assert rows(withdraw_batch(loaded, 99)) == rows(loaded)
    for b in range(1, 6):
        loaded = withdraw_batch(loaded, b).checkpoint()
    assert rows(loaded) == rows(history)


def test_versions_are_put_in_order_once(spark, sf0001):
    history = with_origin(read_table(spark, sf0001, "customer_history"))
    loaded = load_changes(history, clean_changes(read_table(spark, sf0001, "customer_changes")))
    for made in (loaded, withdraw_batch(loaded.checkpoint(), 3)):
        assert made._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1


def test_changes_are_cleaned_once_before_they_are_loaded(spark, sf0001, monkeypatch):
    taken = []
    monkeypatch.setattr(loads, "load_changes", lambda history, changes: taken.append(changes) or load_changes(history, changes))
    loads.history_batch_withdrawal(spark, sf0001)
    plan = taken[0]._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Exchange" not in plan
