"""Parts that serve lookups by key and by date."""

import datetime as dt
import os
import uuid

import pytest

from dimflow.plans import facts, histories
from dimflow.session import work_root
from dimflow.sources.layout import look_up, read_parts, write_in_parts
from dimflow.sources.tables import HISTORY_COLUMNS, read_table


@pytest.mark.parametrize("parts", [64, 10, 1])
def test_lookups_read_few_parts(spark, sf0001, parts):
    history = read_table(spark, sf0001, "customer_history")
    path = write_in_parts(history, f"{work_root(spark)}/parts-{uuid.uuid4().hex}", parts)
    rows = read_parts(spark, path, history).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in rows))) == sorted(map(repr, map(tuple, history.collect())))
    assert {r.part for r in rows} <= set(range(parts))
    for column in ("customer_id", "effective_date"):
        spans = [(min(v), max(v)) for v in ([r[column] for r in rows if r.part == p] for p in {r.part for r in rows})]
        assert parts == 1 or all(sum(a <= v <= b for a, b in spans) < parts / 2 for v in {r[column] for r in rows})
    assert parts < 64 or max(sum(r.part == p for r in rows) for p in range(parts)) < 0.1 * len(rows)
    wanted = rows[7]
    for asked in ({"key_value": wanted.customer_id}, {"day": wanted.effective_date},
                  {"key_value": wanted.customer_id, "day": wanted.effective_date}):
        found = look_up(spark, path, history, **asked)
        same = [r for r in rows if asked.get("key_value") in (None, r.customer_id)
                and asked.get("day") in (None, r.effective_date)]
        assert sorted(map(repr, found.collect())) == sorted(map(repr, same))
        read = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
        assert parts == 1 or len(read) < parts / 2
    with pytest.raises(FileExistsError):
        write_in_parts(history, path, parts)


def test_missing_values_and_empty_tables(spark):
    rows = [(None, None, 1), ("a", None, 2), (None, dt.date(2025, 1, 1), 3), ("b", dt.date(2025, 1, 2), 4)]
    df = spark.createDataFrame(rows, "customer_id string, effective_date date, n int")
    for table in (df, df.limit(0)):
        path = write_in_parts(table, f"{work_root(spark)}/parts-{uuid.uuid4().hex}", 4)
        assert read_parts(spark, path, table).drop("part").exceptAll(table).count() == 0
        assert read_parts(spark, path, table).count() == table.count()


def test_active_buyers_are_close_to_exact_counts(spark, sf0001):
    purchases = {(r.purchased_at.date(), r.customer_id) for r in
                 read_table(spark, sf0001, "purchases").select("purchased_at", "customer_id").distinct().collect()}
    first, last = min(d for d, _ in purchases), max(d for d, _ in purchases)
    got = {(r.day, r.period_days): r.buyers for r in facts.active_buyers_any_period(spark, sf0001).collect()}
    assert len(got) == 3 * ((last - first).days + 1)
    for (day, period), buyers in got.items():
        exact = len({c for d, c in purchases if c is not None and day - dt.timedelta(period) < d <= day})
        assert abs(buyers - exact) <= max(1, 0.05 * exact)


def test_stored_history_keeps_its_columns(spark, sf0001):
    assert histories.history_lookup_store(spark, sf0001).columns == [*HISTORY_COLUMNS, "part"]
