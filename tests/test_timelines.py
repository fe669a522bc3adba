"""History on two timelines and disagreements between histories, against day-by-day models."""

import datetime as dt
import itertools
import random

from dimflow.operators.timelines import as_known, disagreements, two_timelines
from dimflow.sources.ingest import clean_changes
from dimflow.sources.tables import ATTRIBUTES, read_table

ATTRS = ["city", "segment"]
HISTORY = "customer_id string, city string, segment string, effective_date date, end_date date"
CHANGES = "customer_id string, city string, segment string, effective_date date, seq long, loaded_at timestamp_ntz"


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def made_up(seed):
    """Small random histories and changes, several of them on one day."""
    rng = random.Random(seed)
    value = lambda: rng.choice(["a", "b", None])
    history = [(f"C{rng.randrange(6)}", value(), value(), day(rng.randrange(12)), rng.choice([None, day(20)]))
               for _ in range(25)]
    changes = [(f"C{rng.randrange(8)}", value(), value(), rng.choice([None, *map(day, range(12))]), seq,
                dt.datetime.combine(day(rng.randrange(8)), dt.time(rng.randrange(24)))) for seq in range(60)]
    return history, changes


def last_stored(history, customer, n):
    rows = [h for h in history if h[0] == customer and h[3] == n]
    low = lambda v: (v is not None, v or "")
    return max(rows, key=lambda h: (h[4] is None, h[4] or n, low(h[1]), low(h[2])))[1:3] if rows else None


def test_one_version_for_any_two_days(spark):
    for seed in range(2):
        history, changes = made_up(seed)
        got = two_timelines(spark.createDataFrame(history, HISTORY), spark.createDataFrame(changes, CHANGES), ATTRS)
        rows = got.collect()
        for known_on, valid_on in itertools.product(range(-1, 9), range(13)):
            known_on, valid_on, want = day(known_on), day(valid_on), []
            for customer in sorted({r[0] for r in history + changes}):
                known = [c for c in changes if c[0] == customer and c[3] and c[5].date() <= known_on]
                dates = {c[3] for c in known} | {h[3] for h in history if h[0] == customer}
                at = max((d for d in dates if d <= valid_on), default=None)
                if at:
                    same = [c for c in known if c[3] == at]
                    values = max(same, key=lambda c: c[4])[1:3] if same else last_stored(history, customer, at)
                    want.append((customer, *values, at, min((d for d in dates if d > at), default=None)))
            assert sorted(tuple(r)[:5] for r in rows if r.valid_from <= valid_on and (not r.valid_to or valid_on < r.valid_to)
                          and (not r.known_from or r.known_from <= known_on)
                          and (not r.known_to or known_on < r.known_to)) == want
        keys = [(r.customer_id, r.valid_from, r.known_from) for r in rows]
        assert len(set(keys)) == len(keys)
        assert as_known(got, day(5), day(3)).count() == sum(
            r.valid_from <= day(5) and (not r.valid_to or day(5) < r.valid_to)
            and (not r.known_from or r.known_from <= day(3)) and (not r.known_to or day(3) < r.known_to) for r in rows)


def test_disagreements_match_a_comparison_of_every_day(spark):
    history, changes = made_up(5)
    got = disagreements(spark.createDataFrame(history, HISTORY), spark.createDataFrame(changes, CHANGES), ATTRS)
    want = []
    for customer, (i, attribute) in itertools.product(sorted({r[0] for r in changes}), enumerate(ATTRS)):
        days = []
        for n in map(day, range(13)):
            at = max((h[3] for h in history if h[0] == customer and h[3] <= n), default=None)
            fed = [c for c in changes if c[0] == customer and c[3] and c[3] <= n and c[1 + i] is not None]
            days.append((last_stored(history, customer, at)[i] if at else None,
                         max(fed, key=lambda c: (c[3], c[4]))[1 + i] if fed else None))
        start = 0
        for values, run in itertools.groupby(days):
            end = start + len(list(run))
            if values[1] is not None and values[0] != values[1]:
                want.append((customer, attribute, day(start), day(end) if end < 13 else None, *values))
            start = end
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 10


def test_disagreements_are_found_before_attributes_become_rows(spark, sf0001):
    got = disagreements(read_table(spark, sf0001, "customer_history"),
                        clean_changes(read_table(spark, sf0001, "customer_changes")), ATTRIBUTES)
    windows = [line for line in got._jdf.queryExecution().sparkPlan().toString().splitlines() if "Window [" in line]
    assert windows and not any("attribute" in line for line in windows)
