"""The key-and-day split neighbour lookup equals a plain window lead/lag."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window, functions as F

from dimflow.functions.neighbors import day_bucket, neighbor
from dimflow.functions.ordering import order_key


def test_neighbor_matches_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rnd.randint(0, 40)}"
        day = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((key, day, i, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "k string, d date, s long, v int")
    ok = order_key(df, ["d", "s"])
    for direction, fn, large in (("next", F.lead, 1000), ("prev", F.lag, 1000), ("next", F.lead, 1), ("prev", F.lag, 10_000)):
        got = neighbor(df, ["k"], ok, day_bucket("d"), ["s", "v"], out="nb", direction=direction, large=large)
        got = {(r["s"]): (r["nb"]["s"] if r["nb"] else None) for r in got.collect()}
        w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), "s")
        want = {r["s"]: r["n"] for r in df.select("s", fn("s").over(w).alias("n")).collect()}
        assert got == want


def test_neighbor_over_copies_matches_window(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        key = f"k{rnd.randint(0, 5)}"
        day = None if rnd.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 9))
        rows.append((key, day, rnd.randint(0, 3)))
    # One row repeated many times, and a few repeated twice: groups of identical copies.
    rows += [("hot", dt.date(2024, 1, 5), 1)] * 250 + [("hot", dt.date(2024, 1, 6), 2)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    ok = order_key(df, ["d", "v"])
    for direction, fn, large in (("next", F.lead, 100), ("prev", F.lag, 100), ("next", F.lead, 1), ("prev", F.lag, 1000)):
        got = neighbor(df, ["k"], ok, day_bucket("d"), ["d", "v"], out="nb", direction=direction, copies=True, large=large)
        got = Counter((r["k"], r["d"], r["v"], None if r["nb"] is None else (r["nb"]["d"], r["nb"]["v"]))
                      for r in got.collect())
        w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), "v")
        nb = fn(F.struct("d", "v")).over(w)
        want = Counter((r["k"], r["d"], r["v"], None if r["nb"] is None else (r["nb"]["d"], r["nb"]["v"]))
                       for r in df.select("k", "d", "v", nb.alias("nb")).collect())
        assert got == want
