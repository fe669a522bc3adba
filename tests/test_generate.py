"""Generated sample data is repeatable, partition-independent and within its ranges."""

import duckdb

from dimflow.sources import generate as g


def test_customers_repeatable_and_in_range(spark):
    a = g.gen_customers(spark, 1200, seed=7, run_date="2024-06-30")
    b = g.gen_customers(spark, 1200, seed=7, run_date="2024-06-30").repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert [r.customer_id for r in rows[:2]] == ["C001", "C002"] and rows[-1].customer_id == "C1200"
    assert all(580 <= r.credit_score <= 850 and r.city in g.CITIES and r.segment in g.SEGMENTS for r in rows)
    assert {r.segment for r in rows} == set(g.SEGMENTS)


def test_draw_matches_duckdb(spark):
    got = {r[0]: r[1] for r in spark.range(1, 300).select("id", g.draw(42, "address", 9999).alias("d")).collect()}
    con = duckdb.connect()
    want = dict(con.execute("SELECT i, ('0x' || substr(md5('42:address:' || i), 1, 8))::BIGINT % 9999 "
                            "FROM range(1, 300) t(i)").fetchall())
    assert got == want


def test_updates_shape(spark):
    u = g.gen_updates(spark, 500, key_space=50, seed=3, run_date="2024-07-01").collect()
    assert len(u) == 500 and len({r.seq for r in u}) == 500
    assert all(1 <= int(r.customer_id[1:]) <= 50 for r in u)
    assert {r.segment for r in u} <= set(g.UPDATE_SEGMENTS) and {r.city for r in u} <= set(g.UPDATE_CITIES)
