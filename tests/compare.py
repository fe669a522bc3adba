"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["customer_dim", "customer_changes", "customer_history", "purchases", "city_regions",
          "customer", "orders", "nation"]


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df, con, sql, ordered=False):
    got = norm_rows(df.collect())
    want = norm_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert got == want
    else:
        diff_g = Counter(got) - Counter(want)
        diff_w = Counter(want) - Counter(got)
        assert not diff_g and not diff_w, (f"{sum(diff_g.values())} rows differ; "
                                           f"got e.g. {list(diff_g)[:3]} want e.g. {list(diff_w)[:3]}")
