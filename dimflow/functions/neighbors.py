"""The next (or previous) row of each row within its key, without one task per key.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task,
so a key holding a third of the data stalls the job.  Keys are counted first.  Those with
few rows take the plain window, which moves each row once.  For the others the window is
partitioned by key *and* a bucket that grows with the ordering (for history, the effective
day), so a hot key is spread over many tasks.  Only the last row of each bucket needs the
first row of the key's next bucket; that comes from a per-(key, bucket) aggregate, which has
one row per bucket, joined back to those boundary rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.copies import repeat_rows
from dimflow.functions.ordering import last_non_null


LARGE_KEY = 100_000  # rows of one key that a single task reads in order without delay


def large_keys(df: DataFrame, keys: Sequence[str], most: int = LARGE_KEY) -> DataFrame | None:
    """The keys with more than ``most`` rows, or None if there are none.

    The keys are counted at once, by a job that reads only them, and the large ones are listed: there is at most
    one for every ``most`` rows.
    """
    names = [F.col(f"`{k}`") for k in keys]
    counts = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most).select(*names)
    found = counts.collect()
    return F.broadcast(df.sparkSession.createDataFrame(found, counts.schema)) if found else None


def split_by_keys(df: DataFrame, keys: Sequence[str], listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is not in ``listed``, rows whose key is).  Rows with a NULL key are in the first."""
    rest, own = (df.join(listed, list(keys), how).select(*[F.col(f"`{c}`") for c in df.columns])
                 for how in ("left_anti", "left_semi"))
    return rest, own


def split_large_keys(df: DataFrame, keys: Sequence[str], most: int = LARGE_KEY) -> tuple[DataFrame, DataFrame | None]:
    """(rows of keys with at most ``most`` rows, rows of all other keys or None if there are none).

    Rows with a NULL key are in the first.  The keys are counted at once, see :func:`large_keys`.
    """
    large = large_keys(df, keys, most)
    return (df, None) if large is None else split_by_keys(df, keys, large)


def neighbor(df: DataFrame, keys: Sequence[str], key_order: Column, bucket: Column, cols: Sequence[str],
             out: str = "next", direction: str = "next", copies: bool = False, large: int | None = LARGE_KEY) -> DataFrame:
    """Add struct column ``out`` holding ``cols`` of the adjacent row within ``keys``.

    ``key_order`` is a comparable struct giving the row order (see ``order_key``) and
    ``bucket`` must never decrease as ``key_order`` grows.  ``direction`` is ``"next"``
    or ``"prev"``.  ``out`` is NULL on the last (first) row of each key.  Keys must not be
    NULL.  ``key_order`` and ``bucket`` must refer to columns by name.

    Plan: keys with at most ``large`` rows are shuffled once, by key, for a plain window.  Larger
    ones are shuffled by (key, bucket) for the window.  The first row of each
    bucket (one per bucket) feeds a small per-key window that finds each bucket's
    successor, and a left join on (key, bucket) patches the bucket's last row; the large
    side of that join is already partitioned by (key, bucket), so only the small side moves.

    Identical rows share their key and bucket, so a large group of copies would still sit
    in one window.  With ``copies=True`` identical rows are first counted by an aggregate
    that combines on each map task; the lookup runs over distinct rows, and the copies are
    generated again spread over tasks.  Of ``m`` copies one gets the real neighbour and the
    others a copy of themselves, which is what ordering them one after another gives.
    This costs one more shuffle, of the distinct rows.  Tables with map columns cannot be
    grouped and take the plain path.

    With ``large=None`` no key may have many rows.  Nothing is counted then, and rows that are already
    divided by ``keys`` stay where they are.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    many = None
    if large is not None:
        df, many = split_large_keys(df, keys, large)
        # Dividing the rows before their order is worked out keeps it from being moved with them.
        df = df.repartition(*[F.col(k) for k in keys])
    rows = df.withColumn("_nb_ok", key_order)
    order = Window.partitionBy(*keys).orderBy(F.asc("_nb_ok") if direction == "next" else F.desc("_nb_ok"))
    plain = rows.withColumn(out, F.lead(F.struct(*[F.col(c) for c in cols])).over(order)).drop("_nb_ok")
    if many is None:
        return plain
    return plain.unionByName(neighbor_by_bucket(many, keys, key_order, bucket, cols, out, direction, copies))


def neighbor_by_bucket(df: DataFrame, keys: Sequence[str], key_order: Column, bucket: Column, cols: Sequence[str],
                       out: str, direction: str, copies: bool = False) -> DataFrame:
    """:func:`neighbor` for keys with many rows."""
    if copies and not any("map<" in f.dataType.simpleString() for f in df.schema.fields):
        counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copy_n"))
        linked = neighbor_by_bucket(counted, keys, key_order, bucket, cols, out, direction)
        copies_out = repeat_rows(linked, F.col("_copy_n"), by=keys, index="_copy_i")
        own = F.struct(*[F.col(c) for c in cols])
        return copies_out.withColumn(out, F.when(F.col("_copy_i") == 1, F.col(out)).otherwise(own)).drop(
            "_copy_n", "_copy_i")
    fwd = direction == "next"
    base = df.withColumn("_nb_ok", key_order).withColumn("_nb_bk", bucket)
    payload = F.struct(*[F.col(c) for c in cols])
    okc = F.col("_nb_ok")
    w = Window.partitionBy(*keys, "_nb_bk").orderBy(okc.asc() if fwd else okc.desc())
    marked = (base.withColumn(out, F.lead(payload).over(w))
              .withColumn("_nb_last", F.lead(F.lit(True)).over(w).isNull())
              .withColumn("_nb_first", F.lag(F.lit(True)).over(w).isNull()))

    bk = F.col("_nb_bk")
    w2 = Window.partitionBy(*keys).orderBy(bk.asc() if fwd else bk.desc())
    adjacent = (marked.where(F.col("_nb_first"))
                .select(*[F.col(k).alias(f"_nb_k_{i}") for i, k in enumerate(keys)], bk.alias("_nb_kb"),
                        F.lead(payload).over(w2).alias("_nb_adj")))
    cond = reduce(lambda a, b: a & b, [marked[k] == adjacent[f"_nb_k_{i}"] for i, k in enumerate(keys)],
                  marked["_nb_bk"] == adjacent["_nb_kb"])
    joined = marked.join(adjacent, cond, "left").withColumn(
        out, F.when(F.col("_nb_last"), F.col("_nb_adj")).otherwise(F.col(out)))
    return joined.select(*[c for c in marked.columns if not c.startswith("_nb_")])


def day_bucket(name: str) -> Column:
    """Bucket for orders led by a date column with NULLs first: the day, NULL as day one."""
    return F.coalesce(F.col(name), F.lit("0001-01-01").cast("date"))


def held_before(df: DataFrame, keys: Sequence[str], key_order: Column, bucket: Column, cols: Sequence[str],
                out: str = "held", few_rows: bool = False) -> DataFrame:
    """Add struct column ``out``: the last set value of each of ``cols`` among the key's earlier rows.

    ``key_order`` must be total; it and ``bucket`` are as in :func:`neighbor`, and the work is split the
    same way: a window within each (key, bucket), and one over a summary row per bucket.  If every key has
    ``few_rows``, each row is shuffled once instead, by key, for one plain window.
    """
    if few_rows:
        earlier = Window.partitionBy(*keys).orderBy("_hb_ok").rowsBetween(Window.unboundedPreceding, -1)
        held = F.struct(*[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in cols])
        rows = df.repartition(*[F.col(k) for k in keys]).withColumn("_hb_ok", key_order)
        return rows.withColumn(out, held).drop("_hb_ok")
    base = df.withColumn("_hb_ok", key_order).withColumn("_hb_bk", bucket)
    in_bucket = Window.partitionBy(*keys, "_hb_bk").orderBy("_hb_ok").rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(*keys).orderBy("_hb_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (base.groupBy(*keys, "_hb_bk").agg(*[last_non_null(c, F.col("_hb_ok")).alias(c) for c in cols])
               .select(*keys, "_hb_bk", *[F.last(c, ignorenulls=True).over(buckets).alias(f"_hb_{i}")
                                          for i, c in enumerate(cols)]))
    near = base.withColumns({f"_hb_n{i}": F.last(c, ignorenulls=True).over(in_bucket) for i, c in enumerate(cols)})
    held = F.struct(*[F.coalesce(f"_hb_n{i}", f"_hb_{i}").alias(c) for i, c in enumerate(cols)])
    return near.join(carried, [*keys, "_hb_bk"]).withColumn(out, held).select(*df.columns, out)
