"""Salting, hot-key detection and joins that split a hot key across tasks.

Two kinds of salt:

* :func:`salt_by_key` -- a bucket that depends only on the key (``abs(hash(key) % n)``).
  Equal keys share a bucket, so it lays data out by key but never splits a hot key.
* :func:`salt_rows` -- a bucket from a row identifier, which spreads one key's rows over
  all buckets.  :func:`skew_join` salts the few keys that are actually hot this way and
  replicates only those keys' rows on the other side, so the join's result is exactly the
  plain join's.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from dimflow.operators.common import any_null, check_keys, col, in_sample, qcol
from dimflow.session import work_root

BUCKET_SHARE = 0.001  # most of a table's rows that one bucket of a hot key may hold


def _check_n(n: int) -> int:
    if int(n) < 1:
        raise ValueError("the number of salt buckets must be at least 1")
    return int(n)


def salt_by_key(df: DataFrame, key: str, n: int = 10, salt_col: str = "salt") -> DataFrame:
    """Add (or replace) ``salt_col`` = ``abs(hash(key) % n)``: a bucket fixed by the key.

    ``hash`` is Spark's 32-bit Murmur3 with seed 42 (a NULL key hashes to 42).  The
    remainder truncates toward zero, hence ``abs``; ``pmod`` would give other buckets for
    negative hashes.  No rows move.
    """
    n = _check_n(n)
    return df.withColumn(salt_col, F.abs(F.hash(col(key)) % F.lit(n)).cast("int"))


def salt_rows(df: DataFrame, row_id: str | Sequence[str], n: int = 10, salt_col: str = "salt",
              spread_by: str | None = None) -> DataFrame:
    """Add ``salt_col`` = ``pmod(hash(row_id), n)``, spreading any key's rows over ``n`` buckets.

    With ``spread_by``, rows are also moved: those of one value of that column and one salt share a
    partition, so a hot key lies in up to ``n`` partitions.
    """
    n = _check_n(n)
    ids = [row_id] if isinstance(row_id, str) else list(row_id)
    salted = df.withColumn(salt_col, F.pmod(F.hash(*[col(c) for c in ids]), F.lit(n)).cast("int"))
    return salted.repartition(col(spread_by), col(salt_col)) if spread_by else salted


def key_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly (a filter pushed to the scan)."""
    return df.where(col(key) == F.lit(value))


def salted_lookup(df: DataFrame, key: str, value, n: int, salt_col: str = "salt") -> DataFrame:
    """Find ``value`` in a table salted by key, searching every bucket with one filter."""
    n = _check_n(n)
    return df.where((col(key) == F.lit(value)) & col(salt_col).between(0, n - 1))


def cosalted_join(left: DataFrame, right: DataFrame, key: str, n: int = 10, salt_col: str = "salt") -> DataFrame:
    """Salt both sides by key and join on (key, salt): the plain inner join plus the salt.

    Keys of different types hash differently, so both are cast to string first when
    their types differ.  Columns: ``left``'s, then ``right``'s non-key ones, then the salt.
    """
    lt, rt = left.schema[key].dataType, right.schema[key].dataType
    if lt != rt:
        left = left.withColumn(key, col(key).cast(StringType()))
        right = right.withColumn(key, col(key).cast(StringType()))
    ls = salt_by_key(left, key, n, salt_col)
    rs = salt_by_key(right.drop(salt_col) if salt_col in right.columns else right, key, n, salt_col)
    j = ls.alias("l").join(rs.alias("r"), [key, salt_col], "inner")
    rest = [c for c in right.columns if c not in (key, salt_col)]
    return j.select(*[qcol("l", c).alias(c) if c not in (key, salt_col) else col(c) for c in left.columns
                      if c != salt_col],
                    *[qcol("r", c).alias(c) for c in rest], col(salt_col))


def key_distribution(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows per key (NULL is one group), to find skew."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*[col(k) for k in keys]).count()


def salt_distribution(df: DataFrame, key: str, salt_col: str = "salt") -> DataFrame:
    """Rows per (key, salt), ordered by both (NULLs first)."""
    return (df.groupBy(col(key), col(salt_col)).count()
            .orderBy(col(key).asc_nulls_first(), col(salt_col).asc_nulls_first()))


def _row_count(df: DataFrame) -> int:
    return int(df.count())


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, total: int | None = None) -> DataFrame:
    """Non-NULL keys holding at least ``min_share`` of all rows: key, count, share.

    The total is one scalar job; the result has at most ``1 / min_share`` rows.
    """
    n = _row_count(df) if total is None else total
    counts = df.where(col(key).isNotNull()).groupBy(col(key)).count()
    return (counts.where(F.col("count") >= F.lit(min_share * n))
            .withColumn("share", F.col("count") / F.lit(float(n) if n else float("nan"))))


def salt_bucket_plan(df: DataFrame, key: str, target_tasks: int = 200, total: int | None = None) -> DataFrame:
    """Buckets each hot key needs so no bucket holds more than ``ceil(N / target_tasks)`` rows.

    Only keys needing two or more buckets are listed (at most ``target_tasks`` keys).
    """
    n = _row_count(df) if total is None else total
    cap = max(1, math.ceil(n / target_tasks))
    counts = df.where(col(key).isNotNull()).groupBy(col(key)).count()
    return (counts.withColumn("buckets", F.ceil(F.col("count") / F.lit(cap)).cast("int"))
            .where(F.col("buckets") >= 2))


def sample_hot_keys(df: DataFrame, keys: Sequence[str], row_id: Sequence[str], min_share: float = 0.01,
                    fraction: float = 0.01, seed: int = 17, min_rows: int = 20000) -> list[tuple]:
    """Keys whose share of a row sample is at least ``min_share``, as tuples of the key columns and the share.

    At most ``1 / min_share`` keys can qualify, so the list is small whatever the data
    size; it is returned to the driver and used as a broadcast constant.
    """
    n = _row_count(df)
    if n == 0:
        return []
    sample = df.where(in_sample(row_id, min(1.0, max(fraction, min_rows / n)), seed) & ~any_null(keys))
    work_root(df.sparkSession)
    counts = sample.groupBy(*[col(k) for k in keys]).count().checkpoint(eager=True)
    sampled = counts.agg(F.sum("count")).first()[0] or 0
    hot = counts.where(F.col("count") >= F.lit(min_share * sampled)).collect()
    return [(*[r[k] for k in keys], r["count"] / sampled) for r in hot]


def skew_join(big: DataFrame, other: DataFrame, keys: str | Sequence[str], row_id: str | Sequence[str],
              n: int = 10, how: str = "inner", hot: Sequence[tuple] | None = None,
              min_share: float = 0.01) -> DataFrame:
    """Join ``big`` to ``other`` on ``keys`` with each hot key split over at least ``n`` tasks.

    A hot key (from ``hot``, or found by :func:`sample_hot_keys`) gets more buckets the larger its
    share, so that none holds more than ``BUCKET_SHARE`` of ``big``.  Its rows in ``big`` draw a bucket
    from the row id alone, so a repeated task deals them the same way; ``other``'s rows of
    the key are replicated once per bucket, and all other rows get bucket 0.  Each ``big`` row
    meets exactly one copy of its matches, so the result equals the plain join as a multiset
    for every ``n`` (no salt column is output).
    ``how`` may be inner, left, left_semi or left_anti; right and full joins would repeat
    unmatched replicas and are rejected.  Columns: ``big``'s, then ``other``'s non-key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    check_keys(big, keys)
    check_keys(other, keys)
    n = _check_n(n)
    aliases = {"inner": "inner", "left": "left", "left_outer": "left", "leftouter": "left",
               "left_semi": "left_semi", "semi": "left_semi", "leftsemi": "left_semi",
               "left_anti": "left_anti", "anti": "left_anti", "leftanti": "left_anti"}
    if how.lower() not in aliases:
        raise ValueError(f"skew_join supports inner, left, left_semi and left_anti joins, not {how!r}")
    how = aliases[how.lower()]
    ids = [row_id] if isinstance(row_id, str) else list(row_id)
    if hot is None:
        found = sample_hot_keys(big, keys, ids, min_share=min_share)
        hot = [(*r[:-1], max(n, math.ceil(r[-1] / BUCKET_SHARE))) for r in found] if n > 1 else []
    else:
        hot = [(*h, n) for h in hot]
    spark: SparkSession = big.sparkSession
    salt = "_skew_salt"
    if hot and n > 1:
        hot_df = F.broadcast(spark.createDataFrame(
            hot, ", ".join([f"`{k}` {big.schema[k].dataType.simpleString()}" for k in keys]) + ", _buckets int"))
        buckets = F.coalesce("_buckets", F.lit(1))
        b = (big.join(hot_df, keys, "left")
             .withColumn(salt, F.pmod(F.hash(*[col(c) for c in ids]), buckets).cast("int")).drop("_buckets"))
        o = (other.join(hot_df, keys, "left")
             .withColumn(salt, F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets"))
    else:
        b = big.withColumn(salt, F.lit(0))
        o = other.withColumn(salt, F.lit(0))
    j = b.alias("b").join(o.alias("o"), [*keys, salt], how)
    left_cols = [qcol("b", c).alias(c) if c not in keys else col(c) for c in big.columns]
    if how in ("left_semi", "left_anti"):
        return j.select(*[col(c) for c in big.columns])
    rest = [c for c in other.columns if c not in keys]
    return j.select(*left_cols, *[qcol("o", c).alias(c) for c in rest])


def distinct_totals(df: DataFrame, group_cols: Sequence[str], id_col: str, value_col: str,
                    count_name: str = "count", sum_name: str | None = None) -> DataFrame:
    """Per group: number of distinct ``id_col`` and the sum of ``value_col`` over distinct ids.

    Rows repeating an id must be identical copies.  The first aggregate groups by
    (group, id), which shuffles on the id and so spreads a hot group over every task; the
    second combines partial counts and sums per group on each map task first.  The result
    equals the plain grouping over de-duplicated rows.
    """
    sum_name = sum_name or value_col
    per_id = (df.groupBy(*[col(c) for c in group_cols], col(id_col))
              .agg(F.first(col(value_col), ignorenulls=True).alias("_v")))
    return per_id.groupBy(*[col(c) for c in group_cols]).agg(
        F.count(F.lit(1)).alias(count_name), F.sum("_v").alias(sum_name))
