"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles and sampled shares."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from dimflow.operators.common import col, in_sample
from dimflow.session import work_root


def frequent_items(value: Column, min_share: float = 0.01, max_error: float = 0.001) -> Column:
    """Aggregate: values holding about ``min_share`` of rows or more, as structs of ``item`` and ``count``.

    A ``count`` is never below the true one and exceeds it by at most ``max_error`` of all rows.  The sketch behind it
    has a fixed size.  Rarer values and NULL may be listed too.
    """
    tracked = math.ceil(8 / max_error)  # the sketch's error is 3.5 / tracked of the rows, rounded up to a power of two
    return F.call_function("approx_top_k", value.cast("string"), F.lit(math.ceil(2 / min_share)), F.lit(tracked))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Keys holding about ``min_share`` of rows or more, with upper-bound counts, in one pass.

    A frequent-items sketch of fixed size is merged over all tasks.  A reported ``count`` is never
    below the true count and exceeds it by at most ``max_error`` of all rows, so every key with
    share ``>= min_share`` is reported and none below ``min_share - max_error``.
    Output: key, count, share.  NULL keys are counted in the total but never reported.
    """
    found = df.agg(frequent_items(col(key), min_share, max_error).alias("top"), F.count(F.lit(1)).alias("rows"))
    return (found.select("rows", F.explode("top").alias("t")).where(
        F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(min_share) * F.col("rows")))
        .select(F.col("t.item").alias(key), F.col("t.count").alias("count"),
                (F.col("t.count") / F.col("rows")).alias("share")))


def approx_distinct_by(df: DataFrame, group_cols: Sequence, value: str, rsd: float = 0.02,
                       name: str = "distinct") -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per group (NULLs not counted)."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(col(value), rsd).alias(name))


def approx_quantiles(df: DataFrame, group_cols: Sequence, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles per group: values present in the data within ``1/accuracy`` rank.

    NULL values are ignored; groups without a value are not output.
    """
    q = F.percentile_approx(col(value), list(probs), accuracy).alias("_q")
    out = df.where(col(value).isNotNull()).groupBy(*group_cols).agg(q)
    return out.select(*[c for c in out.columns if c != "_q"],
                      *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def sampled_key_shares(df: DataFrame, key: str, row_id: str, min_share: float = 0.02, fraction: float = 0.01,
                       min_rows: int = 20000, seed: int = 42) -> DataFrame:
    """Shares of the biggest keys estimated from a row sample.

    A seeded hash of ``row_id`` chooses the rows, so the sample does not depend on how files
    are split into tasks.

    The sample's expected size is ``max(fraction * N, min(N, min_rows))``; keys whose share
    of sampled rows is at least ``min_share`` are reported with ``est_share``.
    """
    n = int(df.count())
    if n == 0:
        return df.select(col(key), F.lit(0.0).alias("est_share")).where(F.lit(False))
    frac = min(1.0, max(fraction * n, min(n, min_rows)) / n)
    sample = df.where(in_sample([row_id], frac, seed)).select(col(key))
    work_root(df.sparkSession)
    counts = sample.groupBy(col(key)).count().checkpoint(eager=True)
    sampled = counts.agg(F.sum("count")).first()[0] or 0
    if not sampled:
        return counts.select(col(key), F.lit(0.0).alias("est_share")).where(F.lit(False))
    return (counts.where(col(key).isNotNull() & (F.col("count") >= F.lit(min_share * sampled)))
            .select(col(key), (F.col("count") / F.lit(float(sampled))).alias("est_share")))
