"""Snapshots stored with digests of their key ranges, so that two of them can be compared without reading both.

A range holds the keys that are alike but for their last characters: customers registered one after another.
Ranges with equal digests hold the same rows and are left unread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimflow.operators.history import snapshot_diff
from dimflow.sources.storage import write_new

RANGE = "key_range"


def _range_of(key: Column, width: int) -> Column:
    # The leading letter keeps short keys from having an empty folder name.
    return F.concat(F.lit("k"), F.substring(key, F.lit(1), F.greatest(F.length(key) - width, F.lit(0))))


def _digest(columns: Sequence[str], seed: int) -> Column:
    """Sum of the rows' hashes, which does not depend on their order.  Nulls are hashed by their place."""
    values = [F.col(c) for c in columns]
    return F.sum(F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values]).cast("decimal(20,0)"))


def write_with_digests(df: DataFrame, path: str, width: int = 3, key: str = "customer_id") -> str:
    """Store a snapshot under ``path`` by ranges of up to 10^``width`` numbered keys, with an index of digests.

    Refuses an existing folder.  Rows without a key are left out.  Choose ``width`` so that a range fills a file.
    """
    spark = df.sparkSession
    rows = df.where(F.col(key).isNotNull()).withColumn(RANGE, _range_of(F.col(key), width))
    write_new(rows, f"{path}/rows", [RANGE])
    index = spark.read.schema(rows.schema).parquet(f"{path}/rows").groupBy(RANGE).agg(
        F.count(F.lit(1)).alias("rows"), _digest(df.columns, 1).alias("first"), _digest(df.columns, 2).alias("second"))
    write_new(index, f"{path}/index")
    return path


def differing_ranges(spark: SparkSession, old: str, new: str) -> list[str]:
    """Key ranges whose rows differ between two stored snapshots, those that only one of them has included."""
    o, n = (spark.read.parquet(f"{path}/index").select(RANGE, F.struct("rows", "first", "second").alias(name))
            for path, name in ((old, "o"), (new, "n")))
    return [r[0] for r in o.join(n, RANGE, "full").where(~F.col("o").eqNullSafe(F.col("n"))).select(RANGE).collect()]


def compare_snapshots(spark: SparkSession, old: str, new: str, like: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots stored with the same range width.

    ``like`` has the snapshots' columns.  Only the ranges that differ are read; the driver holds their names,
    at most one for each folder.
    """
    ranges = differing_ranges(spark, old, new)
    schema = like.withColumn(RANGE, F.lit("")).schema
    before, after = (spark.read.schema(schema).parquet(f"{path}/rows").where(F.col(RANGE).isin(ranges))
                     for path in (old, new))
    return snapshot_diff(before, after, [key], [c for c in like.columns if c != key])
