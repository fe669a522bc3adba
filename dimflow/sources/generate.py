"""Repeatable sample customer data generated on the cluster.

Rows come from ``spark.range`` and every random choice is a hash of
``<seed>:<column>:<row id>``, so output is identical for a seed whatever the number of
partitions or executors (``rand(seed)`` is not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Cities and segments of the sample customers; updates add two cities and one segment.
CITIES = ["New York", "Los Angeles", "Chicago", "Houston", "Phoenix", "Philadelphia", "San Antonio", "San Diego"]
UPDATE_CITIES = CITIES + ["Dallas", "Miami"]
SEGMENTS = ["Premium", "Standard", "Basic"]
UPDATE_SEGMENTS = SEGMENTS + ["Elite"]
# The attribute an update changes.
UPDATE_KINDS = ["name", "address", "city", "segment", "credit_score"]


def draw(seed: int, column: str, size: int, row: Column | None = None) -> Column:
    """Uniform integer in ``[0, size)`` from the MD5 of ``<seed>:<column>:<row id>``."""
    row = F.col("id") if row is None else row
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), row.cast("string"))), 1, 8),
               16, 10).cast("bigint")
    return F.pmod(h, F.lit(size))


def _pick(values: list[str], seed: int, column: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, column, len(values)) + 1).cast("int"))


def _today(run_date) -> Column:
    return F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")


def gen_customers(spark: SparkSession, n: int = 100, seed: int = 42, run_date=None) -> DataFrame:
    """``n`` current customers ``C001``... with random address, city, segment, score and start date."""
    ids = spark.range(1, n + 1)
    return ids.select(
        F.format_string("C%03d", F.col("id")).alias("customer_id"),
        F.format_string("Customer %d", F.col("id")).alias("name"),
        F.format_string("%d Main St", draw(seed, "address", 9999) + 1).alias("address"),
        _pick(CITIES, seed, "city").alias("city"),
        _pick(SEGMENTS, seed, "segment").alias("segment"),
        (draw(seed, "credit_score", 271) + 580).cast("int").alias("credit_score"),
        F.date_sub(_today(run_date), (draw(seed, "age", 336) + 30).cast("int")).alias("effective_date"),
        F.lit(True).alias("is_current"))


def gen_updates(spark: SparkSession, n: int = 30, key_space: int = 100, seed: int = 42, run_date=None) -> DataFrame:
    """``n`` full-row updates of customers drawn with replacement from ``C001`` to the key space.

    Each update changes one kind of attribute (name, address, city, segment or score);
    all share the run date, so ``seq`` (the row number) orders them.
    """
    ids = spark.range(1, n + 1)
    cust = draw(seed, "customer", key_space) + 1
    kind = _pick(UPDATE_KINDS, seed, "kind")
    moved = kind.isin("address", "city")
    return ids.select(
        F.format_string("C%03d", cust).alias("customer_id"),
        F.when(kind == "name", F.format_string("Updated Customer %d", cust))
         .otherwise(F.format_string("Customer %d", cust)).alias("name"),
        F.when(moved, F.format_string("%d New Ave", draw(seed, "address", 9999) + 1))
         .otherwise(F.format_string("%d Main St", draw(seed, "address", 9999) + 1)).alias("address"),
        _pick(UPDATE_CITIES, seed, "city").alias("city"),
        _pick(UPDATE_SEGMENTS, seed, "segment").alias("segment"),
        (draw(seed, "credit_score", 271) + 580).cast("int").alias("credit_score"),
        _today(run_date).alias("effective_date"),
        F.lit(True).alias("is_current"),
        F.col("id").alias("seq"))
