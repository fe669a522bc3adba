"""Approximate jobs: bounded-memory summaries of the purchase fact and the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import reports as rp, sketches as sk
from dimflow.sources.tables import read_table


def approx_hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heaviest buyers in one pass, counts at most 0.1% of all rows too high."""
    return sk.heavy_hitters(read_table(spark, base_dir, "purchases"), "customer_id", 0.01, 0.001)


def approx_distinct_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buyers per purchase day."""
    p = read_table(spark, base_dir, "purchases").withColumn("day", F.to_date("purchased_at"))
    return sk.approx_distinct_by(p, ["day"], "customer_id", rsd=0.02, name="buyers")


def approx_credit_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 credit score per segment."""
    return sk.approx_quantiles(read_table(spark, base_dir, "customer_dim"), ["segment"], "credit_score",
                               [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50 and p95 purchase amount per normalised currency, refunds included."""
    p = rp.dedupe(read_table(spark, base_dir, "purchases"), "purchase_id")
    p = p.withColumn("currency", rp.norm_text(F.col("currency")))
    return sk.approx_quantiles(p, ["currency"], "amount_cents", [0.5, 0.95], ["p50", "p95"])


def sampled_key_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Biggest buyers' purchase shares estimated from a seeded row sample."""
    return sk.sampled_key_shares(read_table(spark, base_dir, "purchases"), "customer_id", "purchase_id")
