"""Salting and skew jobs over the purchase fact and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import skew as sk
from dimflow.session import new_folder
from dimflow.sources.storage import write_new
from dimflow.sources.tables import read_table

HOT_CUSTOMER = "C007"


def _purchases(spark, base_dir):
    return read_table(spark, base_dir, "purchases")


def _dim(spark, base_dir):
    return read_table(spark, base_dir, "customer_dim")


def salt_customers_by_segment(spark: SparkSession, base_dir: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """Customers with a key-based salt on segment.

    Rows per segment and per (segment, salt) are written to ``out_dir`` (default: a new
    shared folder) as ``rows_per_segment`` and ``rows_per_segment_and_salt``.
    """
    out = out_dir or new_folder(spark, "salt_customers_by_segment")
    salted = sk.salt_by_key(_dim(spark, base_dir), "segment", n)
    write_new(sk.key_distribution(salted, "segment"), f"{out}/rows_per_segment")
    write_new(sk.salt_distribution(salted, "segment"), f"{out}/rows_per_segment_and_salt")
    return salted


def salt_by_key(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Every purchase with a salt fixed by its customer key."""
    return sk.salt_by_key(_purchases(spark, base_dir), "customer_id", n)


def salt_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Every purchase with a salt from its purchase id, spreading each customer over all buckets."""
    return sk.salt_rows(_purchases(spark, base_dir), "purchase_id", n)


def salted_purchase_store(spark: SparkSession, base_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Purchases stored by customer and salt, so that a hot buyer is spread over many files.

    Writes ``purchases`` and ``rows_per_salt`` to ``out_dir`` (default: a new shared folder) and
    returns the stored rows.  Adaptive execution splits a customer and salt too large for one task.
    """
    out = out_dir or new_folder(spark, "salted_purchase_store")
    salted = sk.salt_rows(_purchases(spark, base_dir), "purchase_id", n).hint("rebalance", "customer_id", "salt")
    write_new(salted.sortWithinPartitions("customer_id", "salt"), f"{out}/purchases")
    stored = spark.read.schema(salted.schema).parquet(f"{out}/purchases")
    write_new(sk.key_distribution(stored, "salt"), f"{out}/rows_per_salt")
    return stored


def key_lookup(spark: SparkSession, base_dir: str, value: str = HOT_CUSTOMER) -> DataFrame:
    """All purchases of one customer."""
    return sk.key_lookup(_purchases(spark, base_dir), "customer_id", value)


def salted_lookup(spark: SparkSession, base_dir: str, value: str = HOT_CUSTOMER, n: int = 10) -> DataFrame:
    """All purchases of one customer in the key-salted table, searching every salt."""
    salted = sk.salt_by_key(_purchases(spark, base_dir), "customer_id", n)
    return sk.salted_lookup(salted, "customer_id", value, n)


def cosalted_join(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Purchases joined to customers on (key, key-salt)."""
    return sk.cosalted_join(_purchases(spark, base_dir), _dim(spark, base_dir), "customer_id", n)


def skew_join(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Inner join of purchases to customers with hot customers split over ``n`` tasks."""
    return sk.skew_join(_purchases(spark, base_dir), _dim(spark, base_dir), "customer_id", "purchase_id", n)


def skew_join_left(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Left join of purchases to customers with hot customers split over ``n`` tasks."""
    return sk.skew_join(_purchases(spark, base_dir), _dim(spark, base_dir), "customer_id", "purchase_id", n,
                        how="left")


def key_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per customer."""
    return sk.key_distribution(_purchases(spark, base_dir), "customer_id")


def salt_distribution(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Customers per segment and segment salt."""
    return sk.salt_distribution(sk.salt_by_key(_dim(spark, base_dir), "segment", n), "segment")


def hot_keys(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least one percent of purchases."""
    return sk.hot_keys(_purchases(spark, base_dir), "customer_id", min_share)


def salt_bucket_plan(spark: SparkSession, base_dir: str, target_tasks: int = 200) -> DataFrame:
    """Salt buckets each hot customer needs to keep join tasks under ``N / target_tasks`` rows."""
    return sk.salt_bucket_plan(_purchases(spark, base_dir), "customer_id", target_tasks)


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct purchases and spend per (customer, currency), hot customers spread by purchase id."""
    return sk.distinct_totals(_purchases(spark, base_dir), ["customer_id", "currency"], "purchase_id",
                              "amount_cents", count_name="purchases").withColumn(
        "amount_cents", F.col("amount_cents").cast("bigint"))


# Reference SQL (DuckDB) over the tables registered as views under their own names.
PURCHASES_OF_ONE_CUSTOMER_SQL = "SELECT * FROM purchases WHERE customer_id = 'C007'"

PURCHASES_PER_CUSTOMER_SQL = "SELECT customer_id, count(*) AS count FROM purchases GROUP BY customer_id"

PURCHASES_JOINED_TO_CUSTOMERS_SQL = """
SELECT p.*, d.name, d.address, d.city, d.segment, d.credit_score, d.effective_date, d.is_current
FROM purchases p JOIN customer_dim d ON p.customer_id = d.customer_id
"""

PURCHASES_LEFT_JOINED_TO_CUSTOMERS_SQL = """
SELECT p.*, d.name, d.address, d.city, d.segment, d.credit_score, d.effective_date, d.is_current
FROM purchases p LEFT JOIN customer_dim d ON p.customer_id = d.customer_id
"""

CUSTOMERS_WITH_ONE_PERCENT_SQL = """
SELECT customer_id, count(*) AS count, count(*) / (SELECT count(*) FROM purchases) AS share
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM purchases)
"""

SALT_BUCKETS_PER_HOT_CUSTOMER_SQL = """
WITH t AS (SELECT ceil(count(*) / 200) AS cap FROM purchases),
c AS (SELECT customer_id, count(*) AS count FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, count, CAST(ceil(count / cap) AS INT) AS buckets FROM c, t WHERE ceil(count / cap) >= 2
"""

SPEND_PER_CUSTOMER_AND_CURRENCY_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT customer_id, currency, count(*) AS purchases, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM p GROUP BY customer_id, currency
"""
