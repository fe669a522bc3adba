"""Reports joining the purchase fact, the change feed and the dimension.

The purchase fact is the large, skewed table.  Reports that group by a dimension
attribute first reduce the fact to one row per (customer, grouping value) -- counting
distinct purchases -- and only then join the dimension, so the join moves a per-customer
summary instead of the fact, and a hot customer is split by purchase id in the first step.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, functions as F

from dimflow.operators.common import col
from dimflow.operators.skew import distinct_totals

ATTRS = ("name", "address", "city", "segment", "credit_score")


def norm_text(c: Column) -> Column:
    """Trim surrounding blanks and upper-case, so 'Gold ', 'GOLD' and 'Gold' group together."""
    return F.upper(F.trim(c))


def dedupe(df: DataFrame, id_col: str) -> DataFrame:
    """One row per ``id_col``; rows repeating an id are identical copies."""
    return df.dropDuplicates([id_col])


def revenue_by_attribute(purchases: DataFrame, dim: DataFrame, attribute: Column, name: str,
                         lookup: DataFrame | None = None, lookup_on: str | None = None,
                         lookup_value: str | None = None) -> DataFrame:
    """Purchases and spend per (customer attribute, normalised currency).

    Each distinct purchase takes its buyer's ``attribute`` from ``dim`` (NULL when the buyer
    is unknown), optionally mapped through ``lookup`` (``lookup_on`` -> ``lookup_value``).
    """
    p = purchases.withColumn("currency", norm_text(F.col("currency")))
    per_buyer = distinct_totals(p, ["customer_id", "currency"], "purchase_id", "amount_cents",
                                count_name="purchases", sum_name="amount_cents")
    attrs = dim.select(col("customer_id"), attribute.alias(name))
    j = per_buyer.join(attrs, "customer_id", "left")
    if lookup is not None:
        j = j.join(lookup.select(col(lookup_on).alias(name), col(lookup_value).alias("_lv")), name, "left") \
             .drop(name).withColumnRenamed("_lv", name)
    return j.groupBy(name, "currency").agg(F.sum("purchases").cast("bigint").alias("purchases"),
                                          F.sum("amount_cents").cast("bigint").alias("amount_cents"))


def orphan_purchases(purchases: DataFrame, dim: DataFrame) -> DataFrame:
    """Per buyer missing from ``dim`` (NULL is one group): distinct purchases, first and last time."""
    per_buyer = purchases.groupBy("customer_id").agg(
        F.countDistinct("purchase_id").alias("purchases"),
        F.min("purchased_at").alias("first_purchased_at"),
        F.max("purchased_at").alias("last_purchased_at"))
    return per_buyer.join(dim.select("customer_id"), "customer_id", "left_anti")


def customer_overview(dim: DataFrame, history: DataFrame, changes: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per dimension row: segment, stored versions, distinct change rows, purchases, last purchase."""
    versions = history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    chg = changes.groupBy("customer_id").agg(F.countDistinct("seq").alias("changes"))
    buys = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("purchase_id").alias("purchases"), F.max("purchased_at").alias("last_purchased_at"))
    out = (dim.select("customer_id", "segment").join(versions, "customer_id", "left")
           .join(chg, "customer_id", "left").join(buys, "customer_id", "left"))
    return out.select("customer_id", "segment",
                      F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
                      F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
                      F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
                      "last_purchased_at")


def attribute_change_counts(dim: DataFrame, changes: DataFrame, attrs=ATTRS, batch_col: str = "batch_id") -> DataFrame:
    """Per (batch, attribute): change rows whose set value differs from the stored one.

    Every batch in ``changes`` gets a row per attribute, zeros included.  Rows of keys not
    in ``dim`` change nothing.  Identical change rows (replays) are first counted per
    (batch, key, values) with an aggregate that combines on each map task, so the join to
    the dimension moves one row per distinct change instead of every copy.
    """
    stored = dim.select("customer_id", *[col(a).alias(f"_d_{a}") for a in attrs], F.lit(True).alias("_in"))
    distinct = changes.groupBy(col(batch_col), col("customer_id"), *[col(a) for a in attrs]).agg(
        F.count(F.lit(1)).alias("_rows"))
    j = distinct.join(stored, "customer_id", "left")
    flags = [F.sum(F.when(F.col("_in").isNotNull() & col(a).isNotNull() & ~col(a).eqNullSafe(F.col(f"_d_{a}")),
                          F.col("_rows")).otherwise(0)).cast("bigint").alias(a) for a in attrs]
    per_batch = j.groupBy(batch_col).agg(*flags)
    pairs = ", ".join(f"'{a}', `{a}`" for a in attrs)
    return per_batch.selectExpr(batch_col, f"stack({len(attrs)}, {pairs}) as (attribute, changes)")


def late_changes(changes: DataFrame, late_days: int = 7, batch_col: str = "batch_id") -> DataFrame:
    """Per batch: rows, rows loaded more than ``late_days`` after their effective date, worst delay."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("effective_date"))
    return changes.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"))


def duplicate_ids(df: DataFrame, id_col: str, name: str = "copies") -> DataFrame:
    """Ids delivered more than once, with their number of rows."""
    return df.groupBy(col(id_col)).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def transitions(dim3: DataFrame, tracked: str = "segment", change_col: str = "change_date") -> DataFrame:
    """Keys per last move (previous value -> current value) in a Type 3 dimension."""
    prev = f"previous_{tracked}"
    return (dim3.where(col(change_col).isNotNull()).groupBy(col(prev), col(tracked))
            .agg(F.count(F.lit(1)).alias("customers")))


def valid_key(c: Column) -> Column:
    """True for keys that are an upper-case C and three or more ASCII digits, nothing else."""
    return F.coalesce(c.rlike(r"\AC[0-9]{3,}\z"), F.lit(False))
