"""Sessions, active buyers and stays in a segment, computed so that no customer's rows meet in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.neighbors import neighbor

_PURCHASES_PER_TASK = 250_000
_SKETCH_BITS = 14  # a sketch of at most 16 KB, with a standard error of 0.8 %


def purchase_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each buyer's purchases grouped into sessions with less than ``gap_minutes`` between neighbours.

    Rows that repeat a ``purchase_id`` count once; purchases without a buyer or a time are left out.

    Plan: sessions are built within each buyer's day first.  Only a day's first and last session can
    go on in a neighbouring day, so only those, two for each buyer and day, are put together
    in a window over the buyer.  Either step sorts its rows once and reads everything off in that order.
    The purchases are counted first and divided among as many tasks as they need, so that what a task sorts
    does not grow with the table.
    """
    tasks = max(1, math.ceil(purchases.count() / _PURCHASES_PER_TASK))
    rows = (purchases.where(F.col("customer_id").isNotNull() & F.col("purchased_at").isNotNull())
            .select("purchase_id", "customer_id", "purchased_at", "line_count")
            .repartition(tasks, "purchase_id").dropDuplicates(["purchase_id"])
            .select("customer_id", F.to_date("purchased_at").alias("day"), "purchase_id",
                    F.col("purchased_at").alias("started_at"), F.col("purchased_at").alias("ended_at"),
                    F.lit(1).cast("long").alias("purchases"), F.col("line_count").cast("long").alias("lines")))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTE")

    def sessions(parts: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
        """``parts`` that do not overlap, put together; ``edge`` marks the first and last session of ``by``."""
        parts = parts.repartition(tasks, *by)
        order = Window.partitionBy(*by).orderBy(*order_by)
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        before, after = F.lag("ended_at").over(order), F.lead("started_at").over(order)
        marked = parts.withColumns({
            "_first": before.isNull(), "_last": after.isNull(),
            "_starts": F.coalesce(F.col("started_at") >= before + gap, F.lit(True)),
            "_ends": F.coalesce(after >= F.col("ended_at") + gap, F.lit(True)),
            "_purchases": F.sum("purchases").over(so_far), "_lines": F.coalesce(F.sum("lines").over(so_far), F.lit(0))})
        end = F.struct("ended_at", "_purchases", "_lines", "_last")
        whole = marked.where("_starts OR _ends").withColumn(
            "_end", F.when(F.col("_ends"), end).otherwise(F.lead(end).over(order))).where("_starts")
        return whole.select(
            "customer_id", "started_at", F.col("_end.ended_at").alias("ended_at"),
            (F.col("_end._purchases") - F.col("_purchases") + F.col("purchases")).alias("purchases"),
            (F.col("_end._lines") - F.col("_lines") + F.coalesce("lines", F.lit(0))).alias("lines"),
            (F.col("_first") | F.col("_end._last")).alias("edge"))

    daily = sessions(rows, ["customer_id", "day"], ["started_at", "purchase_id"])
    edges = sessions(daily.where("edge"), ["customer_id"], ["started_at"])
    return daily.where("NOT edge").drop("edge").unionByName(edges.drop("edge"))


def daily_buyers(purchases: DataFrame) -> DataFrame:
    """One sketch of the distinct buyers for each day with purchases: ``day`` and ``buyers``."""
    return purchases.groupBy(F.to_date("purchased_at").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(_SKETCH_BITS)).alias("buyers")).where("day IS NOT NULL")


def active_buyers(daily: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Estimated distinct buyers of the last ``periods`` days up to each calendar day, from :func:`daily_buyers`.

    Reads the sketches alone, so the cost depends on the number of days, not of purchases.
    """
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    asked = span.select(F.explode(F.sequence("a", "b")).alias("day")).withColumn(
        "period_days", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
    counted_in = F.explode(F.sequence(F.lit(0), F.col("period_days") - 1))
    sources = asked.select("day", "period_days", counted_in.alias("back")).withColumn(
        "source", F.date_sub("day", F.col("back")))
    found = sources.join(daily.withColumnRenamed("day", "source"), "source", "left").groupBy("day", "period_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    return found.select("day", "period_days", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))


def stay_survival(values: DataFrame, value: str, order: Column, bucket: Column, key: str = "customer_id",
                  date: str = "effective_date") -> DataFrame:
    """Kaplan-Meier estimate of how long keys keep a value: ``value``, ``days``, ``at_risk``, ``ended``, ``staying``.

    ``values`` has a row whenever a key's value was noted, in ``order``.  A stay ends when another value is noted;
    a key's last stay is observed until the latest ``date`` of all.  ``staying`` is the share of stays that
    last longer than ``days``.  ``order`` and ``bucket`` are as for :func:`dimflow.functions.neighbors.neighbor`.

    Plan: neighbours are looked up by key and day.  Stays are then counted per value and length, and only
    these counts, bounded by the number of days, are read in order.
    """
    rows = values.withColumn("_order", order)
    before = neighbor(rows, [key], F.col("_order"), bucket, [value], out="_before", direction="prev")
    starts = before.where(F.col("_before").isNull() | (F.col(f"_before.{value}") != F.col(value))).drop("_before")
    stays = neighbor(starts, [key], F.col("_order"), bucket, [date], out="_next")
    until = values.agg(F.max(date)).scalar()
    lengths = stays.select(value, F.col("_next").isNotNull().alias("over"), F.datediff(
        F.coalesce(F.col(f"_next.{date}"), until), date).alias("days"))
    counts = lengths.groupBy(value, "days").agg(F.count("*").alias("n"), F.count_if("over").alias("ended"))
    longer = Window.partitionBy(value).orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
    # Logarithms cannot be summed here, as nobody may be left in the end.
    shorter = Window.partitionBy(value).orderBy("days")
    left = 1 - F.col("ended") / F.col("at_risk")
    product = F.aggregate(F.collect_list(left).over(shorter), F.lit(1.0), lambda a, b: a * b)
    return at_risk.select(value, "days", "at_risk", "ended", product.alias("staying"))
