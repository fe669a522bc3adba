"""The version of a key that was valid on a day.

A plain range join pairs each row with every earlier version of its key.  Here rows and versions of
a key are read once in the order of their days, and the latest version so far is kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from dimflow.operators.common import col
from dimflow.operators.reports import dedupe
from dimflow.operators.sketches import frequent_items

_ROWS_PER_PART = 10_000  # far more than a key has versions, as each part gets them all


def latest_on_day(days: DataFrame, versions: DataFrame, fields: Sequence[str], key: str = "customer_id",
                  known: str | None = None, out: str = "version", busy: Mapping[str, int] | None = None,
                  tasks: int | None = None) -> DataFrame:
    """Rows of ``days`` with the latest version of their ``key`` not after their ``day``.

    ``out`` is a struct of ``effective_date`` and ``fields``; versions of one date are ranked by
    ``fields`` in their order.  It is NULL when there is no such version, and for a NULL key or day.
    With ``known``, ``known_<out>`` is the latest among the versions for which that date lies in the
    month of the day or before it (NULL: always), which gives what was known when each month closed.

    One task reads all rows of a key, so ``days`` should have few for each key and day.  Versions are
    reduced to one or two a day before they get there.  ``days`` may have any number of rows if :func:`divided`
    has dealt them to parts; ``busy`` and ``tasks`` are what it was given.
    """
    starts = F.col("effective_date")
    dated = (versions.where(col(key).isNotNull() & starts.isNotNull())
             .withColumns({out: F.struct("effective_date", *fields), "day": starts, "_known": F.lit(True)}))
    if known:
        # A version that became known in a later month is listed again on the first day of that month.
        since = F.greatest(starts, F.trunc(known, "month"))
        dated = (dated.withColumn("day", F.explode(F.array_distinct(F.array(starts, since))))
                 .withColumn("_known", F.col("day") >= since))
    daily = dated.groupBy(key, "day", "_known").agg(F.max(out).alias(out))

    by = [key]
    if busy is not None:
        by = [key, "part"]
        every = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
        daily = daily.join(_parts(daily, busy, key), key, "left").withColumn("part", every).drop("_parts")
        if tasks:  # versions go to the tasks that have the days, so that these are not moved again
            daily = daily.repartition(tasks, *by)

    so_far = Window.partitionBy(*by).orderBy(F.col("day").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = {out: F.max(out).over(so_far)}
    if known:
        latest[f"known_{out}"] = F.max(F.when(F.col("_known"), F.col(out))).over(so_far)
    return (days.withColumn("_asked", F.lit(True)).unionByName(daily, allowMissingColumns=True)
            .withColumns(latest).where("_asked").select(*days.columns, *latest))


def _parts(df: DataFrame, busy: Mapping[str, int], key: str) -> DataFrame:
    many = [(k, math.ceil(n / _ROWS_PER_PART)) for k, n in busy.items() if n > _ROWS_PER_PART]
    return F.broadcast(df.sparkSession.createDataFrame(many, f"`{key}` string, _parts int"))


def busy_keys(days: DataFrame, key: str = "customer_id") -> tuple[dict[str, int], int]:
    """(about how many rows each key with many has, the number of all rows), from one pass over the keys."""
    seen = days.agg(frequent_items(col(key), min_share=0.002).alias("top"), F.count(F.lit(1)).alias("rows")).first()
    return {t["item"]: t["count"] for t in seen["top"] if t["item"] is not None}, seen["rows"]


def divided(days: DataFrame, busy: Mapping[str, int], by: str, key: str = "customer_id",
            tasks: int | None = None) -> DataFrame:
    """``days`` with a new column ``part``, for :func:`latest_on_day`.

    ``busy`` gives the number of rows for each key that has many.  These are dealt to several parts by their value of
    ``by``; each part meets all versions of the key.  Other keys have one part.  With ``tasks``, rows are also
    shuffled to so many tasks, each part to one.
    """
    dealt = F.hash(by)
    # Rows without a key have no versions, so they can go anywhere.
    part = F.when(col(key).isNull(), dealt).otherwise(F.pmod(dealt, F.coalesce("_parts", F.lit(1))))
    dealt_out = days.join(_parts(days, busy, key), key, "left").withColumn("part", part).drop("_parts")
    return dealt_out.repartition(tasks, key, "part") if tasks else dealt_out


def segment_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated segments of customers from stored history and the change feed, each ``seq`` once.

    On one date a change (``source`` 1) ranks above history (0), then the greater ``seq``.
    """
    old = history.select("customer_id", "effective_date", F.lit(0).alias("source"), F.lit(None).cast("long").alias("seq"),
                         "segment", F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    new = dedupe(changes.select("customer_id", "effective_date", F.lit(1).alias("source"), "seq", "segment",
                                "loaded_at"), "seq")
    return old.unionByName(new).where("segment IS NOT NULL AND effective_date IS NOT NULL")


SEGMENT_FIELDS = ("source", "seq", "segment")
