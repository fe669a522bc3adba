"""History that remembers where its versions came from, so that a batch can be taken out again.

Beside the usual columns, each version keeps the ``batch_id`` and ``seq`` of the change it was made from.  A
version that was there before any batch keeps the end date and flag it had then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dimflow.operators.scd2 import scd2_apply_chained

KEY = "customer_id"
ORIGIN = ["batch_id", "seq", "first_end_date", "first_is_current"]


def with_origin(history: DataFrame) -> DataFrame:
    """History from before any batch."""
    return history.withColumns({"batch_id": F.lit(None).cast("int"), "seq": F.lit(None).cast("long"),
                                "first_end_date": F.col("end_date"), "first_is_current": F.col("is_current")})


def _rebuilt(history: DataFrame, touched: DataFrame, changes: DataFrame | None = None, kept: Column | None = None
             ) -> DataFrame:
    """Chain the versions of ``touched`` customers anew; all others stay as they lie.

    ``touched`` is joined as a set of keys, by broadcast if it is small, so a small batch does not move the
    table.  The original versions start out as they once were, so one without any changes left is as before.
    """
    own = history.join(touched, KEY, "left_semi").select(history.columns)
    originals = own.where("batch_id IS NULL").withColumns(
        {"end_date": F.col("first_end_date"), "is_current": F.col("first_is_current")})
    made = own.where(F.col("batch_id").isNotNull() if kept is None else kept)
    if changes is not None:
        made = made.unionByName(changes, allowMissingColumns=True)
    chained = scd2_apply_chained(originals, made, order_by=["effective_date", "seq"], keep_order_columns=True,
                                 total_order=True)
    return history.join(touched, KEY, "left_anti").unionByName(chained).select(history.columns)


def load_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Add clean ``changes`` of one or more batches as versions, chained on effective dates."""
    rows = changes.select([c for c in changes.columns if c in history.columns])
    return _rebuilt(history, changes.select(KEY).distinct(), rows)


def withdraw_batch(history: DataFrame, batch: int) -> DataFrame:
    """History as if ``batch`` had never been loaded; later batches stay.

    Only customers whom the batch touched are worked on, from their stored versions alone.
    """
    touched = history.where(F.col("batch_id") == batch).select(KEY).distinct()
    return _rebuilt(history, touched, kept=F.col("batch_id") != batch)
