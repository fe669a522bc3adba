"""One dimension whose attributes keep their history in different ways."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from dimflow.functions.neighbors import LARGE_KEY, day_bucket, held_before, large_keys, neighbor, split_by_keys
from dimflow.functions.ordering import order_key
from dimflow.operators.scd3 import scd3_apply

OVERWRITTEN = ("name", "credit_score")
VERSIONED = ("address", "city")


def mixed_apply(dim: DataFrame, changes: DataFrame, key: str = "customer_id", overwritten: Sequence[str] = OVERWRITTEN,
                versioned: Sequence[str] = VERSIONED, tracked: str = "segment", large: int = LARGE_KEY) -> DataFrame:
    """Versions of each key after ``changes`` (distinct by ``seq``), by one rule per attribute.

    A key's dimension row comes first, then its changes by ``effective_date`` (NULLs first) and ``seq``;
    a NULL keeps the value held.  A change of a ``versioned`` attribute opens a version, which
    ends where the next begins.  Every version carries the final ``overwritten`` values, and
    the final ``tracked`` value with its previous one and change date as in ``scd3_apply``.

    Plan: the changes of each key are counted once.  Keys with at most ``large`` of them are shuffled by key and read
    in order; the others are divided by day as well, so that no task reads all rows of a large key.
    """
    rule = (key, overwritten, versioned, tracked)
    listed = large_keys(changes, [key], large)
    if listed is None:
        return _apply(dim, changes, *rule, few_rows=True)
    parts = zip(split_by_keys(dim, [key], listed), split_by_keys(changes, [key], listed), (True, False))
    few, many = (_apply(stored, changed, *rule, few_rows=few_rows) for stored, changed, few_rows in parts)
    return few.unionByName(many)


def _apply(dim: DataFrame, changes: DataFrame, key: str, overwritten: Sequence[str], versioned: Sequence[str],
           tracked: str, few_rows: bool) -> DataFrame:
    values = [key, "effective_date", *versioned]
    stored = dim.select(*values, F.lit(None).cast("long").alias("seq"), F.lit(0).alias("source"))
    rows = stored.unionByName(changes.select(*values, "seq", F.lit(1).alias("source")))
    # The dimension row leads whatever its date, so it gets the first bucket.
    rows = rows.withColumns({"placed": F.when(F.col("source") == 1, F.col("effective_date")), "present": F.lit(True)})
    order = order_key(rows, ["source", "placed", "seq"])
    held = held_before(rows, [key], order, day_bucket("placed"), ["effective_date", *versioned, "present"],
                       few_rows=few_rows)
    opens = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"held.{c}")) for c in versioned],
                   F.col("held.present").isNull())
    versions = held.where(opens).withColumns({c: F.coalesce(c, f"held.{c}") for c in ["effective_date", *versioned]})
    linked = neighbor(versions.drop("held"), [key], order, day_bucket("placed"), ["effective_date"], out="next",
                      large=None if few_rows else LARGE_KEY)

    final = scd3_apply(dim, changes, [key], tracked=tracked, total_order=True, few_rows=few_rows).select(
        key, *overwritten, tracked, f"previous_{tracked}", "change_date")
    return (linked.withColumns({"is_current": F.col("next").isNull(), "end_date": F.col("next.effective_date")})
            .join(final, key).select(*dim.columns, "end_date", f"previous_{tracked}", "change_date"))
