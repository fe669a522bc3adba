"""Building blocks of a merge: collapsing a batch, matching it to a dimension, counting.

Every function takes the dimension and/or the batch of changes (full after-images in
the dimension's schema) and returns a lazy DataFrame; nothing here runs a job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.ordering import last_non_null, order_key
from dimflow.operators.common import (DEFAULT_KEYS, DEFAULT_ORDER, check_keys, col, conform_columns,
                                      qcol, split_null_keys)


def _collapse(valid: DataFrame, keys: list[str], order_by: Sequence[str], columns: list[str],
              total_order: bool) -> DataFrame:
    ok = order_key(valid, order_by, tie_break=() if total_order else columns)
    return (valid.withColumn("_ok", ok)
            .groupBy(*[col(k) for k in keys])
            .agg(*[last_non_null(c, F.col("_ok")).alias(c) for c in columns]))


def collapse_updates(updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     order_by: Sequence[str] = DEFAULT_ORDER,
                     columns: Sequence[str] | None = None, total_order: bool = False) -> DataFrame:
    """One row per key holding each column's last non-NULL value in ``order_by`` order.

    This equals applying the key's rows one at a time where NULL means "keep".  It is a
    single grouped aggregate of ``max_by`` over a struct order, which Spark combines on
    each map task before the shuffle, so a key with millions of rows costs one row per
    task to move.  Rows with a NULL key are passed through unchanged, one row each.

    Rows that tie on ``order_by`` are ordered by their attribute values.  Pass
    ``total_order=True`` when ``order_by`` never ties between differing rows (for example
    it ends with a sequence number whose repeats are identical copies): the order value
    then holds only ``order_by``, which makes every comparison cheaper.
    """
    keys = check_keys(updates, keys)
    if columns is None:
        columns = updates.columns
    columns = [c for c in columns if c not in keys]
    valid, null_rows = split_null_keys(updates, keys)
    collapsed = _collapse(valid, keys, order_by, columns, total_order)
    return collapsed.unionByName(null_rows.select(*[col(c) for c in [*keys, *columns]]))


def _merge_values(dim: DataFrame, collapsed: DataFrame, keys: list[str], how: str) -> DataFrame:
    upd_cols = set(collapsed.columns) - set(keys)
    joined = dim.alias("d").join(collapsed.alias("u"), keys, how)
    out = []
    for c in dim.columns:
        if c in keys:
            out.append(col(c))
        elif c in upd_cols:
            out.append(F.coalesce(qcol("u", c), qcol("d", c)).alias(c))
        else:
            out.append(qcol("d", c).alias(c))
    return joined.select(*out)


def overlay_updates(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                    order_by: Sequence[str] = DEFAULT_ORDER, total_order: bool = False) -> DataFrame:
    """Update-only merge: stored rows take the batch's latest non-NULL values; no inserts."""
    keys = check_keys(dim, keys)
    cols = [c for c in dim.columns if c not in keys and c in updates.columns]
    valid, _ = split_null_keys(updates, keys)
    collapsed = _collapse(valid, keys, order_by, cols, total_order)
    return _merge_values(dim, collapsed, keys, "left")


def new_records(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Batch rows whose key is not in the dimension: the inserts of a merge (a multiset)."""
    keys = check_keys(dim, keys)
    return updates.join(dim.select(*[col(k) for k in keys]), keys, "left_anti").select(
        *[col(c) for c in updates.columns])


def distinct_keys(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The key set of a dimension or batch (partial aggregation before the shuffle)."""
    return df.select(*[col(k) for k in check_keys(df, keys)]).distinct()


def untouched_records(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Dimension rows whose key has no row in the batch.

    The batch is reduced to its key set first, so a key repeated a million times in the
    batch is one row in the anti join.
    """
    keys = check_keys(dim, keys)
    return dim.join(distinct_keys(updates, keys), keys, "left_anti").select(*[col(c) for c in dim.columns])


def changed_records(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                    tracked: str = "segment", extra: Sequence[str] = ("effective_date", "seq")) -> DataFrame:
    """Each batch row that changes a stored key's ``tracked`` value: key, old, new and ``extra``.

    A NULL in the batch is "no change"; a stored NULL differs from every value.  Each row
    is compared with the stored value, not with earlier rows of the batch.
    """
    keys = check_keys(dim, keys)
    stored = dim.select(*[col(k) for k in keys], col(tracked).alias(f"old_{tracked}"))
    u = updates.select(*[col(k) for k in keys], col(tracked).alias(f"new_{tracked}"),
                       *[col(c) for c in extra if c in updates.columns])
    new, old = F.col(f"new_{tracked}"), F.col(f"old_{tracked}")
    return (u.where(new.isNotNull()).join(stored, keys, "inner")
            .where(~new.eqNullSafe(old))
            .select(*[col(k) for k in keys], old, new, *[col(c) for c in extra if c in updates.columns]))


def upsert_stats(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row: ``total`` rows after a Type 1/3 merge and ``new`` keys it inserts.

    Both sides are reduced to key sets before one full outer join on the key.
    """
    keys = check_keys(dim, keys)
    valid, null_rows = split_null_keys(updates, keys)
    d = distinct_keys(dim, keys).withColumn("_in_dim", F.lit(True))
    u = distinct_keys(valid, keys).withColumn("_in_upd", F.lit(True))
    j = d.join(u, keys, "full")
    stats = j.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("_in_upd") & F.col("_in_dim").isNull()).alias("new"))
    extra = null_rows.agg(F.count(F.lit(1)).alias("_n"))
    # NULL-key rows are each an insert; add their count to both figures.
    return (stats.unionByName(extra.select(F.col("_n").alias("total"), F.col("_n").alias("new")))
            .agg(F.sum("total").cast("bigint").alias("total"), F.sum("new").cast("bigint").alias("new")))


def merge_touched(table: DataFrame, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``merge(table, updates)`` for a batch that is small beside the table.

    Only rows whose key occurs in ``updates`` go through the merge; all others are passed on as they
    are.  When the batch's keys fit a broadcast, the table is filtered where it is read and
    never shuffled.  ``merge`` must treat each key on its own.
    """
    keys = check_keys(table, keys)
    touched = updates.select(*[col(k) for k in keys]).distinct()
    old = table.join(touched, keys, "left_semi").select(*[col(c) for c in table.columns])
    merged = merge(old, updates)
    rest = table.join(touched, keys, "left_anti")
    return merged.unionByName(rest, allowMissingColumns=True)


def states_by_batch(dim: DataFrame, effects: DataFrame, merge: Callable[[Column, Column], list[Column]],
                    keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id") -> DataFrame:
    """Every state that the rows of ``dim`` go through while batches are merged one after another.

    ``effects`` has one row for each batch and key, and ``merge(row, effect)`` gives the dimension's columns after
    it; both are structs, and ``row`` is NULL for a key's first row.  A state holds from batch ``since`` (NULL: as
    stored) up to batch ``until`` (NULL: to the end); :func:`state_after_batch` picks those after one batch.

    The dimension is joined to the batches' keys once.  A key's effects, at most one for each batch, are then
    applied in order where its row lies.
    """
    keys = check_keys(dim, keys)
    batch_type = effects.schema[batch_col].dataType
    others = [col(c) for c in effects.columns if c not in keys and c != batch_col]
    pending = effects.groupBy(*[col(k) for k in keys]).agg(
        F.sort_array(F.collect_list(F.struct(col(batch_col).alias("since"), F.struct(*others).alias("effect")))).alias("_effects"))
    stored = dim.select(*[col(k) for k in keys], F.struct(*[col(c) for c in dim.columns]).alias("_row"))
    first = F.array(F.struct(F.lit(None).cast(batch_type).alias("since"), F.col("_row").alias("row")))

    def apply(states: Column, e: Column) -> Column:
        row = F.struct(*merge(F.element_at(states, -1)["row"], e["effect"]))
        return F.concat(states, F.array(F.struct(e["since"].alias("since"), row.alias("row"))))

    states = F.when(F.col("_effects").isNull(), first).otherwise(F.aggregate("_effects", first, apply))
    spans = stored.join(pending, keys, "full").select(states.alias("_states")).select(F.inline(F.transform(
        "_states", lambda s, i: F.struct(s["since"].alias("since"), F.get("_states", i + 1)["since"].alias("until"),
                                         s["row"].alias("row")))))
    return spans.where(F.col("row").isNotNull()).select("row.*", "since", "until")


def state_after_batch(states: DataFrame, batch: int) -> DataFrame:
    """The dimension as ``batch`` leaves it, from :func:`states_by_batch`: one scan, nothing is joined or shuffled."""
    since, until = F.col("since"), F.col("until")
    return states.where((since.isNull() | (since <= F.lit(batch))) & (until.isNull() | (until > F.lit(batch)))).drop(
        "since", "until")


def changed_rows_by_batch(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                          order_by: Sequence[str] = DEFAULT_ORDER, batch_col: str = "batch_id") -> DataFrame:
    """What loading each batch in turn (Type 1) changes in the dimension: one row per batch and key it alters.

    ``change`` is ``insert`` or ``update``; the other columns are as they are after the batch.  Batches that leave
    a key's row as it was yield nothing for it.  ``order_by`` must be total up to copies; rows without a key
    or batch are left out.

    Nothing is loaded.  Each key's rows are collapsed per batch on the map side, and one window carries the values
    from batch to batch, over at most one row per batch.
    """
    keys = check_keys(dim, keys)
    columns = [c for c in dim.columns if c not in keys]
    valid = split_null_keys(updates, keys)[0].where(col(batch_col).isNotNull())
    batches = _collapse(valid, [*keys, batch_col], order_by, columns, total_order=True)
    stored = split_null_keys(dim, keys)[0].withColumn(batch_col, F.lit(None).cast(updates.schema[batch_col].dataType))
    rows = stored.unionByName(batches)
    by_batch = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(batch_col).asc_nulls_first())
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, 0)
    held = rows.select(*[col(k) for k in keys], col(batch_col),
                       *[F.last(col(c), ignorenulls=True).over(so_far).alias(c) for c in columns])
    now = F.struct(*[col(c) for c in columns])
    before = held.withColumn("_before", F.lag(now).over(by_batch))
    change = F.when(F.col("_before").isNull(), "insert").otherwise("update")
    return (before.where(col(batch_col).isNotNull() & ~F.col("_before").eqNullSafe(now))
            .select(col(batch_col), *[col(k) for k in keys], change.alias("change"), *[col(c) for c in columns]))


def first_by_key(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, k: int = 20,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows in key order (a top-k, planned as TakeOrderedAndProject)."""
    keys = check_keys(df, keys)
    out = df.orderBy(*[col(c).asc_nulls_first() for c in keys]).limit(k)
    return out.select(*[col(c) for c in (columns or df.columns)])


__all__ = ["collapse_updates", "overlay_updates", "new_records", "distinct_keys", "untouched_records",
           "changed_records", "changed_rows_by_batch", "states_by_batch", "state_after_batch",
           "upsert_stats", "first_by_key", "conform_columns"]
