"""Type 1 slowly changing dimension: overwrite values, keep no history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from dimflow.operators.changes import _collapse, _merge_values, states_by_batch
from dimflow.operators.common import (DEFAULT_KEYS, DEFAULT_ORDER, check_keys, col, conform_columns,
                                      split_null_keys)


def scd1_apply(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               order_by: Sequence[str] = DEFAULT_ORDER, total_order: bool = False) -> DataFrame:
    """Type 1 upsert of ``updates`` into ``dim``.

    Each non-key column takes the key's last non-NULL batch value in ``order_by`` order,
    else the stored value; unknown keys are inserted, keys absent from the batch are kept.
    A NULL never clears a value.  Repeated keys give the same result as applying their
    rows one at a time, and applying a batch twice changes nothing the second time.

    Plan: the batch collapses to one row per key with a partial aggregate, then one full
    outer join on the key reads the dimension once.  Columns keep the dimension's order.
    ``total_order`` is as in :func:`dimflow.operators.changes.collapse_updates`.
    """
    keys = check_keys(dim, keys)
    cols = [c for c in dim.columns if c not in keys and c in updates.columns]
    valid, null_rows = split_null_keys(updates, keys)
    merged = _merge_values(dim, _collapse(valid, keys, order_by, cols, total_order), keys, "full")
    return merged.unionByName(conform_columns(null_rows, dim, fill_missing=True))


def scd1_states(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id",
                order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``dim`` as each batch of ``updates`` leaves it, merged like :func:`scd1_apply`, all batches in one pass.

    See :func:`dimflow.operators.changes.states_by_batch`.  Rows need a key and a batch, and ``order_by`` must not
    tie between differing rows.
    """
    keys = check_keys(dim, keys)
    given = [c for c in dim.columns if c not in keys and c in updates.columns]

    def merge(row: Column, values: Column) -> list[Column]:
        return [(col(c) if c in keys else F.coalesce(values[c], row[c]) if c in given else row[c]).alias(c)
                for c in dim.columns]

    return states_by_batch(dim, _collapse(updates, [batch_col, *keys], order_by, given, total_order=True), merge, keys,
                           batch_col)
