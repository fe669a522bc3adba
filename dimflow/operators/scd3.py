"""Type 3 slowly changing dimension: the previous value of one tracked column beside it.

Applying a key's rows one at a time, a row whose tracked value is set and differs from
the key's current value (NULL-safe: a stored NULL differs from every value) moves the
current value to ``previous_<tracked>`` and dates the change; all columns otherwise
follow Type 1.  Only the latest previous value survives.

Sequential rules are computed without a per-key window.  With the tracked values of a
key's rows listed in order (NULLs skipped), the final value is the last one, and the last
change is the start of the final run of equal values.  So:

* ``final`` -- the last set value (a partial aggregate);
* ``P`` -- the last position holding a different value, and that value (an aggregate over
  per-(key, value) summaries, which are small);
* the change position -- the first row after ``P`` holding ``final``.  It is the first
  such row overall unless values interleave (A, B, A); only keys where they do are
  looked up again, with a join on (key, value).

A caller that knows that no key has many rows can have each key's rows read in order instead,
which shuffles them only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.ordering import last_non_null, order_key
from dimflow.operators.changes import states_by_batch
from dimflow.operators.common import (DEFAULT_KEYS, DEFAULT_ORDER, check_keys, col, qcol,
                                      split_null_keys)


def scd3_init(dim: DataFrame, tracked: str = "segment", previous_col: str | None = None,
              change_col: str = "change_date") -> DataFrame:
    """Add ``previous_<tracked>`` (of the tracked column's type) and ``change_date`` when absent."""
    previous_col = previous_col or f"previous_{tracked}"
    add = {}
    if previous_col not in dim.columns:
        add[previous_col] = F.lit(None).cast(dim.schema[tracked].dataType)
    if change_col not in dim.columns:
        add[change_col] = F.lit(None).cast("date")
    return dim.withColumns(add) if add else dim


def scd3_apply(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               order_by: Sequence[str] = DEFAULT_ORDER, tracked: str = "segment",
               date_col: str = "effective_date", previous_col: str | None = None,
               change_col: str = "change_date", total_order: bool = False, few_rows: bool = False) -> DataFrame:
    """Type 3 merge of ``updates`` into ``dim`` on column ``tracked``.

    Rows apply one at a time per key in ``order_by`` order.  A set tracked value that
    differs from the current one moves the current value to ``previous_<tracked>`` and sets
    ``change_date`` to the row's ``date_col``.  Other columns take the row's non-NULL
    values.  A key not in ``dim`` is inserted from its first row as given (no previous
    value, no change date); its later rows apply as changes.  Output has one row per key,
    the dimension's columns then the two added ones.  Passing ``order_by`` that starts
    with a batch number applies several batches in one pass (only the latest previous
    value survives).  ``total_order`` is as in
    :func:`dimflow.operators.changes.collapse_updates`.  ``few_rows`` says that one task can read all
    rows of any key in ``updates``.
    """
    keys = check_keys(dim, keys)
    previous_col = previous_col or f"previous_{tracked}"
    dim = scd3_init(dim, tracked, previous_col, change_col)
    upd_cols = _given_columns(dim, updates, keys, tracked, previous_col, change_col)
    valid, null_rows = split_null_keys(updates, keys)
    summarize = _summarize_in_order if few_rows else _summarize
    s = summarize(valid, keys, order_by, upd_cols, tracked, date_col, total_order)
    merged = _merge_summary(dim, s, keys, upd_cols, tracked, previous_col, change_col, "full")
    inserts = null_rows.select(*[col(c) if c in null_rows.columns and c not in (previous_col, change_col)
                                 else F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in dim.columns])
    return merged.unionByName(inserts)


def _given_columns(dim: DataFrame, updates: DataFrame, keys: Sequence[str], tracked: str, previous_col: str,
                   change_col: str) -> list[str]:
    """The dimension's value columns that ``updates`` can set."""
    given = [c for c in dim.columns if c not in (*keys, previous_col, change_col) and c in updates.columns]
    if tracked not in given:
        raise ValueError(f"updates lack the tracked column {tracked!r}")
    return given


def _ordered(valid: DataFrame, order_by: Sequence[str], upd_cols: list[str], date_col: str, total_order: bool) -> DataFrame:
    """Add the order value ``_ok``, which carries the change date as its last field, so min/max also yield it."""
    order = order_key(valid, order_by, tie_break=() if total_order else upd_cols)
    return valid.withColumn("_ok", F.struct(order.alias("o"), col(date_col).alias("d")))


def _summarize(valid: DataFrame, keys: list[str], order_by: Sequence[str], upd_cols: list[str], tracked: str,
               date_col: str, total_order: bool) -> DataFrame:
    """One row per key: last values, and where its tracked value last changed (see the module's text)."""
    kcols = [col(k) for k in keys]
    t, ok = col(tracked), F.col("_ok")
    u = _ordered(valid, order_by, upd_cols, date_col, total_order)

    per_key = u.groupBy(*kcols).agg(
        *[last_non_null(c, ok).alias(f"_last_{i}") for i, c in enumerate(upd_cols)],
        F.min_by(t, ok).alias("_first_t"))

    runs = (u.where(t.isNotNull()).groupBy(*kcols, t.alias("_t"))
            .agg(F.max(ok).alias("_mo"), F.min(ok).alias("_mi")))
    final_t = F.col(f"_last_{upd_cols.index(tracked)}")
    rk = runs.join(per_key.select(*kcols, final_t.alias("_final")), keys, "inner")
    differs = ~F.col("_t").eqNullSafe(F.col("_final"))
    summary = rk.groupBy(*kcols).agg(
        F.max(F.when(differs, F.col("_mo"))).alias("_P"),
        F.max_by(F.col("_t"), F.when(differs, F.col("_mo"))).alias("_prev_u"),
        F.min(F.when(~differs, F.col("_mi"))).alias("_mi_final"))

    # Keys whose final value also occurs before P: find the first final-valued row after P.
    interleaved = summary.where(F.col("_P").isNotNull() & (F.col("_mi_final") < F.col("_P")))
    lookup = interleaved.join(per_key.select(*kcols, final_t.alias("_final")), keys, "inner")
    after = (u.alias("r").join(lookup.alias("l"),
                               [*[qcol("r", k) == qcol("l", k) for k in keys],
                                qcol("r", tracked) == F.col("l._final")], "inner")
             .where(F.col("r._ok") > F.col("l._P"))
             .groupBy(*[qcol("r", k).alias(k) for k in keys]).agg(F.min(F.col("r._ok")).alias("_after")))

    return per_key.join(summary, keys, "left").join(after, keys, "left")


def _summarize_in_order(valid: DataFrame, keys: list[str], order_by: Sequence[str], upd_cols: list[str], tracked: str,
                        date_col: str, total_order: bool) -> DataFrame:
    """:func:`_summarize` for keys with few rows: each key's rows are shuffled once and read in their order."""
    kcols = [col(k) for k in keys]
    t, ok = col(tracked), F.col("_ok")
    rows = _ordered(valid.repartition(*kcols), order_by, upd_cols, date_col, total_order)
    earlier = Window.partitionBy(*kcols).orderBy(ok).rowsBetween(Window.unboundedPreceding, -1)
    set_before = F.last(F.when(t.isNotNull(), F.struct(t.alias("t"), ok.alias("ok"))), ignorenulls=True).over(earlier)
    starts_run = t.isNotNull() & ~t.eqNullSafe(F.col("_before.t"))
    per_key = rows.withColumn("_before", set_before).groupBy(*kcols).agg(
        *[last_non_null(c, ok).alias(f"_last_{i}") for i, c in enumerate(upd_cols)],
        F.min_by(t, ok).alias("_first_t"),
        F.max_by("_before", F.when(starts_run, ok)).alias("_other"),
        F.max(F.when(starts_run, ok)).alias("_mi_final"))
    # The final run starts after P, so there is nothing to look up again.
    return per_key.withColumns({"_P": F.col("_other.ok"), "_prev_u": F.col("_other.t"), "_after": F.col("_mi_final")})


def _merge_summary(dim: DataFrame, s: DataFrame, keys: list[str], upd_cols: list[str], tracked: str,
                   previous_col: str, change_col: str, how: str) -> DataFrame:
    """Apply each key's summary to its stored row; with ``how="full"`` unknown keys are inserted."""
    j = dim.withColumn("_in_dim", F.lit(True)).alias("d").join(s.alias("s"), keys, how)

    return j.select(*_moved(dim.columns, lambda c: qcol("d", c), lambda c: F.col(f"s.{c}"),
                            F.col("d._in_dim").isNotNull(), keys, upd_cols, tracked, previous_col, change_col))


def _moved(columns: list[str], d: Callable[[str], Column], s: Callable[[str], Column], in_dim: Column, keys: list[str],
           upd_cols: list[str], tracked: str, previous_col: str, change_col: str) -> list[Column]:
    """The dimension's ``columns`` after a summary ``s`` is applied to the stored row ``d``, if there is one."""
    base_t = F.when(in_dim, d(tracked)).otherwise(s("_first_t"))
    base_prev = F.when(in_dim, d(previous_col))
    base_change = F.when(in_dim, d(change_col))
    final = s(f"_last_{upd_cols.index(tracked)}")
    P = s("_P")
    no_rows = final.isNull()
    unchanged = no_rows | (P.isNull() & base_t.eqNullSafe(final))
    change_at = F.when(P.isNull() | (s("_mi_final") > P), s("_mi_final")).otherwise(s("_after"))
    new_prev = F.when(P.isNull(), base_t).otherwise(s("_prev_u"))

    out = []
    for c in columns:
        if c in keys:
            out.append(col(c))
        elif c == tracked:
            out.append(F.when(no_rows, base_t).otherwise(final).alias(c))
        elif c == previous_col:
            out.append(F.when(unchanged, base_prev).otherwise(new_prev).alias(c))
        elif c == change_col:
            out.append(F.when(unchanged, base_change).otherwise(change_at["d"]).alias(c))
        elif c in upd_cols:
            out.append(F.coalesce(s(f"_last_{upd_cols.index(c)}"), d(c)).alias(c))
        else:
            out.append(d(c).alias(c))
    return out


def scd3_states(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id",
                order_by: Sequence[str] = DEFAULT_ORDER, tracked: str = "segment",
                date_col: str = "effective_date") -> DataFrame:
    """``dim`` as each batch of ``updates`` leaves it, merged like :func:`scd3_apply`, all batches in one pass.

    See :func:`dimflow.operators.changes.states_by_batch`.  Rows need a key and a batch, and ``order_by`` must not
    tie between differing rows.
    """
    keys = check_keys(dim, keys)
    previous_col, change_col = f"previous_{tracked}", "change_date"
    dim = scd3_init(dim, tracked)
    given = _given_columns(dim, updates, keys, tracked, previous_col, change_col)
    moves = _summarize(updates, [batch_col, *keys], order_by, given, tracked, date_col, total_order=True)
    return states_by_batch(dim, moves, lambda row, move: _moved(
        dim.columns, lambda c: row[c], lambda c: move[c], row.isNotNull(), keys, given, tracked, previous_col, change_col),
        keys, batch_col)


def scd3_apply_batches(dim: DataFrame, batches: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                       batch_col: str = "batch_id", order_by: Sequence[str] = DEFAULT_ORDER,
                       tracked: str = "segment", total_order: bool = False) -> DataFrame:
    """Apply successive batches (rows tagged by ``batch_col``) in one pass, batch order first."""
    return scd3_apply(dim, batches, keys, [batch_col, *order_by], tracked, total_order=total_order)


def scd3_current_previous(dim: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, tracked: str = "segment",
                          extra: Sequence[str] = (), k: int | None = None,
                          previous_col: str | None = None, change_col: str = "change_date") -> DataFrame:
    """Current value, previous value and change date by key (optionally the first ``k``)."""
    keys = check_keys(dim, keys)
    previous_col = previous_col or f"previous_{tracked}"
    out = dim.select(*[col(c) for c in [*keys, tracked, previous_col, change_col, *extra]]).orderBy(
        *[col(c).asc_nulls_first() for c in keys])
    return out.limit(k) if k is not None else out
