"""Type 2 slowly changing dimension: one row per version with a validity pair.

A version is valid on ``[effective_date, end_date)``; ``end_date`` is NULL while open and
``is_current`` marks the open version.  ``scd2_apply`` has two ways to close versions:

* ``close_at="run_date"``: a touched key's current version closes on the load's run
  date and the batch's rows are appended (the classic load).
* ``close_at="next_effective"``: every version of a touched key ends where the next
  begins, so back-dated changes slot into place and intervals never overlap.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.copies import repeat_rows
from dimflow.functions.neighbors import day_bucket, neighbor
from dimflow.functions.ordering import order_key
from dimflow.operators.changes import distinct_keys
from dimflow.operators.common import (DEFAULT_KEYS, DEFAULT_ORDER, check_keys, col, conform_columns,
                                      split_null_keys)

CURRENT = "is_current"
END = "end_date"
EFFECTIVE = "effective_date"
ADDED, CLOSED = "added_in", "closed_in"  # batches


def _date(run_date) -> Column:
    if run_date is None:
        return F.current_date()
    if isinstance(run_date, Column):
        return run_date.cast("date")
    if isinstance(run_date, (_dt.date, _dt.datetime)):
        run_date = run_date.isoformat()[:10]
    return F.lit(str(run_date)).cast("date")


def scd2_init(dim: DataFrame, end_col: str = END) -> DataFrame:
    """Prepare a snapshot for Type 2: add a NULL ``end_date`` when it is absent."""
    if end_col in dim.columns:
        return dim
    return dim.withColumn(end_col, F.lit(None).cast("date"))


def scd2_current(dim: DataFrame, current_col: str = CURRENT) -> DataFrame:
    """Current versions; a NULL flag is not current."""
    return dim.where(col(current_col))


def scd2_open_versions(updates: DataFrame, current_col: str = CURRENT, end_col: str = END) -> DataFrame:
    """Mark rows current and open-ended, whatever they carried."""
    return updates.withColumns({current_col: F.lit(True), end_col: F.lit(None).cast("date")})


def scd2_fill_end_date(dim: DataFrame, run_date=None, current_col: str = CURRENT,
                       end_col: str = END) -> DataFrame:
    """Give closed versions without an ``end_date`` the run date; NULL flags are left alone."""
    closed_open = (col(current_col) == F.lit(False)) & col(end_col).isNull()
    return dim.withColumn(end_col, F.when(closed_open, _date(run_date)).otherwise(col(end_col)))


def scd2_expire(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, run_date=None,
                current_col: str = CURRENT, end_col: str = END) -> DataFrame:
    """Current versions of keys in the batch, closed on the run date (a semi join on the key set)."""
    keys = check_keys(dim, keys)
    dim = scd2_init(dim, end_col)
    return (scd2_current(dim, current_col).join(distinct_keys(updates, keys), keys, "left_semi")
            .withColumns({current_col: F.lit(False), end_col: _date(run_date)})
            .select(*[col(c) for c in dim.columns]))


def scd2_as_of(dim: DataFrame, as_of, effective_col: str = EFFECTIVE, end_col: str = END) -> DataFrame:
    """Versions valid on a date: ``effective_date <= d < end_date`` (open end is infinite)."""
    d = _date(as_of)
    return dim.where((col(effective_col) <= d) & (col(end_col).isNull() | (d < col(end_col))))


def scd2_history(dim: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, k: int | None = None,
                 effective_col: str = EFFECTIVE) -> DataFrame:
    """Versions by key, newest first; remaining columns ascending break ties."""
    keys = check_keys(dim, keys)
    rest = [c for c in dim.columns if c not in keys and c != effective_col
            and not dim.schema[c].dataType.simpleString().startswith("map")]
    out = dim.orderBy(*[col(c).asc_nulls_first() for c in keys], col(effective_col).desc_nulls_last(),
                      *[col(c).asc_nulls_first() for c in rest])
    return out.limit(k) if k is not None else out


def _attributes(dim: DataFrame, keys: Sequence[str], current_col: str, end_col: str,
                effective_col: str) -> list[str]:
    return [c for c in dim.columns if c not in (*keys, current_col, end_col, effective_col)]


def _chain(rows: DataFrame, keys: list[str], ok: Column, effective_col: str, current_col: str,
           end_col: str) -> DataFrame:
    """End each row where the key's next row begins; only the last row stays current.

    Replays can leave many identical rows on one key and day, so copies are counted
    rather than windowed (see :func:`dimflow.functions.neighbors.neighbor`).
    """
    linked = neighbor(rows, keys, ok, day_bucket(effective_col), [effective_col], out="_next", copies=True)
    return linked.withColumns({
        end_col: F.col(f"_next.{effective_col}"),
        current_col: F.col("_next").isNull(),
    }).drop("_next")


def scd2_chain(versions: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, order_by: Sequence[str] | None = None,
               effective_col: str = EFFECTIVE, current_col: str = CURRENT, end_col: str = END) -> DataFrame:
    """Re-date versions so each ends where the key's next begins and only the last is current.

    Rows order by ``effective_date`` (NULLs first), then ``end_date`` (NULLs last), then
    the remaining columns ascending.  The result has one current row per key, intervals
    that neither overlap nor leave gaps, and the same row count; applying it twice equals
    applying it once.  The window is split by key and day so a hot key spreads out.
    """
    keys = check_keys(versions, keys)
    versions = scd2_init(versions, end_col)
    attrs = _attributes(versions, keys, current_col, end_col, effective_col)
    order = list(order_by) if order_by else [effective_col, end_col]
    ok = order_key(versions, order, nulls_last=[end_col], tie_break=attrs)
    return _chain(versions, keys, ok, effective_col, current_col, end_col).select(
        *[col(c) for c in versions.columns])


def _touched(dim: DataFrame, key_set: DataFrame, keys: list[str]) -> DataFrame:
    return dim.join(key_set.withColumn("_touched", F.lit(True)), keys, "left")


def _keep_one_copy(tied: DataFrame, keys: list[str], group: list[str], value_cols: list[str],
                   carry: list[str], current_col: str, end_col: str, rep_end: Column,
                   other_end: Column) -> DataFrame:
    """Rows tied for last place within (``keys``, ``group``): one ends on ``rep_end``, the rest on ``other_end``.

    The one is current when ``rep_end`` is NULL.  Tied rows are copies of one change
    (replays).  They are counted per distinct row by an aggregate that combines on each
    map task, one variant per group (the smallest) is chosen by a window over the
    variants, and the copies are generated again spread over tasks, so a change replayed
    a billion times never sits in one task.  ``carry`` columns (constant within a group)
    stay available to the end expressions.  Map columns cannot be grouped; with one the
    copies are numbered by a window over the group instead.
    """
    part = [col(c) for c in [*keys, *group]]
    if any("map<" in tied.schema[c].dataType.simpleString() for c in value_cols):
        is_rep = F.row_number().over(Window.partitionBy(*part).orderBy(F.col("_ok"))) == 1
        return tied.withColumns({
            current_col: is_rep & rep_end.isNull(),
            end_col: F.when(is_rep, rep_end).otherwise(other_end),
        })
    gcols = list(dict.fromkeys([*value_cols, *group, *carry]))
    variants = tied.groupBy(*[col(c) for c in gcols]).agg(F.count(F.lit(1)).alias("_n"))
    first = Window.partitionBy(*part).orderBy(*[col(c).asc_nulls_first() for c in value_cols if c not in keys])
    ranked = variants.withColumn("_first", F.row_number().over(first) == 1)
    out = repeat_rows(ranked, F.col("_n"), by=[*keys, *group], index="_i")
    is_rep = F.col("_first") & (F.col("_i") == 1)
    out = out.withColumns({current_col: is_rep & rep_end.isNull(),
                           end_col: F.when(is_rep, rep_end).otherwise(other_end)})
    return out.drop("_n", "_first", "_i")


def scd2_apply(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               order_by: Sequence[str] = DEFAULT_ORDER, run_date=None, close_at: str = "run_date",
               effective_col: str = EFFECTIVE, current_col: str = CURRENT, end_col: str = END,
               total_order: bool = False, distinct_order: bool = False) -> DataFrame:
    """Type 2 merge of a batch into a history table.

    With ``close_at="run_date"``: history rows of keys not in the batch are kept; the
    current version of a touched key is closed (``is_current`` false, ``end_date`` the run
    date); its other versions are kept; every batch row is appended as given, the key's
    last in ``order_by`` order open and current, earlier ones closed on the run date.
    Finally closed rows without an end get the run date.  Row count = history + batch,
    even for replays and rows equal to the current version.

    With ``close_at="next_effective"`` see :func:`scd2_apply_chained`.  ``total_order``
    is as in :func:`dimflow.operators.changes.collapse_updates`.  Pass ``distinct_order=True``
    when a key's batch rows never share their ``order_by`` values, not even as copies: the
    last row then needs no search among tied ones.

    Plan: one partial aggregate gives each touched key's last order value; the history is
    left-joined to that key set once, and the batch joined to it (the skewed side, which
    adaptive execution splits).  No window spans a whole key or a group of copies.
    """
    if close_at == "next_effective":
        return scd2_apply_chained(dim, updates, keys, order_by, effective_col, current_col, end_col,
                                  total_order=total_order)
    if close_at != "run_date":
        raise ValueError("close_at must be 'run_date' or 'next_effective'")
    keys = check_keys(dim, keys)
    dim = scd2_init(dim, end_col)
    R = _date(run_date)
    attrs = _attributes(dim, keys, current_col, end_col, effective_col)
    valid, null_rows = split_null_keys(updates, keys)
    missing = [c for c in dim.columns if c not in valid.columns and c not in (end_col, current_col)]
    if missing:
        raise ValueError(f"update columns {missing} are missing")
    ok = order_key(valid, order_by, tie_break=() if total_order or distinct_order else [effective_col, *attrs])
    u = valid.withColumn("_ok", ok)
    last = u.groupBy(*[col(k) for k in keys]).agg(F.max("_ok").alias("_mx"))

    history = _close_touched(dim, last, keys, R, current_col, end_col)
    uj = u.join(last, keys, "inner")
    cols = [col(c) for c in dim.columns]
    if distinct_order:
        is_last = F.col("_ok") == F.col("_mx")
        new = uj.withColumns({current_col: is_last, end_col: F.when(~is_last, R)})
        nulls = scd2_open_versions(null_rows, current_col, end_col)
        out = history.unionByName(new.select(*cols)).unionByName(nulls.select(*cols))
        return scd2_fill_end_date(out, R, current_col, end_col)
    earlier = uj.where(F.col("_ok") < F.col("_mx")).withColumns(
        {current_col: F.lit(False), end_col: R})
    tied = uj.where(F.col("_ok") == F.col("_mx"))
    lasts = _keep_one_copy(tied, keys, [], [c for c in dim.columns if c not in (current_col, end_col)], [],
                           current_col, end_col, F.lit(None).cast("date"), R)
    nulls = null_rows.withColumns({current_col: F.lit(True), end_col: F.lit(None).cast("date")})
    out = (history.unionByName(earlier.select(*cols)).unionByName(lasts.select(*cols))
           .unionByName(nulls.select(*cols)))
    return scd2_fill_end_date(out, R, current_col, end_col)


def _close_touched(dim: DataFrame, key_set: DataFrame, keys: list[str], end: Column, current_col: str,
                   end_col: str) -> DataFrame:
    """``dim`` with the current versions of the keys in ``key_set`` (each once) closed on ``end``."""
    h = _touched(dim, key_set.select(*[col(k) for k in keys]), keys)
    expire = F.col("_touched").isNotNull() & col(current_col)
    return h.withColumns({
        current_col: F.when(expire, F.lit(False)).otherwise(col(current_col)),
        end_col: F.when(expire, end).otherwise(col(end_col)),
    }).select(*[col(c) for c in dim.columns])


def scd2_new_versions(dim: DataFrame, updates: DataFrame, run_date_of: Callable[[Column], Column],
                      keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id",
                      order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The versions that each batch of ``updates`` adds to a history like ``dim``, as :func:`scd2_lifetimes` has them.

    Within a batch, the last row of a key is current, until the next batch that touches the key, and its earlier
    ones are closed on the batch's run date.  Rows need a key and a batch, and those of a key and batch must
    differ in ``order_by``.
    """
    keys, batch = list(keys), col(batch_col)
    rows = updates.withColumn("_ok", order_key(updates, order_by))
    last = rows.groupBy(*[col(k) for k in keys], batch).agg(F.max("_ok").alias("_last"))
    following = Window.partitionBy(*[col(k) for k in keys]).orderBy(batch)
    last = last.withColumn("_next", F.lead(batch).over(following))
    is_last = F.col("_ok") == F.col("_last")
    return rows.join(last, [*keys, batch_col]).withColumns({
        CURRENT: is_last, END: F.when(~is_last, run_date_of(batch)), ADDED: batch,
        CLOSED: F.when(is_last, F.col("_next"))}).select(*[col(c) for c in scd2_init(dim).columns], ADDED, CLOSED)


def scd2_stored_versions(dim: DataFrame, first_touch: DataFrame, run_date, keys: Sequence[str] = DEFAULT_KEYS
                         ) -> DataFrame:
    """The versions of ``dim``, as :func:`scd2_lifetimes` has them; ``first_touch`` has ``closed_in`` for each key."""
    dim = scd2_init(dim)
    closed_in = F.when(col(CURRENT), F.col(CLOSED)).alias(CLOSED)
    stored = dim.join(first_touch, list(keys), "left").select(
        *[col(c) for c in dim.columns], F.lit(None).cast(first_touch.schema[CLOSED].dataType).alias(ADDED), closed_in)
    return scd2_fill_end_date(stored, run_date)


def scd2_first_touch(updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id") -> DataFrame:
    """The first batch with each key, as ``closed_in``: it closes what is current in the stored history."""
    return updates.groupBy(*[col(k) for k in keys]).agg(F.min(col(batch_col)).alias(CLOSED))


def scd2_lifetimes(dim: DataFrame, updates: DataFrame, run_date_of: Callable[[Column], Column], first_batch: int,
                   keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id",
                   order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Every version there will be once all batches of ``updates`` are merged, stored ones included.

    ``added_in`` is the batch that brings a version (NULL: stored) and ``closed_in`` the one that closes it (NULL:
    none).  :func:`scd2_after_batch` picks the history after any one batch, as :func:`scd2_apply` would leave it
    merging one batch after another.  Closed stored versions without an end get the run date of ``first_batch``.

    The history is joined to the batches' keys once, however many batches there are.
    """
    keys = check_keys(dim, keys)
    stored = scd2_stored_versions(dim, scd2_first_touch(updates, keys, batch_col), run_date_of(F.lit(first_batch)), keys)
    return stored.unionByName(scd2_new_versions(dim, updates, run_date_of, keys, batch_col, order_by))


def scd2_after_batch(lifetimes: DataFrame, batch: int, run_date_of: Callable[[Column], Column]) -> DataFrame:
    """The history as ``batch`` leaves it, from :func:`scd2_lifetimes`: one scan, nothing is joined or shuffled."""
    closed = F.coalesce(F.col(CLOSED) <= F.lit(batch), F.lit(False))
    return lifetimes.where(F.col(ADDED).isNull() | (F.col(ADDED) <= F.lit(batch))).withColumns({
        CURRENT: F.when(closed, F.lit(False)).otherwise(col(CURRENT)),
        END: F.when(closed, run_date_of(F.col(CLOSED))).otherwise(col(END))}).drop(ADDED, CLOSED)


def scd2_apply_batches(dim: DataFrame, updates: DataFrame, run_date_of: Callable[[Column], Column],
                       keys: Sequence[str] = DEFAULT_KEYS, batch_col: str = "batch_id",
                       order_by: Sequence[str] = DEFAULT_ORDER, first_batch: int | None = None,
                       effective_col: str = EFFECTIVE, current_col: str = CURRENT, end_col: str = END,
                       total_order: bool = False) -> DataFrame:
    """Several batches merged in one pass, as :func:`scd2_apply` would merge them one at a time.

    Batches apply in ``batch_col`` order, batch ``b`` closing versions on
    ``run_date_of(b)`` (a function of a column, so it works per row).  A touched key's
    current stored versions close on the run date of the first batch that touches it.
    Within a batch, a key's rows before its last close on that batch's run date; the
    last one closes on the run date of the next batch that touches the key, or stays
    open.  Closed stored rows without an end take the run date of ``first_batch`` (by
    default the smallest batch present), the first merge of the sequence.  Rows with a
    NULL batch are ignored.

    Plan: one partial aggregate per (key, batch) gives each batch's last order value;
    the next touching batch comes from a window over a key's batches (one row per
    batch, so bounded by the number of batches); the history is read and written once.
    """
    keys = check_keys(dim, keys)
    dim = scd2_init(dim, end_col)
    attrs = _attributes(dim, keys, current_col, end_col, effective_col)
    updates = updates.where(col(batch_col).isNotNull())
    valid, null_rows = split_null_keys(updates, keys)
    missing = [c for c in dim.columns if c not in valid.columns and c not in (end_col, current_col)]
    if missing:
        raise ValueError(f"update columns {missing} are missing")
    if first_batch is None:
        first_batch = updates.agg(F.min(col(batch_col))).first()[0]
    fill = (run_date_of(F.lit(first_batch)).cast("date") if first_batch is not None
            else F.lit(None).cast("date"))
    order = [c for c in order_by if c != batch_col]
    ok = order_key(valid, order, tie_break=() if total_order else [effective_col, *attrs])
    u = valid.withColumns({"_ok": ok, "_R": run_date_of(col(batch_col)).cast("date")})
    kcols = [col(k) for k in keys]

    per_batch = u.groupBy(*kcols, col(batch_col)).agg(F.max("_ok").alias("_mx"))
    following = F.lead(col(batch_col)).over(Window.partitionBy(*kcols).orderBy(col(batch_col)))
    per_batch = per_batch.withColumn("_next_R", run_date_of(following).cast("date"))
    first_touch = per_batch.groupBy(*kcols).agg(F.min(col(batch_col)).alias("_b0"))

    h = dim.join(first_touch, keys, "left")
    expire = F.col("_b0").isNotNull() & col(current_col)
    history = h.withColumns({
        current_col: F.when(expire, F.lit(False)).otherwise(col(current_col)),
        end_col: F.when(expire, run_date_of(F.col("_b0")).cast("date")).otherwise(col(end_col)),
    }).select(*[col(c) for c in dim.columns])

    uj = u.join(per_batch, [*keys, batch_col], "inner")
    earlier = uj.where(F.col("_ok") < F.col("_mx")).withColumns({current_col: F.lit(False), end_col: F.col("_R")})
    tied = uj.where(F.col("_ok") == F.col("_mx"))
    lasts = _keep_one_copy(tied, keys, [batch_col], [c for c in dim.columns if c not in (current_col, end_col)],
                           ["_R", "_next_R"], current_col, end_col, F.col("_next_R"), F.col("_R"))
    nulls = null_rows.withColumns({current_col: F.lit(True), end_col: F.lit(None).cast("date")})
    cols = [col(c) for c in dim.columns]
    out = (history.unionByName(earlier.select(*cols)).unionByName(lasts.select(*cols))
           .unionByName(nulls.select(*cols)))
    return scd2_fill_end_date(out, fill, current_col, end_col)


def scd2_apply_chained(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                       order_by: Sequence[str] = DEFAULT_ORDER, effective_col: str = EFFECTIVE,
                       current_col: str = CURRENT, end_col: str = END,
                       keep_order_columns: bool = False, total_order: bool = False) -> DataFrame:
    """Type 2 merge that re-chains every touched key's versions on effective dates.

    Keys not in the batch keep their rows.  For a touched key, stored and new rows order
    by ``effective_date`` (NULLs first); on equal dates stored rows come first (by
    ``end_date`` NULLs last, then attributes NULLs first), then new rows by ``order_by``.
    Each row ends where the next begins; the last is current and open.  A version
    superseded on its first day gets an empty interval.  Row count = history + batch.

    With ``keep_order_columns`` the batch's ordering columns (such as ``seq``) are kept in
    the output; stored rows that carry them then sort like new rows, so loading batches
    one after another orders same-day versions exactly as one combined load would.
    With ``total_order`` new rows order by ``order_by`` alone (see
    :func:`dimflow.operators.changes.collapse_updates`).
    """
    keys = check_keys(dim, keys)
    dim = scd2_init(dim, end_col)
    valid, null_rows = split_null_keys(updates, keys)
    extra = [c for c in order_by if c != effective_col and c in valid.columns and c not in keys]
    carried = [c for c in extra if c in dim.columns]
    base_cols = [c for c in dim.columns if c not in carried]
    out_cols = base_cols + (extra if keep_order_columns else [])
    attrs = [c for c in _attributes(dim, keys, current_col, end_col, effective_col) if c not in carried]
    types = {c: valid.schema[c].dataType for c in extra}

    def with_extra(df: DataFrame) -> list:
        return [col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in extra]

    key_set = distinct_keys(valid, keys)
    h = _touched(dim, key_set, keys)
    untouched = h.where(F.col("_touched").isNull()).select(*[col(c) for c in base_cols], *with_extra(h))
    has_order = (F.lit(False) if not carried
                 else reduce(lambda a, b: a | b, [col(c).isNotNull() for c in carried]))
    stored = h.where(F.col("_touched").isNotNull()).select(
        *[col(c) for c in base_cols], *with_extra(h), F.when(has_order, 1).otherwise(0).alias("_src"))
    new = (valid.withColumns({current_col: F.lit(True), end_col: F.lit(None).cast("date")})
           .select(*[col(c) for c in base_cols], *with_extra(valid), F.lit(1).alias("_src")))
    rows = stored.unionByName(new)
    is_stored, is_new = F.col("_src") == 0, F.col("_src") == 1
    orderable = [a for a in attrs if not dim.schema[a].dataType.simpleString().startswith("map")]
    ok = F.struct(col(effective_col).alias("o0"), F.col("_src").alias("o1"),
                  F.when(is_stored, col(end_col).isNull()).alias("o2"),
                  F.when(is_stored, col(end_col)).alias("o3"),
                  *[F.when(is_stored, col(a)).alias(f"s{i}") for i, a in enumerate(orderable)],
                  *[F.when(is_new, col(c)).alias(f"n{i}") for i, c in enumerate(extra)],
                  *[F.when(is_new, col(a)).alias(f"t{i}") for i, a in enumerate(() if total_order else orderable)])
    chained = _chain(rows, keys, ok, effective_col, current_col, end_col)
    nulls = scd2_open_versions(null_rows, current_col, end_col)
    nulls = nulls.select(*[col(c) for c in base_cols], *with_extra(nulls))
    return (untouched.unionByName(chained.select(*[col(c) for c in base_cols], *[col(c) for c in extra]))
            .unionByName(nulls).select(*[col(c) for c in out_cols]))


def scd2_stats(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               current_col: str = CURRENT) -> DataFrame:
    """One row of counts for a Type 2 merge: total, unchanged, expired, new, retained.

    ``unchanged`` = history rows of keys not in the batch, ``expired`` = current rows of
    touched keys, ``retained`` = their other rows, ``new`` = batch rows.  History rows are
    tagged through one join with the batch's key set and counted with batch rows in one
    aggregate.
    """
    keys = check_keys(dim, keys)
    valid, _ = split_null_keys(updates, keys)
    h = _touched(dim, distinct_keys(valid, keys), keys)
    tag = (F.when(F.col("_touched").isNull(), F.lit("unchanged"))
           .when(col(current_col), F.lit("expired")).otherwise(F.lit("retained")))
    tags = h.select(tag.alias("_tag")).unionByName(updates.select(F.lit("new").alias("_tag")))
    t = F.col("_tag")
    return tags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == "unchanged").alias("unchanged"),
        F.count_if(t == "expired").alias("expired"),
        F.count_if(t == "new").alias("new"),
        F.count_if(t == "retained").alias("retained"),
    )


def scd2_batch_stats(dim: DataFrame, updates: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     batch_col: str = "batch_id", batches: DataFrame | None = None,
                     current_col: str = CURRENT) -> DataFrame:
    """Per batch, the :func:`scd2_stats` counts of loading ``updates`` batch by batch in run-date mode.

    Columns: ``batch_col``, total, unchanged, expired, new, retained.  Nothing is merged:
    a key's rows before batch ``b`` are its stored rows plus its rows in earlier batches,
    and after any batch touched it a key has exactly one current row.  ``batches`` (one
    column, ``batch_col``) lists batches to report even when they have no rows.

    Plan: per-key stored counts and per-(key, batch) new rows are partial aggregates; a
    key's earlier batches come from a window over its batches (one row per batch), and
    the running table size from a window over the per-batch totals (one row per batch).
    """
    keys = check_keys(dim, keys)
    kcols = [col(k) for k in keys]
    b = col(batch_col)
    updates = updates.where(b.isNotNull())
    valid, _ = split_null_keys(updates, keys)
    stored = dim.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_h_rows"),
                                     F.count_if(col(current_col)).alias("_h_cur"))
    per_kb = valid.groupBy(*kcols, b).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*kcols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_kb = per_kb.withColumns({"_new_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
                                 "_touched_before": F.count(F.lit(1)).over(earlier) > 0})
    j = per_kb.join(stored, keys, "left")
    rows_before = F.coalesce(F.col("_h_rows"), F.lit(0)) + F.col("_new_before")
    cur_before = F.when(F.col("_touched_before"), F.lit(1)).otherwise(F.coalesce(F.col("_h_cur"), F.lit(0)))
    touched = j.groupBy(b).agg(F.sum(cur_before).alias("expired"),
                               F.sum(rows_before - cur_before).alias("retained"))
    new = updates.groupBy(b).agg(F.count(F.lit(1)).alias("new"))
    listed = new.select(b)
    if batches is not None:
        listed = listed.unionByName(batches.select(b)).distinct()
    per_batch = (listed.join(new, batch_col, "left").join(touched, batch_col, "left")
                 .select(b, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("new", "expired", "retained")]))
    # The stored table enters the running size as a leading row with no batch.
    btype = updates.schema[batch_col].dataType
    stored_row = dim.agg(F.count(F.lit(1)).cast("bigint").alias("new")).select(
        F.lit(None).cast(btype).alias(batch_col), "new", F.lit(0).cast("bigint").alias("expired"),
        F.lit(0).cast("bigint").alias("retained"))
    before = Window.orderBy(b.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    out = (per_batch.unionByName(stored_row)
           .withColumn("_before", F.coalesce(F.sum("new").over(before), F.lit(0)))
           .where(b.isNotNull()))
    return out.select(b, (F.col("_before") + F.col("new")).cast("bigint").alias("total"),
                      (F.col("_before") - F.col("expired") - F.col("retained")).cast("bigint").alias("unchanged"),
                      "expired", "new", "retained")


def scd2_align(dim: DataFrame, snapshot: DataFrame, attrs: Sequence[str], run_date=None,
               keys: Sequence[str] = DEFAULT_KEYS, status_col: str = "status") -> DataFrame:
    """Bring history in line with a full snapshot (one row per key), and say what happened to each row.

    A current version stays when the snapshot row of its key has equal ``attrs`` (NULL equals NULL).
    Otherwise, also when the key has vanished, it closes on the run date.  Snapshot rows of keys
    left without a current version are appended as open ones, and closed versions without an end
    get the run date.  ``status_col`` is unchanged, expired, filled or new.
    """
    keys = check_keys(dim, keys)
    R = _date(run_date)
    given = snapshot.select(*[col(k) for k in keys], F.struct(*[col(a) for a in attrs]).alias("_given"))
    status = (F.when(col(CURRENT) & ~F.struct(*[col(a) for a in attrs]).eqNullSafe(F.col("_given")), "expired")
              .when((col(CURRENT) == F.lit(False)) & col(END).isNull(), "filled").otherwise("unchanged"))
    old = dim.join(given, keys, "left").withColumn(status_col, status)
    kept = old.where(col(CURRENT) & (col(status_col) == "unchanged")).select(*[col(k) for k in keys]).distinct()
    new = scd2_open_versions(snapshot.join(kept, keys, "left_anti")).withColumn(status_col, F.lit("new"))
    expired = col(status_col) == "expired"
    closed = old.withColumns({CURRENT: F.when(expired, F.lit(False)).otherwise(col(CURRENT)),
                              END: F.when(expired | (col(status_col) == "filled"), R).otherwise(col(END))})
    columns = [col(c) for c in [*dim.columns, status_col]]
    return closed.select(*columns).unionByName(new.select(*columns))
