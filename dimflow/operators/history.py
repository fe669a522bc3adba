"""Reports and maintenance over a stored Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.neighbors import LARGE_KEY, day_bucket, neighbor, neighbor_by_bucket, split_large_keys
from dimflow.functions.ordering import order_key, sort_columns
from dimflow.operators.common import DEFAULT_KEYS, check_keys, col, qcol

ATTRS = ("name", "address", "city", "segment", "credit_score")


def _same(a: str, b: str, names: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [qcol(a, c).eqNullSafe(qcol(b, c)) for c in names])


def version_counts(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key: versions, current versions (NULL flag is not current), first and last effective date."""
    keys = check_keys(history, keys)
    return history.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.min("effective_date").alias("first_effective"),
        F.max("effective_date").alias("last_effective"))


def integrity_report(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Keys whose history is damaged, with counts of each kind of damage.

    Rows order by effective date, then end date (NULLs last).  For each adjacent pair an
    open or late end is an overlap and an early end a gap.  Keys are reported when they do
    not have exactly one current row or any other count is above zero.
    """
    keys = check_keys(history, keys)
    ok = order_key(history, ["effective_date", "end_date"], nulls_last=["end_date"])
    linked = neighbor(history, keys, ok, day_bucket("effective_date"), ["effective_date"], out="_next",
                      copies=True)
    nxt = F.col("_next.effective_date")
    has_next = F.col("_next").isNotNull()
    end = F.col("end_date")
    overlap = has_next & (end.isNull() | (end > nxt))
    gap = has_next & end.isNotNull() & (end < nxt)
    agg = linked.groupBy(*[col(k) for k in keys]).agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if((F.col("is_current") == F.lit(False)) & end.isNull()).alias("closed_without_end"),
        F.count_if(F.col("is_current").isNull()).alias("null_flags"),
        F.count_if(overlap).alias("overlaps"),
        F.count_if(gap).alias("gaps"))
    return agg.where((F.col("current_rows") != 1) | (F.col("closed_without_end") > 0)
                     | (F.col("null_flags") > 0) | (F.col("overlaps") > 0) | (F.col("gaps") > 0))


def compact(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, attrs: Sequence[str] = ATTRS,
            large: int = LARGE_KEY) -> DataFrame:
    """Merge runs of consecutive versions whose attributes are all equal (NULL equals NULL).

    A run becomes one row: its attributes, the first row's ``effective_date`` and the last
    row's ``end_date`` and ``is_current``.  Rows order by effective date, end date (NULLs
    last), then the other columns.  Compacting twice equals compacting once, and A, B, A
    stays three rows.

    Plan: rows of keys with at most ``large`` versions are shuffled and sorted once, and all is read off
    in that order.  For other keys, run starts are found from each row's previous row and run ends from
    the next run start, both with the key-and-day split neighbour lookup.
    """
    keys = check_keys(history, keys)
    attrs = list(attrs)
    few, many = split_large_keys(history, keys, large)
    rest = [c for c in history.columns if c not in (*keys, "effective_date", "end_date")
            and "map<" not in history.schema[c].dataType.simpleString()]
    in_order = Window.partitionBy(*[col(k) for k in keys]).orderBy(
        *sort_columns(["effective_date", "end_date", *rest], nulls_last=["end_date"]))
    values, end = F.struct(*[col(a) for a in attrs]), F.struct("end_date", "is_current")
    bounds = few.withColumns({"_starts": ~values.eqNullSafe(F.lag(values).over(in_order)),
                              "_ends": ~values.eqNullSafe(F.lead(values).over(in_order))}).where("_starts OR _ends")
    runs = (bounds.withColumn("_end", F.when(F.col("_ends"), end).otherwise(F.lead(end).over(in_order))).where("_starts")
            .withColumns({"end_date": F.col("_end.end_date"), "is_current": F.col("_end.is_current")}))
    runs = runs.select(*[col(c) for c in history.columns])
    return runs if many is None else runs.unionByName(_compact_large(many, keys, attrs))


def _compact_large(history: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """:func:`compact` for keys with many versions, each key spread over many tasks."""
    rest = [c for c in history.columns if c not in (*keys, "effective_date", "end_date")]
    ok = order_key(history, ["effective_date", "end_date"], nulls_last=["end_date"], tie_break=rest)
    h = history.withColumn("_ok", ok)
    bucket = day_bucket("effective_date")
    prev = neighbor_by_bucket(h, keys, F.col("_ok"), bucket, [*attrs, "end_date", "is_current"], "_prev", "prev",
                              copies=True)
    differs = ~reduce(lambda x, y: x & y, [col(c).eqNullSafe(F.col(f"_prev.`{c}`")) for c in attrs])
    starts = prev.where(F.col("_prev").isNull() | differs).withColumns({
        "_prev_end": F.col("_prev.end_date"), "_prev_cur": F.col("_prev.is_current")}).drop("_prev")
    linked = neighbor_by_bucket(starts, keys, F.col("_ok"), bucket, ["_prev_end", "_prev_cur"], "_nstart", "next")
    last = h.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(F.col("end_date").alias("e"), F.col("is_current").alias("c")), F.col("_ok")).alias("_last"))
    with_next = linked.where(F.col("_nstart").isNotNull()).withColumns({
        "end_date": F.col("_nstart._prev_end"), "is_current": F.col("_nstart._prev_cur")})
    final_runs = (linked.where(F.col("_nstart").isNull()).drop("end_date", "is_current")
                  .join(last, keys, "inner")
                  .withColumns({"end_date": F.col("_last.e"), "is_current": F.col("_last.c")}))
    cols = [col(c) for c in history.columns]
    return with_next.select(*cols).unionByName(final_runs.select(*cols))


def _winners(history: DataFrame, keys: list[str], tracked: str) -> DataFrame:
    """One version per (key, effective date): the current one, then the greatest ``tracked``."""
    pick = F.struct(F.coalesce(F.col("is_current"), F.lit(False)).alias("c"), col(tracked).alias("t"))
    return history.groupBy(*[col(k) for k in keys], F.col("effective_date")).agg(
        F.max_by(col(tracked), pick).alias(tracked))


def _intervals(history: DataFrame, keys: list[str], tracked: str) -> DataFrame:
    """Per key, ``[effective_date, next effective_date)`` of each winning version."""
    w = _winners(history, keys, tracked)
    ok = F.struct(F.col("effective_date"))
    linked = neighbor(w, keys, ok, day_bucket("effective_date"), ["effective_date"], out="_next")
    return linked.withColumn("next_effective", F.col("_next.effective_date")).drop("_next")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_start(i: Column) -> Column:
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def monthly_snapshot(history: DataFrame, first_month_end, last_month_end, keys: Sequence[str] = DEFAULT_KEYS,
                     tracked: str = "segment") -> DataFrame:
    """Keys per ``tracked`` value at every month end in a range, as of each date.

    A key's version on date m is its row with the greatest effective date not after m
    (ties: the current row, then the greatest value).  Each version is expanded only to
    the month ends it covers, so no key is paired with dates outside its validity.
    """
    keys = check_keys(history, keys)
    lo_d = F.lit(str(first_month_end)).cast("date")
    hi_d = F.lit(str(last_month_end)).cast("date")
    iv = _intervals(history, keys, tracked)
    # first month end >= effective_date, last month end < next_effective
    first_i = _month_index(F.greatest(F.col("effective_date"), lo_d))
    upto = F.least(F.coalesce(F.date_sub(F.col("next_effective"), 1), hi_d), hi_d)
    last_i = F.when(F.last_day(upto) == upto, _month_index(upto)).otherwise(_month_index(upto) - 1)
    months = iv.where(first_i <= last_i).withColumn("_m", F.explode(F.sequence(first_i, last_i)))
    return (months.withColumn("month_end", F.last_day(_month_start(F.col("_m"))))
            .groupBy("month_end", col(tracked)).agg(F.count(F.lit(1)).alias("customers")))


def growth_by_month(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Versions and distinct keys per month of effective date, with the running total.

    The running total is a window over the per-month aggregate, whose size is the number
    of months, not of rows.
    """
    per_month = (history.withColumn("month", F.trunc("effective_date", "month"))
                 .where(F.col("month").isNotNull())
                 .groupBy("month").agg(F.count(F.lit(1)).alias("versions"),
                                      F.countDistinct(col(key)).alias("keys")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("total_versions", F.sum("versions").over(w))


def as_of_join(facts: DataFrame, history: DataFrame, key: str, at: Column, tracked: str = "segment",
               out: str | None = None, lo=None, hi=None) -> DataFrame:
    """Each fact row with ``tracked`` of its key's version valid on date ``at``.

    The version is the key's row with the greatest effective date not after ``at`` (ties:
    the current row, then the greatest value); NULL when the key is unknown or the date is
    before its first version.  Versions are expanded to the months they cover within
    ``[lo, hi]`` and joined on (key, month) plus the date range, so a fact row meets one or
    two candidates rather than every version of its key, and a hot key is spread by month.
    """
    out = out or tracked
    iv = _intervals(history, [key], tracked)
    lo_i = _month_index(F.lit(str(lo)).cast("date")) if lo is not None else None
    hi_i = _month_index(F.lit(str(hi)).cast("date")) if hi is not None else None
    start = _month_index(F.col("effective_date"))
    stop = _month_index(F.coalesce(F.date_sub(F.col("next_effective"), 1), F.lit(str(hi)).cast("date")
                                   if hi is not None else F.col("effective_date")))
    if lo_i is not None:
        start = F.greatest(start, lo_i)
    if hi_i is not None:
        stop = F.least(stop, hi_i)
    versions = (iv.where(start <= stop).withColumn("_m", F.explode(F.sequence(start, stop)))
                .select(col(key).alias("_vk"), "_m", F.col("effective_date").alias("_ve"),
                        F.col("next_effective").alias("_vn"), col(tracked).alias(f"_v_{tracked}")))
    f = facts.withColumn("_at", at.cast("date")).withColumn("_fm", _month_index(F.col("_at")))
    cond = ((f[key] == versions["_vk"]) & (f["_fm"] == versions["_m"]) & (versions["_ve"] <= f["_at"])
            & (versions["_vn"].isNull() | (f["_at"] < versions["_vn"])))
    j = f.join(versions, cond, "left")
    return j.withColumn(out, F.col(f"_v_{tracked}")).drop("_vk", "_m", "_ve", "_vn", f"_v_{tracked}", "_at", "_fm")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  attrs: Sequence[str] = ATTRS) -> DataFrame:
    """Per key: 'insert' (new only), 'delete' (old only) or 'update' (no old row equals the new one).

    Keys whose old row equals the new row on ``attrs`` (NULL equals NULL) are not output.
    """
    keys = check_keys(new, keys)
    n = new.select(*[col(k) for k in keys], *[col(a) for a in attrs]).alias("n")
    o = old.select(*[col(k) for k in keys], *[col(a) for a in attrs]).alias("o")
    cond = reduce(lambda x, y: x & y, [qcol("n", k) == qcol("o", k) for k in keys])
    j = n.withColumn("_n", F.lit(True)).alias("n").join(o.withColumn("_o", F.lit(True)).alias("o"), cond, "full")
    key_cols = [F.coalesce(qcol("n", k), qcol("o", k)).alias(k) for k in keys]
    same = _same("n", "o", attrs) & F.col("n._n").isNotNull() & F.col("o._o").isNotNull()
    agg = j.groupBy(*key_cols).agg(F.max(F.col("n._n")).alias("_hn"), F.max(F.col("o._o")).alias("_ho"),
                                   F.max(same).alias("_eq"))
    status = (F.when(F.col("_ho").isNull(), F.lit("insert")).when(F.col("_hn").isNull(), F.lit("delete"))
              .when(~F.col("_eq"), F.lit("update")))
    return agg.withColumn("status", status).where(F.col("status").isNotNull()).select(*keys, "status")


def backdated(history: DataFrame, changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Change rows dated before their key's current version (greatest current effective date)."""
    keys = check_keys(history, keys)
    cur = (history.where(F.col("is_current")).groupBy(*[col(k) for k in keys])
           .agg(F.max("effective_date").alias("current_effective_date")))
    c = changes.where(F.col("effective_date").isNotNull())
    return (c.join(cur, keys, "inner").where(F.col("effective_date") < F.col("current_effective_date"))
            .select(*[col(k) for k in keys], "seq", "effective_date", "current_effective_date"))


def audit_trail(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, attrs: Sequence[str] = ATTRS) -> DataFrame:
    """One row per attribute that differs between consecutive versions: old and new value and the date.

    Versions order by effective date, end date (NULLs last), then the attributes.  Values compare
    exactly, NULL equals NULL, and both are given as text.
    """
    keys = check_keys(history, keys)
    ok = order_key(history, ["effective_date", "end_date"], nulls_last=["end_date"], tie_break=attrs)
    linked = neighbor(history, keys, ok, day_bucket("effective_date"), attrs, out="_prev", direction="prev",
                      copies=True)
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"_prev.`{a}`").cast("string").alias("old_value"),
                               col(a).cast("string").alias("new_value")) for a in attrs])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return linked.where(F.col("_prev").isNotNull()).select(
        *[col(k) for k in keys], F.inline(changed), F.col("effective_date").alias("changed_on"))
