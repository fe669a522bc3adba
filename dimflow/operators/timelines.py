"""Customer history on two timelines, and where two accounts of history disagree.

Both reduce a customer's rows to one per day first, by aggregates that combine on each map task.
What is left of a customer is bounded by the calendar, however many rows it has, so it can be read
in order by one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.ordering import last_non_null, order_key

ALWAYS = -1 << 31  # day number of what has always been known
KEY = "customer_id"


def last_stored(history: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """The last version of each customer and effective date: ``attrs`` in a struct ``stored``.

    Versions of one day order by end date (open ones last), then by ``attrs``.  Rows without a key
    or an effective date are left out.
    """
    order = order_key(history, ["end_date"], nulls_last=["end_date"], tie_break=attrs)
    return (history.where(F.col(KEY).isNotNull() & F.col("effective_date").isNotNull()).groupBy(KEY, "effective_date")
            .agg(F.max_by(F.struct(*attrs), order).alias("stored")))


def _next_known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each day of a customer, which later day follows it, from when and until when that is known."""
    for batch in batches:
        out = []
        for key, days, known in zip(batch[KEY], batch["days"], batch["known"]):
            n = len(days)
            sooner = [n] * n  # the next day that was known before this one
            for i in range(n - 2, -1, -1):
                j = i + 1
                while j < n and known[j] >= known[i]:
                    j = sooner[j]
                sooner[i] = j
            for i in range(n):
                j, until = i + 1, None
                while j < n and (until is None or until > known[i]):
                    if until is None or known[j] < until:
                        out.append((key, days[i], days[j], max(known[i], known[j]), until))
                    until, j = known[j], sooner[j]
                if until is None or until > known[i]:
                    out.append((key, days[i], None, known[i], until))
        found = pd.DataFrame(out, columns=[KEY, "day", "next_day", "since", "until"])
        yield found.astype({"next_day": "Int64", "until": "Int64"})


def _date(days: Column) -> Column:
    return F.when(days > ALWAYS, F.date_from_unix_date(days.cast("int")))


def two_timelines(history: DataFrame, changes: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Versions with the days on which they hold and the days on which that was known.

    ``history`` has always been known.  ``changes`` (clean: valid keys, each ``seq`` once) are known from the
    day of ``loaded_at`` on.  Of the versions of one effective date the change with the greatest ``seq`` known so
    far shows, else the last stored one.  A version holds from ``valid_from`` up to ``valid_to``, the
    customer's next effective date known so far.  Each row is true from ``known_from`` (null: always) up to
    ``known_to`` (null: still), so for any two days a customer has at most one version.  Rows without an
    effective date are left out.

    Plan: versions and effective dates are aggregated to one row per customer, effective date and
    load day before any window.  Only customers with changes pass through Python, as two short lists.
    """
    versions = last_stored(history, attrs).select(KEY, "effective_date", F.lit(ALWAYS).alias("known"),
                                                  F.lit(None).cast("long").alias("seq"), F.col("stored").alias("values"))
    loaded = F.unix_date(F.to_date("loaded_at"))
    new = (changes.where(F.col("effective_date").isNotNull()).groupBy(KEY, "effective_date", loaded.alias("known"))
           .agg(F.max("seq").alias("seq"), F.max_by(F.struct(*attrs), "seq").alias("values")))
    versions = versions.unionByName(new)
    later = Window.partitionBy(KEY, "effective_date").orderBy(F.desc_nulls_last("seq")).rowsBetween(
        Window.unboundedPreceding, -1)
    shown = versions.withColumn("replaced", F.min("known").over(later)).where("replaced IS NULL OR replaced > known")

    first = versions.groupBy(KEY, "effective_date").agg(F.min("known").alias("known"))
    days = first.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct(
        F.unix_date("effective_date").alias("day"), "known"))).alias("days"))
    changed = F.exists("days", lambda d: d["known"] > ALWAYS)
    followed = (days.where(changed).select(KEY, F.col("days.day").alias("days"), F.col("days.known").alias("known"))
                .mapInPandas(_next_known, f"{KEY} string, day long, next_day long, since long, until long"))
    nothing = F.lit(None).cast("long")
    stored = days.where(~changed).select(KEY, F.inline(F.transform("days", lambda d, i: F.struct(
        d["day"].cast("long").alias("day"), F.get("days", i + 1)["day"].cast("long").alias("next_day"),
        F.lit(ALWAYS).cast("long").alias("since"), nothing.alias("until")))))
    spans = followed.unionByName(stored).withColumn("effective_date", F.date_from_unix_date(F.col("day").cast("int")))
    since, until = F.greatest("since", "known"), F.least("until", "replaced")
    return (shown.join(spans, [KEY, "effective_date"]).where(until.isNull() | (since < until))
            .select(KEY, "values.*", F.col("effective_date").alias("valid_from"), _date(F.col("next_day")).alias("valid_to"),
                    _date(since).alias("known_from"), _date(until).alias("known_to")))


def as_known(timelines: DataFrame, valid_on, known_on) -> DataFrame:
    """The versions that held on one day, as they were known on another."""
    out = timelines
    for day, kind in ((valid_on, "valid"), (known_on, "known")):
        day, start, end = F.lit(str(day)).cast("date"), F.col(f"{kind}_from"), F.col(f"{kind}_to")
        out = out.where((start.isNull() | (start <= day)) & (end.isNull() | (day < end)))
    return out


def disagreements(history: DataFrame, changes: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Periods in which stored history and the change feed give a customer's attribute different values.

    On each day the stored value is that of the last version effective by then, and the feed's the last one set
    by then, in order of effective date and ``seq``.  ``changes`` must be clean.  Days before the feed's first value
    are not compared, and a null differs from every value.  Rows without an effective date are left out.

    Plan: both sides become one row per customer and day, and one sweep in order of days carries their
    values forward and finds where they change next.  Only differing periods become rows.  ``from_date``
    and ``to_date`` (null: endless) bound the longest run without a change.
    """
    stored = last_stored(history, attrs).select("*", *[F.lit(None).cast(changes.schema[a].dataType).alias(a) for a in attrs])
    feed = (changes.where(F.col("effective_date").isNotNull()).groupBy(KEY, "effective_date")
            .agg(*[last_non_null(a, F.col("seq")).alias(a) for a in attrs]))
    days = stored.unionByName(feed, allowMissingColumns=True).groupBy(KEY, "effective_date").agg(
        F.max("stored").alias("stored"), *[F.max(a).alias(a) for a in attrs])
    so_far = Window.partitionBy(KEY).orderBy("effective_date").rowsBetween(Window.unboundedPreceding, 0)
    held = days.select(KEY, "effective_date", F.last("stored", ignorenulls=True).over(so_far).alias("stored"),
                       *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in attrs])
    by_day = Window.partitionBy(KEY).orderBy("effective_date")
    pairs = held.select(KEY, "effective_date", *[F.struct(
        F.col("stored")[a].cast("string").alias("stored_value"), F.col(a).cast("string").alias("feed_value")).alias(a)
        for a in attrs])
    changed = pairs.withColumns({f"_from_{a}": F.when(~F.lag(a).over(by_day).eqNullSafe(F.col(a)), F.col("effective_date"))
                                 for a in attrs})
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    spans = changed.withColumns({f"_to_{a}": F.min(f"_from_{a}").over(later) for a in attrs})
    periods = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"_from_{a}").alias("from_date"),
                                 F.col(f"_to_{a}").alias("to_date"), F.col(a)["stored_value"].alias("stored_value"),
                                 F.col(a)["feed_value"].alias("feed_value")) for a in attrs])
    return spans.select(KEY, F.inline(F.filter(periods, lambda p: p["from_date"].isNotNull() & p["feed_value"].isNotNull()
                                               & ~p["stored_value"].eqNullSafe(p["feed_value"]))))
