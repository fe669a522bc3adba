"""Jobs that relate purchases to the customer version of their day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from dimflow.functions.neighbors import day_bucket, neighbor
from dimflow.functions.ordering import order_key
from dimflow.operators import activity
from dimflow.operators.as_of import SEGMENT_FIELDS, busy_keys, divided, latest_on_day, segment_versions
from dimflow.operators.reports import dedupe, norm_text
from dimflow.operators.skew import distinct_totals
from dimflow.session import new_folder
from dimflow.sources.storage import write_new, write_report
from dimflow.sources.tables import HISTORY_COLUMNS, PURCHASE_COLUMNS, read_table

NO_CUSTOMER_KEY = -1
_PURCHASES_PER_TASK = 150_000


def _segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_versions(read_table(spark, base_dir, "customer_history"),
                            read_table(spark, base_dir, "customer_changes"))


def closed_month_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue by segment and currency as known when the month closed, and as known now.

    The reported figures leave out purchases and customer changes that arrived after the close.
    Purchases are summed per buyer and day before segments are looked up.
    """
    month = F.trunc("purchased_at", "month")
    purchases = read_table(spark, base_dir, "purchases").withColumns({
        "day": F.to_date("purchased_at"), "currency": norm_text(F.col("currency")),
        "in_time": F.col("ingested_at") < F.add_months(month, 1).cast("timestamp_ntz")})
    # A buyer's purchases are brought together once, for leaving out copies, for the sums and for the segments.
    busy, rows = busy_keys(purchases)
    tasks = max(1, math.ceil(rows / _PURCHASES_PER_TASK))
    daily = distinct_totals(divided(purchases, busy, "day", tasks=tasks), ["customer_id", "part", "day", "currency", "in_time"],
                            "purchase_id", "amount_cents", count_name="purchases", sum_name="cents")
    dated = latest_on_day(daily, _segments(spark, base_dir), SEGMENT_FIELDS, known="loaded_at", busy=busy,
                          tasks=tasks)
    totals = (dated.groupBy(F.trunc("day", "month").alias("month"), "currency", "in_time",
                            F.col("known_version.segment").alias("reported"), F.col("version.segment").alias("final"))
              .agg(F.sum("purchases").alias("purchases"), F.sum("cents").alias("cents")))

    now = F.col("now")
    views = (totals.withColumn("now", F.explode(F.array(F.lit(False), F.lit(True)))).where("now OR in_time")
             .withColumn("segment", norm_text(F.when(now, F.col("final")).otherwise(F.col("reported")))))
    return views.groupBy("month", "segment", "currency").agg(
        F.coalesce(F.sum(F.when(~now, F.col("purchases"))), F.lit(0)).cast("long").alias("reported_purchases"),
        F.sum(F.when(~now, F.col("cents"))).cast("long").alias("reported_cents"),
        F.coalesce(F.sum(F.when(now, F.col("purchases"))), F.lit(0)).cast("long").alias("final_purchases"),
        F.sum(F.when(now, F.col("cents"))).cast("long").alias("final_cents"))


def segment_move_effect(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Purchases in the ``days`` before and after customers' moves between segments.

    Moves too near the first or last purchase date for a whole period are left out.  A period's
    purchases are the difference of two running totals, so no move meets single purchases.
    """
    purchases = read_table(spark, base_dir, "purchases").withColumn("day", F.to_date("purchased_at"))
    versions = _segments(spark, base_dir).drop("loaded_at").withColumn("segment", norm_text(F.col("segment")))
    linked = neighbor(versions, ["customer_id"], order_key(versions, ["effective_date", *SEGMENT_FIELDS]),
                      day_bucket("effective_date"), ["segment"], out="before", direction="prev", copies=True)
    first_day, last_day = purchases.agg(F.min("day"), F.max("day")).first()
    moves = (linked.where("before.segment <> segment")
             .where((F.date_sub("effective_date", days) >= F.lit(first_day))
                    & (F.date_add("effective_date", days - 1) <= F.lit(last_day)))
             .groupBy("customer_id", "effective_date", F.col("before.segment").alias("from_segment"),
                      F.col("segment").alias("to_segment")).agg(F.count(F.lit(1)).alias("moves")))

    # Running totals at three days give both periods: before = b - a, after = c - b.
    def total_at(offset: int, before: int, after: int, counted: int):
        return F.struct(F.date_add("effective_date", offset).alias("day"), F.lit(before).alias("to_before"),
                        F.lit(after).alias("to_after"), F.lit(counted).alias("counted"))

    asked = moves.select("customer_id", "from_segment", "to_segment", "moves", F.inline(F.array(
        total_at(-days - 1, -1, 0, 0), total_at(-1, 1, -1, 1), total_at(days - 1, 0, 1, 0))))
    daily = (purchases.where("customer_id IS NOT NULL").groupBy("customer_id", "day")
             .agg(F.countDistinct("purchase_id").alias("purchases")))
    running = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (daily.unionByName(asked, allowMissingColumns=True)
              .withColumn("total", F.coalesce(F.sum("purchases").over(running), F.lit(0)) * F.col("moves"))
              .where("moves IS NOT NULL"))
    return totals.groupBy("from_segment", "to_segment").agg(
        F.sum(F.col("moves") * F.col("counted")).alias("moves"),
        F.sum(F.col("total") * F.col("to_before")).alias("purchases_before"),
        F.sum(F.col("total") * F.col("to_after")).alias("purchases_after"))


def keyed_versions(history: DataFrame) -> DataFrame:
    """One row per customer and effective date with a positive ``customer_key`` made from the two.

    Of several rows, the current one describes the version, then the greatest segment.  The key is a
    hash, so it stays the same on every run.  Where two versions share a hash, which takes
    billions of them, all but the oldest take another one.
    """
    rank = F.struct(F.coalesce("is_current", F.lit(False)), "segment", "end_date", "name", "address", "city",
                    "credit_score")
    rest = [c for c in HISTORY_COLUMNS if c not in ("customer_id", "effective_date")]
    one = (history.groupBy("customer_id", "effective_date").agg(F.max_by(F.struct(*rest), rank).alias("_v"))
           .select("customer_id", "effective_date", "_v.*"))

    def positive_hash(*extra):
        return F.greatest(F.xxhash64("customer_id", "effective_date", *extra).bitwiseAND(F.lit((1 << 63) - 1)), F.lit(1))

    shared = Window.partitionBy("customer_key").orderBy("effective_date", "customer_id")
    return (one.withColumn("customer_key", positive_hash()).withColumn("_n", F.row_number().over(shared))
            .withColumn("customer_key", F.when(F.col("_n") == 1, F.col("customer_key")).otherwise(positive_hash("_n")))
            .select("customer_key", *HISTORY_COLUMNS))


def purchase_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases as a fact table that refers to the customer version valid on the purchase date.

    Writes ``customers`` (all versions and the member for unknown buyers, key -1), ``facts`` and a
    report of how many purchases refer to that member.
    """
    out = new_folder(spark, "purchase_fact_load")
    versions = keyed_versions(read_table(spark, base_dir, "customer_history"))
    unknown = spark.range(1).select(F.lit(NO_CUSTOMER_KEY).cast("long").alias("customer_key"))
    write_new(versions.unionByName(unknown, allowMissingColumns=True), f"{out}/customers")
    versions = spark.read.parquet(f"{out}/customers").where(F.col("customer_key") != NO_CUSTOMER_KEY)

    purchases = dedupe(read_table(spark, base_dir, "purchases"), "purchase_id").withColumn(
        "day", F.to_date("purchased_at"))
    days = read_table(spark, base_dir, "purchases").select("customer_id", F.to_date("purchased_at").alias("day")).distinct()
    seen = Observation()
    facts = (purchases.join(latest_on_day(days, versions, ["customer_key"]), ["customer_id", "day"], "left")
             .select(*PURCHASE_COLUMNS,
                     F.coalesce("version.customer_key", F.lit(NO_CUSTOMER_KEY)).alias("customer_key"),
                     F.col("version.effective_date").alias("version_date"))
             .observe(seen, F.count(F.lit(1)).alias("purchases"),
                      F.count_if(F.col("customer_key") == NO_CUSTOMER_KEY).alias("unknown_customer")))
    write_new(facts, f"{out}/facts")
    write_report(spark, f"{out}/report", seen.get)
    return spark.read.parquet(f"{out}/facts")


def purchase_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's purchases in sessions of less than 30 minutes between neighbours."""
    return activity.purchase_sessions(read_table(spark, base_dir, "purchases"))


def active_buyers_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers of the last 7, 30 and 90 days, from one small stored summary for each day."""
    daily = activity.daily_buyers(read_table(spark, base_dir, "purchases"))
    path = write_new(daily, new_folder(spark, "daily_buyers"))
    return activity.active_buyers(spark.read.parquet(path), (7, 30, 90))


# Reference SQL (DuckDB) over the tables registered as views under their own names.
PURCHASE_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
s AS (SELECT *, coalesce(purchased_at - lag(purchased_at) OVER w >= INTERVAL 30 MINUTE, true) AS starts
      FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY purchased_at, purchase_id)),
n AS (SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY purchased_at, purchase_id) AS session FROM s)
SELECT customer_id, min(purchased_at) AS started_at, max(purchased_at) AS ended_at, count(*) AS purchases,
       sum(line_count) AS lines
FROM n GROUP BY customer_id, session
"""

_SEGMENTS = """
s AS (SELECT customer_id, effective_date, 0 AS source, NULL::BIGINT AS seq, segment, NULL::TIMESTAMP AS loaded_at
      FROM customer_history WHERE segment IS NOT NULL AND effective_date IS NOT NULL
      UNION ALL
      SELECT DISTINCT customer_id, effective_date, 1, seq, segment, loaded_at
      FROM customer_changes WHERE segment IS NOT NULL AND effective_date IS NOT NULL)
"""

RESTATED_MONTHS_SQL = f"""
WITH {_SEGMENTS},
p AS (SELECT DISTINCT *, date_trunc('month', purchased_at)::DATE AS month,
             date_trunc('month', purchased_at) + INTERVAL 1 MONTH AS close FROM purchases),
v AS (SELECT p.purchase_id,
             max(struct_pack(d := s.effective_date, o := source, q := coalesce(seq, 0), s := segment)) AS now,
             max(struct_pack(d := s.effective_date, o := source, q := coalesce(seq, 0), s := segment))
                 FILTER (WHERE loaded_at IS NULL OR loaded_at < close) AS then_
      FROM p JOIN s ON s.customer_id = p.customer_id AND s.effective_date <= CAST(p.purchased_at AS DATE)
      GROUP BY p.purchase_id),
r AS (SELECT month, then_.s AS segment, currency, 1 AS reported, NULL AS final, amount_cents
      FROM p LEFT JOIN v USING (purchase_id) WHERE ingested_at < close
      UNION ALL
      SELECT month, now.s, currency, NULL, 1, amount_cents FROM p LEFT JOIN v USING (purchase_id))
SELECT month, upper(trim(segment)) AS segment, upper(trim(currency)) AS currency,
       count(reported) AS reported_purchases,
       CAST(sum(amount_cents) FILTER (WHERE reported = 1) AS BIGINT) AS reported_cents, count(final) AS final_purchases,
       CAST(sum(amount_cents) FILTER (WHERE final = 1) AS BIGINT) AS final_cents
FROM r GROUP BY 1, upper(trim(r.segment)), upper(trim(r.currency))
"""

PURCHASES_AROUND_MOVES_SQL = f"""
WITH {_SEGMENTS},
p AS (SELECT DISTINCT purchase_id, customer_id, CAST(purchased_at AS DATE) AS day FROM purchases),
o AS (SELECT customer_id, effective_date AS d, upper(trim(segment)) AS to_segment,
             lag(upper(trim(segment))) OVER (PARTITION BY customer_id ORDER BY effective_date, source, seq,
                                             upper(trim(segment))) AS from_segment
      FROM s),
m AS (SELECT *, row_number() OVER () AS id FROM o
      WHERE from_segment <> to_segment AND d - 90 >= (SELECT min(day) FROM p) AND d + 89 <= (SELECT max(day) FROM p))
SELECT from_segment, to_segment, count(DISTINCT id) AS moves, count(*) FILTER (WHERE day < d) AS purchases_before,
       count(*) FILTER (WHERE day >= d) AS purchases_after
FROM m LEFT JOIN p ON p.customer_id = m.customer_id AND p.day BETWEEN d - 90 AND d + 89
GROUP BY 1, 2
"""

# The version date of every purchase; the key is any number that identifies the version.
PURCHASE_VERSION_DATES_SQL = """
SELECT p.purchase_id, max(h.effective_date) AS version_date
FROM (SELECT DISTINCT * FROM purchases) p
LEFT JOIN customer_history h ON h.customer_id = p.customer_id AND h.effective_date <= CAST(p.purchased_at AS DATE)
GROUP BY p.purchase_id
"""
