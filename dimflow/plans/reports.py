"""Report jobs over history, changes, purchases and the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import history as hi, reports as rp, scd2 as t2
from dimflow.operators.skew import distinct_totals
from dimflow.plans.loads import scd3_load_all_batches
from dimflow.session import new_folder
from dimflow.sources.storage import read_new, write_new
from dimflow.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def purchases_segment_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly purchases and spend by the segment each buyer had on the purchase date.

    The fact is first reduced to one row per (buyer, day, currency) with distinct-purchase
    counts and sums, which is the only full shuffle of the fact and spreads a hot buyer by
    purchase id; only that summary takes part in the point-in-time join with history.
    """
    raw = _t(spark, base_dir, "purchases")
    span = raw.agg(F.min("purchased_at").alias("lo"), F.max("purchased_at").alias("hi")).first()
    lo, hi_ = ((span["lo"].date().isoformat(), span["hi"].date().isoformat())
               if span["lo"] is not None else (None, None))
    per_day = distinct_totals(raw.withColumn("day", F.to_date("purchased_at")), ["customer_id", "day", "currency"],
                              "purchase_id", "amount_cents", count_name="purchases")
    joined = hi.as_of_join(per_day, _t(spark, base_dir, "customer_history"), "customer_id", F.col("day"),
                           "segment", lo=lo, hi=hi_)
    return (joined.withColumn("month", F.trunc("day", "month"))
            .groupBy("month", "segment", "currency")
            .agg(F.sum("purchases").cast("bigint").alias("purchases"),
                 F.sum("amount_cents").cast("bigint").alias("amount_cents")))


def revenue_by_segment_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and spend by the buyer's current segment and currency (normalised text)."""
    return rp.revenue_by_attribute(_t(spark, base_dir, "purchases"), _t(spark, base_dir, "customer_dim"),
                                   rp.norm_text(F.col("segment")), "segment")


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and spend by sales region of the buyer's current city."""
    return rp.revenue_by_attribute(_t(spark, base_dir, "purchases"), _t(spark, base_dir, "customer_dim"),
                                   F.col("city"), "region", lookup=_t(spark, base_dir, "city_regions"),
                                   lookup_on="city", lookup_value="region").select(
        "region", "currency", "purchases", "amount_cents")


def segment_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by last segment move after loading every batch as Type 3."""
    return rp.transitions(scd3_load_all_batches(spark, base_dir))


def customer_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions per customer with current count and first and last effective dates."""
    return hi.version_counts(_t(spark, base_dir, "customer_history"))


def attribute_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and attribute, change rows that alter a stored value."""
    changes = rp.dedupe(_t(spark, base_dir, "customer_changes"), "seq")
    return rp.attribute_change_counts(_t(spark, base_dir, "customer_dim"), changes)


def scd2_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose stored history is damaged."""
    return hi.integrity_report(_t(spark, base_dir, "customer_history"))


def scd2_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """History with runs of unchanged consecutive versions merged."""
    return hi.compact(_t(spark, base_dir, "customer_history"))


def scd2_compact_chained(spark: SparkSession, base_dir: str) -> DataFrame:
    """History re-chained on effective dates, then with runs of unchanged versions merged.

    For history loaded by closing versions on run dates: each version first ends where the
    next begins, so merged runs end where the next run starts, without gaps or overlaps.
    The chained history is stored in the shared checkpoint folder before compaction,
    which keeps the second step's plan from repeating the first one's.
    """
    chained = t2.scd2_chain(_t(spark, base_dir, "customer_history"))
    path = write_new(chained, new_folder(spark, "scd2_compact_chained"))
    return hi.compact(read_new(spark, path, chained.schema))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, deleted and updated customers between history's current rows and the snapshot."""
    old = _t(spark, base_dir, "customer_history").where(F.col("is_current"))
    return hi.snapshot_diff(old, _t(spark, base_dir, "customer_dim"))


def late_changes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, change rows loaded more than a week late and the worst delay."""
    return rp.late_changes(rp.dedupe(_t(spark, base_dir, "customer_changes"), "seq"))


def history_growth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions and keys added per month of effective date, with the running total."""
    return hi.growth_by_month(_t(spark, base_dir, "customer_history"))


def backdated_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows dated before their customer's stored current version."""
    changes = rp.dedupe(_t(spark, base_dir, "customer_changes"), "seq")
    return hi.backdated(_t(spark, base_dir, "customer_history"), changes)


def monthly_segment_snapshot(spark: SparkSession, base_dir: str, first: str = "2019-01-31",
                             last: str = "2024-12-31") -> DataFrame:
    """Customers per segment at every month end, reconstructed from history."""
    return hi.monthly_snapshot(_t(spark, base_dir, "customer_history"), first, last)


def orphan_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases of buyers missing from the dimension, per buyer."""
    return rp.orphan_purchases(_t(spark, base_dir, "purchases"), _t(spark, base_dir, "customer_dim"))


def duplicate_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequence numbers the change feed delivered more than once."""
    return rp.duplicate_ids(_t(spark, base_dir, "customer_changes"), "seq")


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer: segment, versions, change rows, purchases and last purchase."""
    return rp.customer_overview(_t(spark, base_dir, "customer_dim"), _t(spark, base_dir, "customer_history"),
                                _t(spark, base_dir, "customer_changes"), _t(spark, base_dir, "purchases"))


def customer_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attribute change in stored history with old value, new value and date."""
    return hi.audit_trail(_t(spark, base_dir, "customer_history"))


# Reference SQL (DuckDB) over the tables registered as views under their own names.
REVENUE_BY_CURRENT_SEGMENT_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT upper(trim(d.segment)) AS segment, upper(trim(p.currency)) AS currency, count(*) AS purchases,
       CAST(sum(p.amount_cents) AS BIGINT) AS amount_cents
FROM p LEFT JOIN customer_dim d ON p.customer_id = d.customer_id
GROUP BY 1, 2
"""

REVENUE_BY_REGION_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT r.region, upper(trim(p.currency)) AS currency, count(*) AS purchases,
       CAST(sum(p.amount_cents) AS BIGINT) AS amount_cents
FROM p LEFT JOIN customer_dim d ON p.customer_id = d.customer_id LEFT JOIN city_regions r ON d.city = r.city
GROUP BY 1, 2
"""

VERSIONS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
       min(effective_date) AS first_effective, max(effective_date) AS last_effective
FROM customer_history GROUP BY customer_id
"""

LATE_CHANGES_PER_BATCH_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_changes),
d AS (SELECT batch_id, CAST(loaded_at AS DATE) - effective_date AS delay FROM c)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE delay > 7) AS late_rows,
       CAST(max(delay) AS INT) AS max_delay_days
FROM d GROUP BY batch_id
"""

HISTORY_GROWTH_SQL = """
WITH m AS (SELECT date_trunc('month', effective_date)::DATE AS month, count(*) AS versions,
                  count(DISTINCT customer_id) AS keys
           FROM customer_history GROUP BY 1)
SELECT month, versions, keys,
       CAST(sum(versions) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS total_versions
FROM m
"""

BACKDATED_CHANGE_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_changes),
cur AS (SELECT customer_id, max(effective_date) AS current_effective_date FROM customer_history
        WHERE is_current GROUP BY customer_id)
SELECT c.customer_id, c.seq, c.effective_date, cur.current_effective_date
FROM c JOIN cur ON c.customer_id = cur.customer_id
WHERE c.effective_date < cur.current_effective_date
"""

ORPHAN_BUYERS_SQL = """
SELECT customer_id, count(DISTINCT purchase_id) AS purchases, min(purchased_at) AS first_purchased_at,
       max(purchased_at) AS last_purchased_at
FROM purchases p
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = p.customer_id)
GROUP BY customer_id
"""

REPLAYED_SEQUENCES_SQL = "SELECT seq, count(*) AS copies FROM customer_changes GROUP BY seq HAVING count(*) > 1"

CUSTOMER_OVERVIEW_SQL = """
SELECT d.customer_id, d.segment,
       (SELECT count(*) FROM customer_history h WHERE h.customer_id = d.customer_id) AS versions,
       (SELECT count(DISTINCT seq) FROM customer_changes c WHERE c.customer_id = d.customer_id) AS changes,
       (SELECT count(DISTINCT purchase_id) FROM purchases p WHERE p.customer_id = d.customer_id) AS purchases,
       (SELECT max(purchased_at) FROM purchases p WHERE p.customer_id = d.customer_id) AS last_purchased_at
FROM customer_dim d
"""

SNAPSHOT_CHANGES_SQL = """
WITH o AS (SELECT * FROM customer_history WHERE is_current),
n AS (SELECT * FROM customer_dim)
SELECT customer_id, 'insert' AS status FROM n
 WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = n.customer_id)
UNION ALL
SELECT DISTINCT customer_id, 'delete' FROM o
 WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.customer_id = o.customer_id)
UNION ALL
SELECT customer_id, 'update' FROM n
 WHERE EXISTS (SELECT 1 FROM o WHERE o.customer_id = n.customer_id)
   AND NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = n.customer_id
       AND o.name IS NOT DISTINCT FROM n.name AND o.address IS NOT DISTINCT FROM n.address
       AND o.city IS NOT DISTINCT FROM n.city AND o.segment IS NOT DISTINCT FROM n.segment
       AND o.credit_score IS NOT DISTINCT FROM n.credit_score)
"""

DAMAGED_HISTORY_SQL = """
WITH w AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date, end_date NULLS LAST)
                AS next_eff,
            lead(1) OVER (PARTITION BY customer_id ORDER BY effective_date, end_date NULLS LAST) AS has_next
  FROM customer_history),
a AS (
  SELECT customer_id, count(*) FILTER (WHERE is_current) AS current_rows,
         count(*) FILTER (WHERE is_current = false AND end_date IS NULL) AS closed_without_end,
         count(*) FILTER (WHERE is_current IS NULL) AS null_flags,
         count(*) FILTER (WHERE has_next IS NOT NULL AND (end_date IS NULL OR end_date > next_eff)) AS "overlaps",
         count(*) FILTER (WHERE has_next IS NOT NULL AND end_date < next_eff) AS gaps
  FROM w GROUP BY customer_id)
SELECT * FROM a
WHERE current_rows <> 1 OR closed_without_end > 0 OR null_flags > 0 OR "overlaps" > 0 OR gaps > 0
"""

COMPACTED_HISTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(1) OVER w IS NULL THEN 1
              WHEN lag(name) OVER w IS NOT DISTINCT FROM name AND lag(address) OVER w IS NOT DISTINCT FROM address
               AND lag(city) OVER w IS NOT DISTINCT FROM city AND lag(segment) OVER w IS NOT DISTINCT FROM segment
               AND lag(credit_score) OVER w IS NOT DISTINCT FROM credit_score THEN 0 ELSE 1 END AS starts
  FROM customer_history
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, end_date NULLS LAST, name NULLS FIRST,
               address NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, credit_score NULLS FIRST,
               is_current NULLS FIRST)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY pos) AS run FROM o)
SELECT customer_id, arg_min(name, pos) AS name, arg_min(address, pos) AS address, arg_min(city, pos) AS city,
       arg_min(segment, pos) AS segment, arg_min(credit_score, pos) AS credit_score,
       min(effective_date) AS effective_date,
       (list(is_current ORDER BY pos))[-1] AS is_current, (list(end_date ORDER BY pos))[-1] AS end_date
FROM r GROUP BY customer_id, run
"""

SEGMENT_AT_MONTH_ENDS_SQL = """
WITH m AS (SELECT last_day(d)::DATE AS month_end
           FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
v AS (SELECT m.month_end, h.customer_id, h.segment,
             row_number() OVER (PARTITION BY m.month_end, h.customer_id
                                ORDER BY h.effective_date DESC, coalesce(h.is_current, false) DESC,
                                         h.segment DESC NULLS LAST) AS rn
      FROM m JOIN customer_history h ON h.effective_date <= m.month_end)
SELECT month_end, segment, count(*) AS customers FROM v WHERE rn = 1 GROUP BY month_end, segment
"""

SEGMENT_ON_PURCHASE_DATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
v AS (SELECT p.purchase_id, h.segment,
             row_number() OVER (PARTITION BY p.purchase_id
                                ORDER BY h.effective_date DESC, coalesce(h.is_current, false) DESC,
                                         h.segment DESC NULLS LAST) AS rn
      FROM p JOIN customer_history h
        ON h.customer_id = p.customer_id AND h.effective_date <= CAST(p.purchased_at AS DATE))
SELECT date_trunc('month', p.purchased_at)::DATE AS month, v.segment, p.currency, count(*) AS purchases,
       CAST(sum(p.amount_cents) AS BIGINT) AS amount_cents
FROM p LEFT JOIN (SELECT * FROM v WHERE rn = 1) v ON p.purchase_id = v.purchase_id
GROUP BY 1, 2, 3
"""

ATTRIBUTE_CHANGES_PER_BATCH_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_changes),
j AS (SELECT c.batch_id,
             d.customer_id IS NOT NULL AND c.name IS NOT NULL AND c.name IS DISTINCT FROM d.name AS name,
             d.customer_id IS NOT NULL AND c.address IS NOT NULL AND c.address IS DISTINCT FROM d.address AS address,
             d.customer_id IS NOT NULL AND c.city IS NOT NULL AND c.city IS DISTINCT FROM d.city AS city,
             d.customer_id IS NOT NULL AND c.segment IS NOT NULL AND c.segment IS DISTINCT FROM d.segment AS segment,
             d.customer_id IS NOT NULL AND c.credit_score IS NOT NULL
                 AND c.credit_score IS DISTINCT FROM d.credit_score AS credit_score
      FROM c LEFT JOIN customer_dim d ON c.customer_id = d.customer_id)
SELECT batch_id, 'name' AS attribute, count(*) FILTER (WHERE name) AS changes FROM j GROUP BY batch_id
UNION ALL SELECT batch_id, 'address', count(*) FILTER (WHERE address) FROM j GROUP BY batch_id
UNION ALL SELECT batch_id, 'city', count(*) FILTER (WHERE city) FROM j GROUP BY batch_id
UNION ALL SELECT batch_id, 'segment', count(*) FILTER (WHERE segment) FROM j GROUP BY batch_id
UNION ALL SELECT batch_id, 'credit_score', count(*) FILTER (WHERE credit_score) FROM j GROUP BY batch_id
"""

ATTRIBUTE_CHANGES_IN_HISTORY_SQL = "\nUNION ALL\n".join(f"""
SELECT customer_id, '{a}' AS attribute, CAST(old AS VARCHAR) AS old_value, CAST({a} AS VARCHAR) AS new_value,
       effective_date AS changed_on
FROM (SELECT *, lag({a}) OVER w AS old, row_number() OVER w AS pos FROM customer_history
      WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, end_date NULLS LAST, name NULLS FIRST,
                   address NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, credit_score NULLS FIRST))
WHERE pos > 1 AND old IS DISTINCT FROM {a}""" for a in ("name", "address", "city", "segment", "credit_score"))
