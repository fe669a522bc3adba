"""Merge jobs over the whole change feed, taken as one batch.

The change feed is used as given (malformed keys are ordinary keys, replays count), in
``effective_date`` then ``seq`` order.  The load jobs in ``dimflow.plans.loads`` are
the validated, batch-by-batch variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import changes as ch, scd1 as t1, scd2 as t2, scd3 as t3
from dimflow.sources.tables import DIM_COLUMNS, read_table

# Changes apply in effective_date then seq order.  Rows sharing a seq are copies, so this
# order never ties between differing rows and the merges need no attribute tie-break.
ORDER = ["effective_date", "seq"]
RUN_DATE = "2026-01-01"


def _dim(spark, base_dir):
    return read_table(spark, base_dir, "customer_dim")


def _changes(spark, base_dir):
    return read_table(spark, base_dir, "customer_changes")


def _history(spark, base_dir):
    return read_table(spark, base_dir, "customer_history")


def scd1_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 upsert of the whole change feed into the dimension."""
    return t1.scd1_apply(_dim(spark, base_dir), _changes(spark, base_dir), order_by=ORDER, total_order=True)


def collapse_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per changed customer with each column's latest non-null value."""
    return ch.collapse_updates(_changes(spark, base_dir), order_by=ORDER, columns=DIM_COLUMNS[1:],
                               total_order=True)


def overlay_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update-only merge: stored customers take the latest non-null change values."""
    return ch.overlay_updates(_dim(spark, base_dir), _changes(spark, base_dir), order_by=ORDER,
                              total_order=True)


def new_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows of customers not yet in the dimension."""
    return ch.new_records(_dim(spark, base_dir), _changes(spark, base_dir))


def untouched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows of customers without change rows."""
    return ch.untouched_records(_dim(spark, base_dir), _changes(spark, base_dir))


def changed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows that alter a stored customer's segment: old and new value, date and seq."""
    return ch.changed_records(_dim(spark, base_dir), _changes(spark, base_dir), tracked="segment")


def upsert_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows after a Type 1/3 merge of the feed and customers it inserts."""
    return ch.upsert_stats(_dim(spark, base_dir), _changes(spark, base_dir))


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key set of the change feed."""
    return ch.distinct_keys(_changes(spark, base_dir))


def first_by_key(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` customers of the dimension in key order."""
    return ch.first_by_key(_dim(spark, base_dir), k=k)


def scd3_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 3 merge of the whole feed on segment."""
    return t3.scd3_apply(_dim(spark, base_dir), _changes(spark, base_dir), order_by=ORDER,
                         tracked="segment", total_order=True)


def scd3_current_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current segment, previous segment and change date per customer after a Type 3 merge."""
    return t3.scd3_current_previous(scd3_apply(spark, base_dir), tracked="segment")


def scd2_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 merge of the whole feed into stored history, closing on the run date."""
    return t2.scd2_apply(_history(spark, base_dir), _changes(spark, base_dir), order_by=ORDER, total_order=True,
                         run_date=RUN_DATE)


def scd2_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the Type 2 merge of the whole feed."""
    return t2.scd2_stats(_history(spark, base_dir), _changes(spark, base_dir))


def scd2_expire(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions of customers touched by the feed, closed on the run date."""
    return t2.scd2_expire(_history(spark, base_dir), _changes(spark, base_dir), run_date=RUN_DATE)


def scd2_fill_end_date(spark: SparkSession, base_dir: str, run_date: str = "2025-01-01") -> DataFrame:
    """Closed versions without an end date get the run date."""
    return t2.scd2_fill_end_date(_history(spark, base_dir), run_date)


def scd2_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history re-dated so versions chain without gaps or overlaps."""
    return t2.scd2_chain(_history(spark, base_dir))


def scd2_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions of the stored history."""
    return t2.scd2_current(_history(spark, base_dir))


def scd2_as_of(spark: SparkSession, base_dir: str, as_of: str = "2023-06-30") -> DataFrame:
    """Versions valid on a date."""
    return t2.scd2_as_of(_history(spark, base_dir), as_of)


def scd2_history(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """The first ``k`` history rows by key, newest version first."""
    return t2.scd2_history(_history(spark, base_dir), k=k)



# Reference SQL (DuckDB) over the tables registered as views under their own names.
# A column's last non-NULL value per key in (effective_date NULLS FIRST, seq) order.
LAST_CHANGE_VALUES_SQL = """
SELECT customer_id,
  (list(name ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE name IS NOT NULL))[-1] AS name,
  (list(address ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE address IS NOT NULL))[-1] AS address,
  (list(city ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE city IS NOT NULL))[-1] AS city,
  (list(segment ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE segment IS NOT NULL))[-1] AS segment,
  (list(credit_score ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE credit_score IS NOT NULL))[-1]
      AS credit_score,
  (list(effective_date ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE effective_date IS NOT NULL))[-1]
      AS effective_date,
  (list(is_current ORDER BY effective_date NULLS FIRST, seq) FILTER (WHERE is_current IS NOT NULL))[-1]
      AS is_current
FROM customer_changes GROUP BY customer_id
"""

TYPE1_UPSERT_SQL = f"""
WITH u AS ({LAST_CHANGE_VALUES_SQL})
SELECT coalesce(d.customer_id, u.customer_id) AS customer_id,
       coalesce(u.name, d.name) AS name, coalesce(u.address, d.address) AS address,
       coalesce(u.city, d.city) AS city, coalesce(u.segment, d.segment) AS segment,
       coalesce(u.credit_score, d.credit_score) AS credit_score,
       coalesce(u.effective_date, d.effective_date) AS effective_date,
       coalesce(u.is_current, d.is_current) AS is_current
FROM customer_dim d FULL JOIN u ON d.customer_id = u.customer_id
"""

UPDATE_ONLY_OVERLAY_SQL = f"""
WITH u AS ({LAST_CHANGE_VALUES_SQL})
SELECT d.customer_id,
       coalesce(u.name, d.name) AS name, coalesce(u.address, d.address) AS address,
       coalesce(u.city, d.city) AS city, coalesce(u.segment, d.segment) AS segment,
       coalesce(u.credit_score, d.credit_score) AS credit_score,
       coalesce(u.effective_date, d.effective_date) AS effective_date,
       coalesce(u.is_current, d.is_current) AS is_current
FROM customer_dim d LEFT JOIN u ON d.customer_id = u.customer_id
"""

INSERTED_CHANGE_ROWS_SQL = """
SELECT * FROM customer_changes c
WHERE NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = c.customer_id)
"""

UNCHANGED_DIMENSION_ROWS_SQL = """
SELECT * FROM customer_dim d
WHERE NOT EXISTS (SELECT 1 FROM customer_changes c WHERE c.customer_id = d.customer_id)
"""

SEGMENT_CHANGES_SQL = """
SELECT c.customer_id, d.segment AS old_segment, c.segment AS new_segment, c.effective_date, c.seq
FROM customer_changes c JOIN customer_dim d ON c.customer_id = d.customer_id
WHERE c.segment IS NOT NULL AND c.segment IS DISTINCT FROM d.segment
"""

UPSERT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT customer_id FROM customer_dim UNION SELECT customer_id FROM customer_changes))
           AS total,
       (SELECT count(DISTINCT customer_id) FROM customer_changes c
         WHERE NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = c.customer_id)) AS new
"""

CHANGE_KEYS_SQL = "SELECT DISTINCT customer_id FROM customer_changes"

FIRST_CUSTOMERS_SQL = "SELECT * FROM customer_dim ORDER BY customer_id LIMIT 20"

# Type 2 merge of the whole feed with run date 2026-01-01.
TYPE2_MERGE_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM customer_changes),
h AS (
  SELECT h.customer_id, h.name, h.address, h.city, h.segment, h.credit_score, h.effective_date,
         CASE WHEN k.customer_id IS NOT NULL AND h.is_current THEN false ELSE h.is_current END AS is_current,
         CASE WHEN k.customer_id IS NOT NULL AND h.is_current THEN DATE '2026-01-01' ELSE h.end_date END
             AS end_date
  FROM customer_history h LEFT JOIN k ON h.customer_id = k.customer_id),
n AS (
  SELECT customer_id, name, address, city, segment, credit_score, effective_date, rn = 1 AS is_current,
         CASE WHEN rn = 1 THEN NULL ELSE DATE '2026-01-01' END AS end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY effective_date DESC NULLS LAST, seq DESC) AS rn
        FROM customer_changes)),
a AS (SELECT * FROM h UNION ALL SELECT * FROM n)
SELECT customer_id, name, address, city, segment, credit_score, effective_date, is_current,
       CASE WHEN is_current = false AND end_date IS NULL THEN DATE '2026-01-01' ELSE end_date END AS end_date
FROM a
"""

TYPE2_MERGE_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM customer_changes),
t AS (SELECT CASE WHEN k.customer_id IS NULL THEN 'unchanged' WHEN h.is_current THEN 'expired'
                  ELSE 'retained' END AS tag
      FROM customer_history h LEFT JOIN k ON h.customer_id = k.customer_id
      UNION ALL SELECT 'new' FROM customer_changes)
SELECT count(*) AS total, count(*) FILTER (WHERE tag = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE tag = 'expired') AS expired, count(*) FILTER (WHERE tag = 'new') AS new,
       count(*) FILTER (WHERE tag = 'retained') AS retained
FROM t
"""

EXPIRED_CURRENT_VERSIONS_SQL = """
SELECT customer_id, name, address, city, segment, credit_score, effective_date, false AS is_current,
       DATE '2026-01-01' AS end_date
FROM customer_history h
WHERE is_current AND EXISTS (SELECT 1 FROM customer_changes c WHERE c.customer_id = h.customer_id)
"""

FILLED_END_DATES_SQL = """
SELECT customer_id, name, address, city, segment, credit_score, effective_date, is_current,
       CASE WHEN is_current = false AND end_date IS NULL THEN DATE '2025-01-01' ELSE end_date END AS end_date
FROM customer_history
"""

CHAINED_HISTORY_SQL = """
SELECT customer_id, name, address, city, segment, credit_score, effective_date,
       lead(1) OVER w IS NULL AS is_current, lead(effective_date) OVER w AS end_date
FROM customer_history
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST, end_date NULLS LAST,
             name NULLS FIRST, address NULLS FIRST, city NULLS FIRST, segment NULLS FIRST,
             credit_score NULLS FIRST)
"""

CURRENT_VERSIONS_SQL = "SELECT * FROM customer_history WHERE is_current"

VERSIONS_VALID_ON_DATE_SQL = """
SELECT * FROM customer_history
WHERE effective_date <= DATE '2023-06-30' AND (end_date IS NULL OR DATE '2023-06-30' < end_date)
"""

HISTORY_NEWEST_FIRST_SQL = """
SELECT * FROM customer_history
ORDER BY customer_id, effective_date DESC, name NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
         segment NULLS FIRST, credit_score NULLS FIRST, is_current NULLS FIRST, end_date NULLS FIRST
LIMIT 1000
"""
