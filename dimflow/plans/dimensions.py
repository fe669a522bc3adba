"""Loads that rebuild a whole customer dimension from a feed or a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from dimflow.operators.mixed import mixed_apply
from dimflow.operators.scd2 import scd2_align
from dimflow.plans.loads import CLEAN_CHANGES_SQL
from dimflow.session import new_folder
from dimflow.sources.ingest import clean_changes, split_valid
from dimflow.sources.storage import read_by_month, write_by_month, write_new, write_report
from dimflow.sources.tables import ATTRIBUTES, SCHEMAS, read_table

SNAPSHOT_DAY = "2026-01-01"


def mixed_type_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with overwritten names and scores, versioned addresses and the previous segment.

    Writes the quarantined and the clean changes, then the new dimension.
    """
    out = new_folder(spark, "mixed_type_load")
    changes = read_table(spark, base_dir, "customer_changes")
    write_new(split_valid(changes)[1], f"{out}/quarantine")
    write_new(clean_changes(changes), f"{out}/changes")
    clean = spark.read.schema(changes.schema).parquet(f"{out}/changes")
    write_new(mixed_apply(read_table(spark, base_dir, "customer_dim"), clean), f"{out}/dimension")
    return spark.read.parquet(f"{out}/dimension")


def snapshot_history_load(spark: SparkSession, base_dir: str, run_date: str = SNAPSHOT_DAY) -> DataFrame:
    """Stored history brought in line with the current customer snapshot.

    Writes the new history by month and a report of its total, unchanged, expired, filled (closed before,
    but without an end date) and new rows.
    """
    out = new_folder(spark, "snapshot_history_load")
    seen = Observation()
    aligned = scd2_align(read_table(spark, base_dir, "customer_history"), read_table(spark, base_dir, "customer_dim"),
                         ATTRIBUTES, run_date)
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("unchanged", "expired", "filled", "new")]
    write_by_month(aligned.observe(seen, F.count(F.lit(1)).alias("total"), *counts).drop("status"), f"{out}/history")
    write_report(spark, f"{out}/report", seen.get)
    return read_by_month(spark, f"{out}/history", SCHEMAS["customer_history"])


# Reference SQL (DuckDB) over the tables registered as views under their own names.
MIXED_HISTORY_TYPES_SQL = f"""
WITH c AS ({CLEAN_CHANGES_SQL}),
r AS (SELECT customer_id, name, address, city, segment, credit_score, effective_date, 0 AS source, NULL::BIGINT AS seq
      FROM customer_dim
      UNION ALL
      SELECT customer_id, name, address, city, segment, credit_score, effective_date, 1, seq FROM c),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source, effective_date NULLS FIRST, seq) AS pos
      FROM r),
h AS (SELECT customer_id, pos, segment, effective_date AS given_date,
             last_value(address IGNORE NULLS) OVER w AS address, last_value(city IGNORE NULLS) OVER w AS city,
             last_value(effective_date IGNORE NULLS) OVER w AS effective_date
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY pos)),
v AS (SELECT * FROM (SELECT *, lag(address) OVER w AS old_address, lag(city) OVER w AS old_city
                     FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY pos))
      WHERE pos = 1 OR address IS DISTINCT FROM old_address OR city IS DISTINCT FROM old_city),
s AS (SELECT customer_id, arg_max(struct_pack(p := previous, d := given_date), pos) AS last_move
      FROM (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY pos) AS previous
            FROM h WHERE pos = 1 OR segment IS NOT NULL)
      WHERE pos > 1 AND segment IS DISTINCT FROM previous GROUP BY customer_id),
f AS (SELECT customer_id, arg_max(name, pos) AS name, arg_max(segment, pos) AS segment,
             arg_max(credit_score, pos) AS credit_score
      FROM o GROUP BY customer_id)
SELECT customer_id, f.name, v.address, v.city, f.segment, f.credit_score, v.effective_date,
       lead(1) OVER w IS NULL AS is_current, lead(v.effective_date) OVER w AS end_date,
       last_move.p AS previous_segment, last_move.d AS change_date
FROM v JOIN f USING (customer_id) LEFT JOIN s USING (customer_id)
WINDOW w AS (PARTITION BY customer_id ORDER BY v.pos)
"""

_SAME = " AND ".join(f"h.{a} IS NOT DISTINCT FROM d.{a}" for a in ATTRIBUTES)

HISTORY_LIKE_SNAPSHOT_SQL = f"""
WITH h AS (SELECT h.*, coalesce(h.is_current AND d.customer_id IS NOT NULL AND {_SAME}, false) AS kept
           FROM customer_history h LEFT JOIN customer_dim d USING (customer_id)),
n AS (SELECT customer_id, name, address, city, segment, credit_score, effective_date,
             CASE WHEN is_current AND NOT kept THEN false ELSE is_current END AS is_current,
             CASE WHEN is_current AND NOT kept THEN DATE '{SNAPSHOT_DAY}' ELSE end_date END AS end_date
      FROM h)
SELECT * REPLACE (CASE WHEN is_current = false AND end_date IS NULL THEN DATE '{SNAPSHOT_DAY}' ELSE end_date END
                  AS end_date) FROM n
UNION ALL
SELECT * REPLACE (true AS is_current), NULL AS end_date FROM customer_dim
WHERE customer_id NOT IN (SELECT customer_id FROM h WHERE kept)
"""
