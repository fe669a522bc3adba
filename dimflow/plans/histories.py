"""Jobs that compare, date and lay out whole customer histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.functions.neighbors import day_bucket
from dimflow.operators.activity import stay_survival
from dimflow.operators.timelines import disagreements, two_timelines
from dimflow.plans.loads import CLEAN_CHANGES_SQL
from dimflow.session import new_folder
from dimflow.sources.ingest import clean_changes, split_valid
from dimflow.sources.layout import read_parts, write_in_parts
from dimflow.sources.storage import write_new
from dimflow.sources.tables import ATTRIBUTES, read_table


def two_timeline_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was valid on any day, as it was known on any other day.

    Writes the change rows that cannot be placed (malformed key, no effective date) and the history.
    """
    out = new_folder(spark, "two_timeline_history")
    changes = read_table(spark, base_dir, "customer_changes")
    undated = changes.where("effective_date IS NULL").withColumn("reason", F.lit("no effective date"))
    write_new(split_valid(changes.where("effective_date IS NOT NULL"))[1].unionByName(undated), f"{out}/quarantine")
    timelines = two_timelines(read_table(spark, base_dir, "customer_history"), clean_changes(changes), ATTRIBUTES)
    return spark.read.schema(timelines.schema).parquet(write_new(timelines, f"{out}/history"))


def history_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which the stored history and the change feed give different values."""
    return disagreements(read_table(spark, base_dir, "customer_history"),
                         clean_changes(read_table(spark, base_dir, "customer_changes")), ATTRIBUTES)


def history_lookup_store(spark: SparkSession, base_dir: str, parts: int = 64) -> DataFrame:
    """Stored history laid out for lookups by customer and by day, read back with each row's part."""
    history = read_table(spark, base_dir, "customer_history")
    return read_parts(spark, write_in_parts(history, new_folder(spark, "history_lookup_store"), parts), history)


def segment_stay_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long customers stay in a segment, counting stays that have not ended yet."""
    history = read_table(spark, base_dir, "customer_history").withColumn("seq", F.lit(None).cast("long"))
    changes = read_table(spark, base_dir, "customer_changes").dropDuplicates(["seq"])
    segment = F.upper(F.trim("segment")).alias("segment")
    noted = [df.where("customer_id IS NOT NULL AND segment IS NOT NULL AND effective_date IS NOT NULL")
             .select("customer_id", "effective_date", "seq", segment) for df in (history, changes)]
    # Copies of a row say nothing new; history comes first on its day, as its seq is null.
    rows = noted[0].unionByName(noted[1]).distinct()
    return stay_survival(rows, "segment", F.struct("effective_date", "seq", "segment"), day_bucket("effective_date"))


# Reference SQL (DuckDB) over the tables registered as views under their own names.
SEGMENT_SURVIVAL_SQL = """
WITH r AS (
  SELECT customer_id, effective_date, 0 AS source, 0 AS seq, upper(trim(segment)) AS segment FROM customer_history
  UNION ALL
  SELECT customer_id, effective_date, 1, seq, upper(trim(segment))
  FROM (SELECT DISTINCT * FROM customer_changes)),
o AS (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY effective_date, source, seq, segment) AS before
      FROM r WHERE segment IS NOT NULL AND effective_date IS NOT NULL),
s AS (SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date, source, seq, segment) AS next
      FROM o WHERE before IS DISTINCT FROM segment),
l AS (SELECT segment, next IS NOT NULL AS over,
             CAST(coalesce(next, (SELECT max(effective_date) FROM o)) - effective_date AS INT) AS days FROM s),
c AS (SELECT segment, days, count_if(over) AS ended, sum(count(*)) OVER (PARTITION BY segment ORDER BY days DESC) AS at_risk
      FROM l GROUP BY segment, days)
SELECT segment, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY segment ORDER BY days) AS staying
FROM c WHERE ended > 0
"""

# The order of stored versions that share an effective date, last one first.
_LAST_STORED = ("end_date DESC NULLS FIRST, name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, "
                "segment DESC NULLS LAST, credit_score DESC NULLS LAST")

# History is looked at anew on every day on which a customer's changes were loaded.
TWO_TIMELINES_SQL = f"""
WITH v AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT customer_id, name, address, city, segment, credit_score, effective_date, end_date, 0 AS source,
           0::BIGINT AS seq, DATE '0001-01-01' AS known FROM (SELECT DISTINCT * FROM customer_history)
    UNION ALL
    SELECT customer_id, name, address, city, segment, credit_score, effective_date, NULL, 1, seq,
           CAST(loaded_at AS DATE) FROM ({CLEAN_CHANGES_SQL}) WHERE effective_date IS NOT NULL)),
t AS (SELECT customer_id, known AS day, lead(known) OVER (PARTITION BY customer_id ORDER BY known) AS next_look
      FROM (SELECT DISTINCT customer_id, known FROM v)),
s AS (SELECT v.*, day, next_look, row_number() OVER (PARTITION BY v.customer_id, day, effective_date
                                                    ORDER BY source DESC, seq DESC, {_LAST_STORED}) AS place
      FROM v JOIN t ON v.customer_id = t.customer_id AND known <= day),
n AS (SELECT *, lead(effective_date) OVER (PARTITION BY customer_id, day ORDER BY effective_date) AS valid_to
      FROM s WHERE place = 1)
SELECT customer_id, any_value(name) AS name, any_value(address) AS address, any_value(city) AS city,
       any_value(segment) AS segment, any_value(credit_score) AS credit_score, effective_date AS valid_from, valid_to,
       nullif(min(day), DATE '0001-01-01') AS known_from, max_by(coalesce(next_look, DATE '9999-01-01'), day) AS known_to
FROM n GROUP BY id, customer_id, effective_date, valid_to
"""
TWO_TIMELINES_SQL = f"SELECT * REPLACE (nullif(known_to, DATE '9999-01-01') AS known_to) FROM ({TWO_TIMELINES_SQL})"


def _one_attribute(name: str) -> str:
    return f"""
  SELECT d.customer_id, '{name}' AS attribute, d.day, CAST(h.{name} AS VARCHAR) AS stored_value,
         CAST(c.{name} AS VARCHAR) AS feed_value
  FROM d ASOF LEFT JOIN h ON d.customer_id = h.customer_id AND h.effective_date <= d.day
         ASOF JOIN (SELECT * FROM c WHERE {name} IS NOT NULL
                    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY seq DESC) = 1) c
         ON d.customer_id = c.customer_id AND c.effective_date <= d.day"""


# Both sides are looked up for every day on which either has a row, then equal neighbours are merged.
DISAGREEING_PERIODS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CHANGES_SQL}) WHERE effective_date IS NOT NULL),
h AS (SELECT * FROM customer_history
      QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY {_LAST_STORED}) = 1),
d AS (SELECT customer_id, effective_date AS day FROM h UNION SELECT customer_id, effective_date FROM c),
p AS ({" UNION ALL ".join(_one_attribute(a) for a in ATTRIBUTES)}),
s AS (SELECT *, row_number() OVER w = 1 OR lag(stored_value) OVER w IS DISTINCT FROM stored_value
                OR lag(feed_value) OVER w IS DISTINCT FROM feed_value AS starts
      FROM p WINDOW w AS (PARTITION BY customer_id, attribute ORDER BY day)),
e AS (SELECT *, lead(day) OVER (PARTITION BY customer_id, attribute ORDER BY day) AS to_date FROM s WHERE starts)
SELECT customer_id, attribute, day AS from_date, to_date, stored_value, feed_value
FROM e WHERE stored_value IS DISTINCT FROM feed_value
"""
