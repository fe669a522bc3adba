"""Load jobs: ingest the feeds, load one batch, or load every batch resumably."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from dimflow.operators import changes as ch, scd1 as t1, scd2 as t2, scd3 as t3
from dimflow.operators.provenance import load_changes, with_origin, withdraw_batch
from dimflow.plans.batches import BatchStep, load_batches
from dimflow.session import new_folder, path_exists, read_marker, write_marker
from dimflow.sources.buckets import in_buckets, read_buckets, scd2_lifetimes_in_buckets, write_buckets
from dimflow.sources.digests import compare_snapshots, write_with_digests
from dimflow.sources.ingest import clean_changes, ingest_changes, ingest_purchases, split_valid
from dimflow.sources.storage import read_by_month, write_by_month, write_new, write_report
from dimflow.sources.tables import (CHANGE_COLUMNS, DIM_COLUMNS, HISTORY_COLUMNS, PURCHASE_COLUMNS, SCHEMAS,
                                    read_table)

# Batches are de-duplicated on seq, so this order is total and needs no attribute tie-break.
ORDER = ["effective_date", "seq"]
FIRST_BATCH_MONTH = "2025-01-01"


def run_date_of(batch: int | Column, first_month: str = FIRST_BATCH_MONTH) -> Column:
    """Run date of a monthly batch: the first day of the month after it (batch 1 = first month)."""
    months = batch if isinstance(batch, Column) else F.lit(int(batch))
    return F.add_months(F.lit(first_month).cast("date"), months.cast("int"))


def _store_batch(spark: SparkSession, base_dir: str, batch: int, out: str) -> DataFrame:
    """Write one batch's quarantined and clean rows under ``out`` and read the clean ones back.

    The merge then starts from the cleaned rows, whose size is known when it is planned.
    """
    changes = read_table(spark, base_dir, "customer_changes").where(F.col("batch_id") == F.lit(batch))
    write_new(split_valid(changes)[1], out + "/quarantine")
    return spark.read.schema(changes.schema).parquet(write_new(clean_changes(changes), out + "/batch"))


def _write_counted(df: DataFrame, write, path: str) -> int:
    """Write ``df`` and return its number of rows, counted on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get["rows"])


def _read_dim(spark: SparkSession, path: str, columns=DIM_COLUMNS) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_by_month(spark, path, SCHEMAS["customer_history"])


def _type1(dim: DataFrame, rows: DataFrame) -> DataFrame:
    return t1.scd1_apply(dim, rows, order_by=ORDER, total_order=True)


def _type2(history: DataFrame, rows: DataFrame, batch: int) -> DataFrame:
    """Stored versions change where they lie: only the batch's keys are joined to them, by broadcast if small."""
    return t2.scd2_apply(history, rows, order_by=ORDER, distinct_order=True, run_date=run_date_of(batch))


def _type3(dim: DataFrame, rows: DataFrame) -> DataFrame:
    return t3.scd3_apply(dim, rows, order_by=ORDER, total_order=True)


def changes_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean change table: valid keys only, one row per seq, partitioned by batch."""
    report = ingest_changes(spark, read_table(spark, base_dir, "customer_changes"),
                            new_folder(spark, "changes_ingest"))
    write_report(spark, report.clean_path + "_report", report.__dict__)
    return spark.read.parquet(report.clean_path).select(*CHANGE_COLUMNS)


def purchases_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase table with redeliveries removed, partitioned by purchase day."""
    out = new_folder(spark, "purchases_ingest")
    report = ingest_purchases(spark, read_table(spark, base_dir, "purchases"), out + "/clean")
    write_report(spark, out + "/report", report.__dict__)
    return spark.read.parquet(report.clean_path).select(*PURCHASE_COLUMNS)


def scd1_load_batch(spark: SparkSession, base_dir: str, batch: int = 1) -> DataFrame:
    """Type 1 load of one monthly batch into the dimension, written as a new snapshot."""
    dim = read_table(spark, base_dir, "customer_dim")
    out = new_folder(spark, "scd1_load_batch")
    merged = ch.merge_touched(dim, _store_batch(spark, base_dir, batch, out), _type1)
    total = _write_counted(merged, write_new, out + "/dimension")
    write_report(spark, out + "/report", {"batch": batch, "total": total, "new": total - dim.count()})
    return _read_dim(spark, out + "/dimension")


def scd2_load_batch(spark: SparkSession, base_dir: str, batch: int = 1) -> DataFrame:
    """Type 2 load of one batch: close touched current versions on the run date, append versions."""
    history = read_table(spark, base_dir, "customer_history")
    out = new_folder(spark, "scd2_load_batch")
    clean = _store_batch(spark, base_dir, batch, out)
    write_by_month(_type2(history, clean, batch), out + "/history")
    stats = t2.scd2_stats(history, clean).first().asDict()
    write_report(spark, out + "/report", {"batch": batch, **stats})
    return _read_history(spark, out + "/history")


def scd2_load_batch_chained(spark: SparkSession, base_dir: str, batch: int = 1) -> DataFrame:
    """Type 2 load of one batch that re-chains touched keys' versions on effective dates."""
    history = read_table(spark, base_dir, "customer_history")
    out = new_folder(spark, "scd2_load_batch_chained")
    merged = ch.merge_touched(history, _store_batch(spark, base_dir, batch, out),
                              lambda old, rows: t2.scd2_apply_chained(old, rows, order_by=ORDER, total_order=True))
    write_by_month(merged, out + "/history")
    return _read_history(spark, out + "/history")


def scd3_load_batch(spark: SparkSession, base_dir: str, batch: int = 1) -> DataFrame:
    """Type 3 load of one batch on segment, written as a new snapshot."""
    dim = t3.scd3_init(read_table(spark, base_dir, "customer_dim"))
    out = new_folder(spark, "scd3_load_batch")
    merged = ch.merge_touched(dim, _store_batch(spark, base_dir, batch, out), _type3)
    write_report(spark, out + "/report", {"batch": batch,
                                          "total": _write_counted(merged, write_new, out + "/dimension")})
    return _read_dim(spark, out + "/dimension", [*DIM_COLUMNS, "previous_segment", "change_date"])


TYPE3_SCHEMA = StructType([*SCHEMAS["customer_dim"].fields, StructField("previous_segment", StringType()),
                           StructField("change_date", DateType())])

SCD1_STEP = BatchStep(prepare=lambda current, rows, first: t1.scd1_states(current, rows, order_by=ORDER),
                      apply=ch.state_after_batch, schema=SCHEMAS["customer_dim"], counts_rows=False)
# Results are left as they lie: sorting each into months would shuffle every version once per batch.
SCD2_STEP = BatchStep(
    prepare=lambda current, rows, first: t2.scd2_lifetimes(current, rows, run_date_of, first, order_by=ORDER),
    apply=lambda versions, batch: t2.scd2_after_batch(versions, batch, run_date_of), schema=SCHEMAS["customer_history"])
SCD3_STEP = BatchStep(prepare=lambda current, rows, first: t3.scd3_states(current, rows, order_by=ORDER),
                      apply=ch.state_after_batch, schema=TYPE3_SCHEMA, counts_rows=False)


def load_all(spark: SparkSession, base_dir: str, kind: str, state_dir: str | None = None,
             max_batches: int | None = None) -> DataFrame:
    """Apply every change batch in order as Type ``kind`` (1, 2 or 3), resumable via ``state_dir``."""
    steps = {1: SCD1_STEP, 2: SCD2_STEP, 3: SCD3_STEP}
    initial = (read_table(spark, base_dir, "customer_history") if kind == 2
               else read_table(spark, base_dir, "customer_dim"))
    if kind == 3:
        initial = t3.scd3_init(initial)
    state_dir = state_dir or new_folder(spark, f"scd{kind}_load_all_batches")
    changes = read_table(spark, base_dir, "customer_changes")
    return load_batches(spark, initial, changes, state_dir, steps[kind], max_batches=max_batches)


def scd1_load_all_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batch in order as Type 1; a later batch wins even with older dates."""
    return load_all(spark, base_dir, 1)


def scd2_load_all_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batch in order as Type 2, each closing versions on its own run date."""
    return load_all(spark, base_dir, 2).select(*HISTORY_COLUMNS)


def scd3_load_all_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batch in order as Type 3 on segment; the latest previous segment survives."""
    return load_all(spark, base_dir, 3)


def _bucket_step(buckets: int) -> BatchStep:
    return BatchStep(
        prepare=lambda stored, rows, first: scd2_lifetimes_in_buckets(stored, rows, run_date_of, first, ORDER, buckets),
        apply=SCD2_STEP.apply, schema=SCHEMAS["customer_history"],
        write=lambda df, path: write_buckets(df, path, buckets),
        read=lambda spark, path, schema: read_buckets(spark, path, schema, buckets))


def scd2_load_in_buckets(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """Every batch in order as Type 2, on history kept in buckets: stored versions are never shuffled again.

    There are as many buckets as the first run had shuffle partitions; later runs on the same state keep to that.
    """
    out = state_dir or new_folder(spark, "scd2_load_in_buckets")
    chosen = f"{out}/buckets"
    if not path_exists(spark, chosen):
        history = read_table(spark, base_dir, "customer_history")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        first = write_buckets(in_buckets(history, buckets), new_folder(spark, "scd2_load_in_buckets"), buckets)
        write_marker(spark, chosen, f"{buckets} {first}")
    buckets, first = read_marker(spark, chosen).split(" ", 1)
    step = _bucket_step(int(buckets))
    return load_batches(spark, step.read(spark, first, step.schema), read_table(spark, base_dir, "customer_changes"), out, step,
                        max_batches=max_batches).select(*HISTORY_COLUMNS)


def snapshot_changes_by_range(spark: SparkSession, base_dir: str, batch: int = 1) -> DataFrame:
    """Which customers a Type 1 load of one batch inserted or updated, from the stored snapshots before and after it."""
    out = new_folder(spark, "snapshot_changes_by_range")
    dim = read_table(spark, base_dir, "customer_dim")
    before = write_with_digests(dim, f"{out}/before")
    loaded = ch.merge_touched(dim, _store_batch(spark, base_dir, batch, out), _type1).select(*dim.columns)
    return compare_snapshots(spark, before, write_with_digests(loaded, f"{out}/after"), dim)


def history_batch_withdrawal(spark: SparkSession, base_dir: str, batch: int = 6) -> DataFrame:
    """Load every batch into the history, then take one out again; the others are not loaded anew.

    Writes the full history, the corrected one and a report of how many versions were removed.
    """
    out = new_folder(spark, "history_batch_withdrawal")
    # Loading reads the changes several times.  Stored once, they are not cleaned anew each time.
    changes = clean_changes(read_table(spark, base_dir, "customer_changes"))
    changes = spark.read.schema(changes.schema).parquet(write_new(changes, f"{out}/changes"))
    loaded = load_changes(with_origin(read_table(spark, base_dir, "customer_history")), changes)
    loaded = spark.read.schema(loaded.schema).parquet(write_new(loaded, f"{out}/loaded"))
    path = write_new(withdraw_batch(loaded, batch), f"{out}/history")
    write_report(spark, f"{out}/report", {"batch": batch, "removed": loaded.where(F.col("batch_id") == batch).count()})
    return _read_dim(spark, path, HISTORY_COLUMNS)


def dimension_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each monthly load changes in the customer dimension, stored by batch for readers that follow it."""
    feed = ch.changed_rows_by_batch(read_table(spark, base_dir, "customer_dim"),
                                    clean_changes(read_table(spark, base_dir, "customer_changes")), order_by=ORDER)
    path = write_new(feed, new_folder(spark, "dimension_change_feed"), ["batch_id"])
    return spark.read.schema(feed.schema).parquet(path).select(feed.columns)


def scd2_load_batch_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, the counts a batch-by-batch Type 2 load reports: total, unchanged, expired, new, retained.

    Computed from per-key counts without running the loads; every batch in the feed has a
    row, including batches whose rows were all quarantined.
    """
    changes = read_table(spark, base_dir, "customer_changes")
    return t2.scd2_batch_stats(read_table(spark, base_dir, "customer_history"), clean_changes(changes),
                               batches=changes.where(F.col("batch_id").isNotNull()).select("batch_id"))


def scd2_read_range(spark: SparkSession, base_dir: str, lo: str = "2022-01-01", hi: str = "2022-12-31") -> DataFrame:
    """Store history partitioned by month, then read back one date range (pruned by partition)."""
    path = write_by_month(read_table(spark, base_dir, "customer_history"),
                          new_folder(spark, "scd2_read_range") + "/history")
    return read_by_month(spark, path, SCHEMAS["customer_history"], lo, hi)


# Reference SQL (DuckDB) over the tables registered as views under their own names.
CLEAN_CHANGES_SQL = """
SELECT DISTINCT * FROM customer_changes WHERE regexp_full_match(customer_id, 'C[0-9]{3,}')
"""

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

HISTORY_OF_2022_SQL = """
SELECT * FROM customer_history WHERE effective_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""


def _type1_over_clean_changes(batch_filter: str, order: str) -> str:
    cols = ["name", "address", "city", "segment", "credit_score", "effective_date", "is_current"]
    last = ",\n  ".join(f"(list({c} ORDER BY {order}) FILTER (WHERE {c} IS NOT NULL))[-1] AS {c}" for c in cols)
    pick = ",\n       ".join(f"coalesce(u.{c}, d.{c}) AS {c}" for c in cols)
    return f"""
WITH c AS ({CLEAN_CHANGES_SQL} AND {batch_filter}),
u AS (SELECT customer_id,
  {last}
  FROM c GROUP BY customer_id)
SELECT coalesce(d.customer_id, u.customer_id) AS customer_id,
       {pick}
FROM customer_dim d FULL JOIN u ON d.customer_id = u.customer_id
"""


# Type 1 load of batch 1, and of every batch in batch order.
TYPE1_FIRST_BATCH_SQL = _type1_over_clean_changes("batch_id = 1", "effective_date NULLS FIRST, seq")
TYPE1_ALL_BATCHES_SQL = _type1_over_clean_changes("true", "batch_id, effective_date NULLS FIRST, seq")

# Customers that the Type 1 load of batch 1 adds or alters.
CHANGED_BY_FIRST_BATCH_SQL = f"""
WITH n AS ({TYPE1_FIRST_BATCH_SQL}),
altered AS (SELECT {", ".join(DIM_COLUMNS)} FROM n EXCEPT SELECT {", ".join(DIM_COLUMNS)} FROM customer_dim)
SELECT customer_id, CASE WHEN customer_id IN (SELECT customer_id FROM customer_dim) THEN 'update' ELSE 'insert' END
FROM altered
"""

# Type 2 load of batch 1 with run date 2025-02-01.
TYPE2_FIRST_BATCH_SQL = f"""
WITH u AS ({CLEAN_CHANGES_SQL} AND batch_id = 1),
k AS (SELECT DISTINCT customer_id FROM u),
h AS (
  SELECT h.customer_id, h.name, h.address, h.city, h.segment, h.credit_score, h.effective_date,
         CASE WHEN k.customer_id IS NOT NULL AND h.is_current THEN false ELSE h.is_current END AS is_current,
         CASE WHEN k.customer_id IS NOT NULL AND h.is_current THEN DATE '2025-02-01' ELSE h.end_date END
             AS end_date
  FROM customer_history h LEFT JOIN k ON h.customer_id = k.customer_id),
n AS (
  SELECT customer_id, name, address, city, segment, credit_score, effective_date, rn = 1 AS is_current,
         CASE WHEN rn = 1 THEN NULL ELSE DATE '2025-02-01' END AS end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY effective_date DESC NULLS LAST, seq DESC) AS rn FROM u)),
a AS (SELECT * FROM h UNION ALL SELECT * FROM n)
SELECT customer_id, name, address, city, segment, credit_score, effective_date, is_current,
       CASE WHEN is_current = false AND end_date IS NULL THEN DATE '2025-02-01' ELSE end_date END AS end_date
FROM a
"""

def _type2_chained(batch_filter: str) -> str:
    return f"""
WITH u AS ({CLEAN_CHANGES_SQL} AND {batch_filter}),
k AS (SELECT DISTINCT customer_id FROM u),
r AS (
  SELECT h.customer_id, name, address, city, segment, credit_score, effective_date, end_date, 0 AS src,
         NULL::BIGINT AS seq
  FROM customer_history h WHERE h.customer_id IN (SELECT customer_id FROM k)
  UNION ALL
  SELECT customer_id, name, address, city, segment, credit_score, effective_date, NULL, 1, seq FROM u),
c AS (
  SELECT customer_id, name, address, city, segment, credit_score, effective_date,
         lead(1) OVER w IS NULL AS is_current, lead(effective_date) OVER w AS end_date
  FROM r
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST, src,
               CASE WHEN src = 0 THEN end_date END NULLS LAST, CASE WHEN src = 0 THEN name END NULLS FIRST,
               CASE WHEN src = 0 THEN address END NULLS FIRST, CASE WHEN src = 0 THEN city END NULLS FIRST,
               CASE WHEN src = 0 THEN segment END NULLS FIRST,
               CASE WHEN src = 0 THEN credit_score END NULLS FIRST, seq))
SELECT * FROM c
UNION ALL
SELECT * FROM customer_history WHERE customer_id NOT IN (SELECT customer_id FROM k)
"""


# Type 2 load of batch 1, and of all batches but the sixth, re-chaining touched keys on effective dates.
TYPE2_CHAINED_FIRST_BATCH_SQL = _type2_chained("batch_id = 1")
TYPE2_CHAINED_WITHOUT_SIXTH_BATCH_SQL = _type2_chained("batch_id <> 6")

_CARRIED = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in DIM_COLUMNS[1:])
_ROW = ", ".join(DIM_COLUMNS[1:])
# Every change row is applied on its own; the last one of a batch shows what the batch leaves behind.
CHANGES_PER_BATCH_SQL = f"""
WITH r AS (SELECT customer_id, {_ROW}, 0 AS batch_id, NULL::BIGINT AS seq, effective_date AS given FROM customer_dim
           UNION ALL
           SELECT customer_id, {_ROW}, batch_id, seq, effective_date FROM ({CLEAN_CHANGES_SQL})),
h AS (SELECT customer_id, batch_id, given, seq, {_CARRIED} FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id, given NULLS FIRST, seq ROWS UNBOUNDED PRECEDING)),
b AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY customer_id, batch_id
                                                 ORDER BY given DESC NULLS LAST, seq DESC) = 1),
c AS (SELECT *, row({_ROW}) AS now, lag(row({_ROW})) OVER (PARTITION BY customer_id ORDER BY batch_id) AS before,
             row_number() OVER (PARTITION BY customer_id ORDER BY batch_id) = 1 AS is_first FROM b)
SELECT batch_id, customer_id, CASE WHEN is_first THEN 'insert' ELSE 'update' END AS change, {_ROW}
FROM c WHERE batch_id > 0 AND (is_first OR now IS DISTINCT FROM before)
"""
