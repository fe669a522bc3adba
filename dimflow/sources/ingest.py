"""Validated ingestion of the change feed and the purchase feed.

Rows with a malformed business key go to a quarantine table with a reason and never
reach the clean table; replayed rows (a repeated ``seq``, a redelivered ``purchase_id``)
are kept once.  Counts are gathered with ``observe`` while the data is written, so
reporting costs no extra pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from dimflow.operators.reports import valid_key
from dimflow.sources.storage import write_new


@dataclass
class IngestReport:
    read: int
    clean: int
    quarantined: int
    duplicates: int
    clean_path: str
    quarantine_path: str | None = None


def key_problem(c) -> F.Column:
    """Why a key is malformed, or NULL when it is valid."""
    return (F.when(c.isNull(), F.lit("null key"))
            .when(c == F.lit(""), F.lit("empty key"))
            .when(c != F.trim(c), F.lit("surrounding blanks"))
            .when(~valid_key(c), F.lit("malformed key")))


def split_valid(changes: DataFrame, key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """(rows with a well-formed key, quarantined rows with a ``reason`` column)."""
    reason = key_problem(F.col(key))
    tagged = changes.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def clean_changes(changes: DataFrame, key: str = "customer_id", seq: str = "seq") -> DataFrame:
    """Valid change rows, one per ``seq`` (a lazy view, used by the merge jobs)."""
    return split_valid(changes, key)[0].dropDuplicates([seq])


def ingest_changes(spark: SparkSession, changes: DataFrame, out_dir: str, key: str = "customer_id",
                   seq: str = "seq", batch_col: str = "batch_id") -> IngestReport:
    """Write quarantined rows (with a reason) and clean rows, partitioned by batch, to new folders."""
    clean_path, q_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    seen = Observation("changes_read")
    kept = Observation("changes_clean")
    observed = changes.observe(seen, F.count(F.lit(1)).alias("read"),
                               F.count_if(key_problem(F.col(key)).isNotNull()).alias("quarantined"))
    # Two pushed-down scans of the source are cheaper at scale than caching it.
    bad = split_valid(observed, key)[1]
    write_new(bad, q_path)
    clean = clean_changes(changes, key, seq).observe(kept, F.count(F.lit(1)).alias("clean"))
    write_new(clean, clean_path, [batch_col])
    r, k = seen.get, kept.get
    valid_rows = int(r["read"]) - int(r["quarantined"])
    return IngestReport(read=int(r["read"]), clean=int(k["clean"]), quarantined=int(r["quarantined"]),
                        duplicates=valid_rows - int(k["clean"]), clean_path=clean_path, quarantine_path=q_path)


def ingest_purchases(spark: SparkSession, purchases: DataFrame, out_dir: str, id_col: str = "purchase_id",
                     time_col: str = "purchased_at") -> IngestReport:
    """Write one row per purchase id, partitioned by purchase day, to a new folder."""
    seen = Observation("purchases_read")
    kept = Observation("purchases_clean")
    src = purchases.observe(seen, F.count(F.lit(1)).alias("read"))
    clean = (src.dropDuplicates([id_col]).observe(kept, F.count(F.lit(1)).alias("clean"))
             .withColumn("purchase_date", F.to_date(F.col(time_col))))
    write_new(clean, out_dir, ["purchase_date"])
    r, k = int(seen.get["read"]), int(kept.get["clean"])
    return IngestReport(read=r, clean=k, quarantined=0, duplicates=r - k, clean_path=out_dir)
