"""Partitioned storage of history tables and range reads that prune partitions."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dimflow.session import path_exists

log = logging.getLogger("dimflow")

MONTH_COL = "effective_month"

# Few ids and addresses repeat within a file, so looking them up in a dictionary takes time and saves no room.
FILE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary#customer_id": "false",
                "parquet.enable.dictionary#address": "false"}


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet to ``path``, refusing a folder that already exists.

    A partitioned write is rebalanced on the partition columns first, so each task
    writes few partitions (not one file per task in every partition), while adaptive
    execution splits a partition too large for one task and merges small ones.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; each load writes to a new folder")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists").options(**FILE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_new(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what :func:`write_new` stored."""
    return spark.read.schema(schema).parquet(path)


GRAINS = ("year", "month", "day")


def _grain_start(date: Column, grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return date if grain == "day" else F.trunc(date, grain)


def scd2_write_partitioned(history: DataFrame, path: str, grain: str = "month", date_col: str = "effective_date",
                           part_col: str | None = None) -> str:
    """Store history partitioned by the first day of the year, month or day of ``date_col``.

    The partition column is ``effective_<grain>`` unless named.  Months are the default:
    daily partitions over years of history make many small files, yearly ones prune less.
    """
    part_col = part_col or f"effective_{grain}"
    return write_new(history.withColumn(part_col, _grain_start(F.col(date_col), grain)), path, [part_col])


def read_partitioned(spark: SparkSession, path: str, schema: StructType, lo=None, hi=None, grain: str = "month",
                     date_col: str = "effective_date", part_col: str | None = None) -> DataFrame:
    """Read history written by :func:`scd2_write_partitioned`, optionally only ``lo <= date <= hi``.

    The range is applied to the partition column too, so only the needed partitions are
    listed and read (the scan shows ``PartitionFilters``).
    """
    part_col = part_col or f"effective_{grain}"
    full = StructType([*schema.fields, StructField(part_col, DateType())])
    df = spark.read.schema(full).parquet(path)
    if lo is not None:
        lo_d = F.lit(str(lo)).cast("date")
        df = df.where((F.col(part_col) >= _grain_start(lo_d, grain)) & (F.col(date_col) >= lo_d))
    if hi is not None:
        hi_d = F.lit(str(hi)).cast("date")
        df = df.where((F.col(part_col) <= hi_d) & (F.col(date_col) <= hi_d))
    return df.select(*[f.name for f in schema.fields])


def write_by_month(history: DataFrame, path: str, date_col: str = "effective_date",
                   part_col: str = MONTH_COL) -> str:
    """Store history partitioned by the first day of the month of ``date_col``."""
    return scd2_write_partitioned(history, path, "month", date_col, part_col)


def read_by_month(spark: SparkSession, path: str, schema: StructType, lo=None, hi=None,
                  date_col: str = "effective_date", part_col: str = MONTH_COL) -> DataFrame:
    """Read history written by :func:`write_by_month`, optionally only ``lo <= date <= hi``."""
    return read_partitioned(spark, path, schema, lo, hi, "month", date_col, part_col)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Log a load's counts and store them as one JSON row beside its output."""
    log.info("%s: %s", path, report)
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1) \
        .write.mode("errorifexists").text(path)
