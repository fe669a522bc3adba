"""Positions of rows in a sorted table, without bringing the table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.session import new_folder

_ROW_BITS = 33  # monotonically_increasing_id() puts the partition's number above so many bits


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add each row's position, from 0, in the given order; rows that tie are placed in any order.

    The sorted rows are written to the shared folder once, so positions stay the same however often they are
    read.  Only the partitions' sizes meet in one task.
    """
    path = new_folder(df.sparkSession, "positions")
    df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count("*").alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    row = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return rows.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + row).select(*df.columns, name)
