"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import re

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.session import new_folder, table_path

SALTS = 16


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later steps then start from files that outlive any executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_id(column: str):
    """An id as text, which Python tasks hand on unchanged.

    Pandas would turn whole numbers beside a missing one into floats, and so change large ids.
    """
    return F.col(column).cast("string")


def training_row(doc_id: str = "doc_id"):
    """True for the two thirds of documents whose labels may be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1, F.lit(True))


def salt(*columns, salts: int = SALTS):
    """A small number drawn from a row's own values, to spread a frequent key over tasks."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def salts_seen():
    """Aggregate: the salts of a group's rows, one bit each."""
    return F.bit_or(F.expr("shiftleft(1L, salt)"))


def attach(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join one row per group to all its members (which have ``key`` and ``salt``).

    ``groups`` holds in ``salts`` which salts its members have (:func:`salts_seen`), so a frequent
    key's members are joined in as many separate places, and a rare key's row is not repeated in vain.
    """
    each = F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(salts, s) & 1) = 1)"))
    return rows.join(groups.withColumn("salt", each).drop("salts"), [key, "salt"])


def open_folder(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path behind a folder's address, for tasks that write their own formats."""
    if "://" not in path:
        path = "file://" + re.sub(r"^(file:)?/*", "/", path)
    return arrow_fs.FileSystem.from_uri(path)
