"""Streaming readers over table folders, with declared schemas and file-order processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.session import table_path
from dimflow.sources.tables import SCHEMAS

MICRO_BATCH_BYTES = 64 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, base_dir: str, name: str, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` from ``base_dir`` with its declared schema.

    A micro-batch takes files, oldest first, up to about ``max_bytes`` and at least one, so a feed
    of many small files needs few of them.  A table stored as a folder of files streams that
    folder; a single-file table streams its parent folder filtered to that file name.
    """
    path = table_path(base_dir, name)
    reader = (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes)
              .option("latestFirst", "false"))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
