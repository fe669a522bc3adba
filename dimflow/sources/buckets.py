"""History kept in buckets, so that merge after merge only the batch moves.

Rows lie in buckets by customer and salt.  The salt spreads the versions of one customer, so none of them fills a
bucket alone.  Every reader finds the rows already divided as a join on customer and salt needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dimflow.operators import scd2 as t2
from dimflow.session import path_exists
from dimflow.sources.storage import FILE_OPTIONS

SALT = "salt"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _salt(columns: list[str], salts: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(salts)).cast("int")


def _unused_name() -> str:
    return f"buckets_{uuid.uuid4().hex}"


def in_buckets(df: DataFrame, buckets: int = 64, salts: int = 8, key: str = "customer_id") -> DataFrame:
    """``df`` with a ``salt`` and divided among tasks as :func:`write_buckets` stores it."""
    return df.withColumn(SALT, _salt(df.columns, salts)).repartition(buckets, key, SALT)


def write_buckets(df: DataFrame, path: str, buckets: int = 64, key: str = "customer_id") -> str:
    """Store salted rows under ``path``, which must not exist yet.

    Spark writes buckets only through its catalog.  The entry is dropped again and the files stay, so they can
    be read by any later session.
    """
    spark, name = df.sparkSession, _unused_name()
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; each load writes to a new folder")
    # A task's rows lie in few buckets.  It keeps a file open for each, and so need not sort what it writes.
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(buckets))
    try:
        (df.write.options(**FILE_OPTIONS).bucketBy(buckets, key, SALT).option("path", path).format("parquet")
         .saveAsTable(name))
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    spark.sql(f"DROP TABLE {name}")
    return path


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: int = 64,
                 key: str = "customer_id") -> DataFrame:
    """Rows stored by :func:`write_buckets` with as many ``buckets``; ``schema`` may leave out the salt."""
    name = _unused_name()
    columns = StructType([*[f for f in schema.fields if f.name != SALT], StructField(SALT, IntegerType())])
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    spark.sql(f"CREATE TABLE {name} ({listed}) USING parquet CLUSTERED BY (`{key}`, {SALT}) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def scd2_apply_in_buckets(stored: DataFrame, rows: DataFrame, run_date, order_by: list[str], buckets: int = 64,
                          salts: int = 8, key: str = "customer_id") -> DataFrame:
    """Type 2 merge of a batch into salted history, as :func:`dimflow.operators.scd2.scd2_apply` on the run date.

    The rows of a key must differ in ``order_by``.

    Only the new versions and the keys are shuffled, see :func:`scd2_append_in_buckets`.
    """
    new = t2.scd2_apply(stored.drop(SALT).limit(0), rows, [key], order_by, run_date=run_date, distinct_order=True)
    return scd2_append_in_buckets(stored, new, run_date, buckets, salts, key)


def _under_every_salt(df: DataFrame, salts: int) -> DataFrame:
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("shuffle_hash")


def scd2_append_in_buckets(stored: DataFrame, versions: DataFrame, run_date, buckets: int = 64, salts: int = 8,
                           key: str = "customer_id") -> DataFrame:
    """Merge one batch of :func:`dimflow.operators.scd2.scd2_new_versions` into salted history.

    Plan: each key of the batch is looked up under every salt, so the stored side is joined where it lies.  The
    join hashes the keys of each bucket.  A broadcast would let Spark read the stored side without its buckets, and
    each task would then write a file into every bucket.
    """
    columns = [c for c in stored.columns if c != SALT]
    touched = _under_every_salt(t2.scd2_current(versions).where(F.col(key).isNotNull())
                                .select(key, F.lit(True).alias("_touched")), salts)
    closes = F.col("_touched").isNotNull() & F.col("is_current")
    kept = stored.join(touched, [key, SALT], "left").withColumns({
        "is_current": F.when(closes, F.lit(False)).otherwise(F.col("is_current")),
        "end_date": F.when(closes, run_date).otherwise(F.col("end_date"))}).select(*stored.columns)
    merged = kept.unionByName(in_buckets(versions.select(*columns), buckets, salts, key))
    return t2.scd2_fill_end_date(merged, run_date)


def scd2_lifetimes_in_buckets(stored: DataFrame, rows: DataFrame, run_date_of: Callable[[Column], Column],
                              first_batch: int, order_by: list[str], buckets: int = 64, salts: int = 8,
                              key: str = "customer_id") -> DataFrame:
    """:func:`dimflow.operators.scd2.scd2_lifetimes` for salted history, joined where it lies.

    What it returns is divided into buckets too.  Each pending batch is then a scan, without a join.
    """
    first = _under_every_salt(t2.scd2_first_touch(rows, [key]), salts)
    old = t2.scd2_stored_versions(stored, first, run_date_of(F.lit(first_batch)), [key, SALT])
    new = t2.scd2_new_versions(stored.drop(SALT), rows, run_date_of, [key], order_by=order_by)
    return old.unionByName(in_buckets(new, buckets, salts, key))
