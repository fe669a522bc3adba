"""Storage in parts that each cover a narrow range of keys and of dates.

A table sorted by one column can skip data only for lookups by that column.  Here the keys are cut into
ranges with about equally many rows, and the dates within each of these again, so a lookup by either
one reads about one part for every range of the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimflow.functions.positions import with_positions
from dimflow.sources.storage import write_new

PART = "part"


def _place(value: Column, cuts: list) -> Column:
    """How many of ``cuts`` lie at or below ``value`` (0 for a null)."""
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= value)), F.lit(0))


def write_in_parts(df: DataFrame, path: str, parts: int = 64, key: str = "customer_id",
                   date: str = "effective_date") -> str:
    """Store ``df`` under ``path`` in ``parts`` parts by ``key`` and ``date``, with an index of what each covers.

    Refuses an existing folder.  Rows with a null ``key`` or ``date`` go to the first range of it.

    Plan: only the key column is sorted to find where to cut, and the dates are cut by approximate
    quantiles.  The driver holds one value per part.  The rows themselves move once.
    """
    spark = df.sparkSession
    ranges = max(1, round(math.sqrt(parts)))
    starts = [parts * i // ranges for i in range(ranges + 1)]
    keys = with_positions(df.select(key).where(F.col(key).isNotNull()), [key])
    total = keys.count()
    at = sorted({total * start // parts for start in starts[1:-1]})
    key_cuts = sorted(r[0] for r in keys.where(F.col("position").isin(at)).select(key).collect())
    rows = df.withColumn("_range", _place(F.col(key), key_cuts))
    shares = {i: [j / (end - start) for j in range(1, end - start)] for i, (start, end) in
              enumerate(zip(starts, starts[1:]))}
    most = max(shares.values(), key=len)
    place = F.lit(0)
    if most:
        days = F.unix_date(date)
        exact = 10_000  # the error of a quantile is at most one in so many rows
        wanted = {len(s): F.percentile_approx(days, s, exact).alias(f"_{len(s)}") for s in shares.values() if s}
        for r in rows.groupBy("_range").agg(*wanted.values()).collect():
            cuts = r[f"_{len(shares[r['_range']])}"] if shares[r["_range"]] else []
            place = F.when(F.col("_range") == r["_range"], _place(days, list(cuts or []))).otherwise(place)
    first = F.element_at(F.array(*[F.lit(s) for s in starts[:-1]]), F.col("_range") + 1)
    write_new(rows.withColumn(PART, (first + place).cast("int")).drop("_range"), f"{path}/rows", [PART])
    ends = [f(c).alias(f"{f.__name__}_{n}") for n, c in (("key", key), ("date", date)) for f in (F.min, F.max)]
    write_new(read_parts(spark, path, df).groupBy(PART).agg(*ends).coalesce(1), f"{path}/index")
    return path


def read_parts(spark: SparkSession, path: str, like: DataFrame, parts: list[int] | None = None) -> DataFrame:
    """The stored table, or some parts of it, with each row's ``part``; ``like`` has the table's columns."""
    rows = f"{path}/rows"
    folders = [rows] if not parts else [f"{rows}/{PART}={p}" for p in parts]
    found = spark.read.schema(like.withColumn(PART, F.lit(0)).schema).option("basePath", rows).parquet(*folders)
    return found.limit(0) if parts == [] else found


def look_up(spark: SparkSession, path: str, like: DataFrame, key_value: str | None = None, day=None,
            key: str = "customer_id", date: str = "effective_date") -> DataFrame:
    """Rows of one key, one date or both, reading only the parts that cover them."""
    index = spark.read.parquet(f"{path}/index")
    wanted = ([("key", key, F.lit(key_value))] if key_value is not None else []) + (
        [("date", date, F.lit(str(day)).cast("date"))] if day is not None else [])
    for name, column, value in wanted:
        index = index.where((F.col(f"min_{name}") <= value) & (value <= F.col(f"max_{name}")))
    rows = read_parts(spark, path, like, [r[0] for r in index.select(PART).collect()])
    for _, column, value in wanted:
        rows = rows.where(F.col(column) == value)
    return rows
