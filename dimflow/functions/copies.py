"""Repeat rows many times without making one task generate all the repeats.

Merges sometimes count identical copies with an aggregate (which combines on each map
task, so a million copies cost one row per task) and must then emit that many rows
again.  Exploding a count of a billion in place would make the task holding that row
write all of them.  Here a row is first cut into chunks of at most ``chunk`` repeats,
the chunk rows are shuffled by (``by`` columns, chunk number) so one row's chunks land on
different tasks, and each chunk then generates its own repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, times: Column, by: Sequence[str], chunk: int = DEFAULT_CHUNK,
                index: str | None = None) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (zero, negative or NULL drops it).

    ``by`` names columns that spread ordinary rows over tasks (typically the key).  Rows
    asked for one repeat pass through without a shuffle; only rows with more go through
    the chunked generation.  Output has ``df``'s columns, plus ``index`` when given: the
    copy's number from 1, so a caller can treat one copy apart without reading ``df``
    a second time.
    """
    if chunk < 1:
        raise ValueError("chunk must be at least 1")
    cols = df.columns + ([index] if index else [])
    counted = df.withColumn("_rr_n", times.cast("long"))
    single = counted.where(F.col("_rr_n") == 1)
    if index:
        single = single.withColumn(index, F.lit(1).cast("long"))
    many = counted.where(F.col("_rr_n") > 1)
    last_chunk = F.floor((F.col("_rr_n") - 1) / F.lit(chunk)).cast("long")
    chunks = many.withColumn("_rr_c", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    size = F.least(F.lit(chunk).cast("long"), F.col("_rr_n") - F.col("_rr_c") * F.lit(chunk))
    spread = chunks.repartition(*[F.col(c) for c in by], F.col("_rr_c"))
    repeated = spread.withColumn("_rr_i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    if index:
        repeated = repeated.withColumn(index, F.col("_rr_c") * F.lit(chunk) + F.col("_rr_i"))
    return single.select(*cols).unionByName(repeated.select(*cols))
