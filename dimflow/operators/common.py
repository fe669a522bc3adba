"""Small helpers shared by the merge operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

DEFAULT_KEYS = ("customer_id",)
DEFAULT_ORDER = ("effective_date", "seq")


def qcol(alias: str, name: str) -> Column:
    """Column ``name`` of the DataFrame aliased ``alias``; safe for dots in names."""
    return F.col(f"{alias}.`{name}`")


def col(name: str) -> Column:
    """Top-level column ``name``; safe for dots in names."""
    return F.col(f"`{name}`")


def any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key set, rows with a NULL key).

    A NULL key never equals another, so such rows are inserts and must not be grouped
    together or windowed as one key.
    """
    nk = any_null(keys)
    return df.where(~nk), df.where(nk)


def conform_columns(df: DataFrame, like: DataFrame | Sequence[str], fill_missing: bool = False) -> DataFrame:
    """Project ``df`` onto ``like``'s columns, in its order.

    Extra columns are dropped.  A missing column is an error unless ``fill_missing``,
    when it becomes a NULL of ``like``'s type.
    """
    if isinstance(like, DataFrame):
        names = like.columns
        types = {f.name: f.dataType for f in like.schema.fields}
    else:
        names, types = list(like), {}
    out = []
    for n in names:
        if n in df.columns:
            out.append(col(n))
        elif fill_missing and n in types:
            out.append(F.lit(None).cast(types[n]).alias(n))
        else:
            raise ValueError(f"column {n!r} is missing")
    return df.select(*out)


def in_sample(row_id: Sequence[str], fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of all row ids, always the same ones for a seed."""
    parts = 1 << 30
    return F.pmod(F.xxhash64(*[col(c) for c in row_id], F.lit(seed)), F.lit(parts)) < F.lit(int(fraction * parts))


def union_parts(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def check_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are missing")
    return keys
