"""Total orders over rows expressed as one comparable struct.

Spark compares structs field by field with NULL below every value, so a struct of the
ordering columns sorts "ascending, NULLs first".  A column that must sort NULLs last is
preceded by its ``isNull`` flag.  Because the order is one value, it works equally in
``max_by``/``min_by`` aggregates (which combine partially on each map task and so never
gather a hot key in one place) and in window ``orderBy``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _orderable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    return not isinstance(dtype, (MapType,)) and not (
        isinstance(dtype, (ArrayType, StructType)) and "map<" in dtype.simpleString())


def order_key(df: DataFrame, order_by: Sequence[str], nulls_last: Iterable[str] = (),
              tie_break: Iterable[str] = ()) -> Column:
    """A struct that orders rows by ``order_by`` then ``tie_break`` columns.

    Columns named in ``nulls_last`` sort their NULLs after every value; all others sort
    NULLs first.  Unorderable tie-break columns (maps) are skipped.
    """
    nulls_last = set(nulls_last)
    fields: list[Column] = []
    seen = []
    for name in list(order_by) + [c for c in tie_break if c not in order_by]:
        if name in seen or not _orderable(df, name):
            continue
        seen.append(name)
        i = len(seen)
        if name in nulls_last:
            fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.struct(*fields)


def sort_columns(order_by: Sequence[str], nulls_last: Iterable[str] = ()) -> list[Column]:
    """Sort expressions equal to :func:`order_key` for ``orderBy``."""
    nulls_last = set(nulls_last)
    return [F.col(c).asc_nulls_last() if c in nulls_last else F.col(c).asc_nulls_first()
            for c in order_by]


def last_non_null(name: str, key: Column) -> Column:
    """Aggregate: the value of ``name`` on the greatest ``key`` among rows where it is set."""
    c = F.col(name)
    return F.max_by(c, F.when(c.isNotNull(), key))
