"""Declared schemas of the customer tables and readers that enforce them.

Reading with a declared schema (never inference) keeps types stable across loads and
lets Parquet prune columns and push filters.  ``read_table`` fails when the stored file
disagrees with the declaration instead of silently casting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from dimflow.session import table_path

KEY = "customer_id"
ATTRIBUTES = ["name", "address", "city", "segment", "credit_score"]
DIM_COLUMNS = [KEY, *ATTRIBUTES, "effective_date", "is_current"]
HISTORY_COLUMNS = [*DIM_COLUMNS, "end_date"]
CHANGE_COLUMNS = [*DIM_COLUMNS, "seq", "batch_id", "loaded_at"]
PURCHASE_COLUMNS = ["purchase_id", "customer_id", "purchased_at", "ingested_at", "amount_cents",
                    "currency", "channel", "line_count"]

_DIM_FIELDS = [
    StructField("customer_id", StringType()),
    StructField("name", StringType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("segment", StringType()),
    StructField("credit_score", IntegerType()),
    StructField("effective_date", DateType()),
    StructField("is_current", BooleanType()),
]

SCHEMAS: dict[str, StructType] = {
    "customer_dim": StructType(list(_DIM_FIELDS)),
    "customer_history": StructType([*_DIM_FIELDS, StructField("end_date", DateType())]),
    "customer_changes": StructType([*_DIM_FIELDS,
                                    StructField("seq", LongType()),
                                    StructField("batch_id", IntegerType()),
                                    StructField("loaded_at", TimestampNTZType())]),
    "purchases": StructType([
        StructField("purchase_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("purchased_at", TimestampNTZType()),
        StructField("ingested_at", TimestampNTZType()),
        StructField("amount_cents", LongType()),
        StructField("currency", StringType()),
        StructField("channel", StringType()),
        StructField("line_count", IntegerType()),
    ]),
    "city_regions": StructType([
        StructField("city", StringType()),
        StructField("region", StringType()),
        StructField("population_band", IntegerType()),
    ]),
}


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def check_schema(df: DataFrame, expected: StructType, name: str = "table") -> DataFrame:
    """Return ``df`` projected to ``expected``'s columns, or raise on a missing or mistyped one."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` and check it against its declared schema.

    The file's own footer schema is compared with the declaration (a metadata read, no
    data scan), then the declared columns are selected so Parquet reads only those.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if name in SCHEMAS:
        df = check_schema(df, SCHEMAS[name], name)
    return df
