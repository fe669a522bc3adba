"""Small hand-built inputs with known answers (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import types as T

D = dt.date

DIM_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])
UPD_SCHEMA = T.StructType([*DIM_SCHEMA.fields, T.StructField("seq", T.LongType())])

DIM_ROWS = [
    ("C001", "Chicago", "Basic", D(2024, 1, 1), True),
    ("C002", "Houston", "Premium", D(2024, 1, 1), True),
    ("C003", "Phoenix", None, D(2024, 1, 1), True),
    ("C004", "New York", "Standard", D(2024, 1, 1), True),
    ("C005", "San Diego", "Basic", D(2024, 1, 1), True),
    ("C006", "Chicago", "Premium", D(2024, 1, 1), True),
]
BATCH1 = [
    ("C001", "Dallas", "Elite", D(2024, 6, 1), True, 1),
    ("C002", "Miami", None, D(2024, 6, 1), True, 2),
    ("C003", "Phoenix", "Basic", D(2024, 6, 1), True, 3),
    ("C004", "New York", "Standard", D(2024, 6, 1), True, 4),
    ("C005", "Dallas", "Standard", D(2024, 6, 1), True, 5),
    ("C005", None, "Premium", D(2024, 6, 10), True, 6),
    ("C007", "Miami", "Elite", D(2024, 6, 1), True, 7),
]
BATCH2 = [("C001", "Dallas", "Premium", D(2024, 9, 1), True, 8)]

TYPE1_AFTER_1 = [
    ("C001", "Dallas", "Elite", D(2024, 6, 1), True),
    ("C002", "Miami", "Premium", D(2024, 6, 1), True),
    ("C003", "Phoenix", "Basic", D(2024, 6, 1), True),
    ("C004", "New York", "Standard", D(2024, 6, 1), True),
    ("C005", "Dallas", "Premium", D(2024, 6, 10), True),
    ("C006", "Chicago", "Premium", D(2024, 1, 1), True),
    ("C007", "Miami", "Elite", D(2024, 6, 1), True),
]

# customer_id, city, segment, effective_date, is_current, end (run_date mode), end (chained mode)
TYPE2_AFTER_2 = [
    ("C001", "Chicago", "Basic", D(2024, 1, 1), False, D(2024, 6, 15), D(2024, 6, 1)),
    ("C001", "Dallas", "Elite", D(2024, 6, 1), False, D(2024, 9, 15), D(2024, 9, 1)),
    ("C001", "Dallas", "Premium", D(2024, 9, 1), True, None, None),
    ("C002", "Houston", "Premium", D(2024, 1, 1), False, D(2024, 6, 15), D(2024, 6, 1)),
    ("C002", "Miami", None, D(2024, 6, 1), True, None, None),
    ("C003", "Phoenix", None, D(2024, 1, 1), False, D(2024, 6, 15), D(2024, 6, 1)),
    ("C003", "Phoenix", "Basic", D(2024, 6, 1), True, None, None),
    ("C004", "New York", "Standard", D(2024, 1, 1), False, D(2024, 6, 15), D(2024, 6, 1)),
    ("C004", "New York", "Standard", D(2024, 6, 1), True, None, None),
    ("C005", "San Diego", "Basic", D(2024, 1, 1), False, D(2024, 6, 15), D(2024, 6, 1)),
    ("C005", "Dallas", "Standard", D(2024, 6, 1), False, D(2024, 6, 15), D(2024, 6, 10)),
    ("C005", None, "Premium", D(2024, 6, 10), True, None, None),
    ("C006", "Chicago", "Premium", D(2024, 1, 1), True, None, None),
    ("C007", "Miami", "Elite", D(2024, 6, 1), True, None, None),
]

TYPE3_AFTER_2 = [
    ("C001", "Dallas", "Premium", D(2024, 9, 1), True, "Elite", D(2024, 9, 1)),
    ("C002", "Miami", "Premium", D(2024, 6, 1), True, None, None),
    ("C003", "Phoenix", "Basic", D(2024, 6, 1), True, None, D(2024, 6, 1)),
    ("C004", "New York", "Standard", D(2024, 6, 1), True, None, None),
    ("C005", "Dallas", "Premium", D(2024, 6, 10), True, "Standard", D(2024, 6, 10)),
    ("C006", "Chicago", "Premium", D(2024, 1, 1), True, None, None),
    ("C007", "Miami", "Elite", D(2024, 6, 1), True, None, None),
]


def frames(spark):
    dim = spark.createDataFrame(DIM_ROWS, DIM_SCHEMA)
    b1 = spark.createDataFrame(BATCH1, UPD_SCHEMA)
    b2 = spark.createDataFrame(BATCH2, UPD_SCHEMA)
    return dim, b1, b2
