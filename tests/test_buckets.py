"""History in buckets: the same merge, with the stored side left where it lies."""

import glob
import uuid
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dimflow.operators.scd2 import scd2_apply
from dimflow.plans import loads
from dimflow.session import work_root
from dimflow.sources.buckets import OPEN_FILES, in_buckets, read_buckets, scd2_apply_in_buckets, write_buckets
from dimflow.sources.tables import SCHEMAS, read_table

SCHEMA = SCHEMAS["customer_history"]


def test_every_batch_in_buckets_equals_the_plain_load_and_resumes(spark, sf0001):
    state = f"{work_root(spark)}/buckets-{uuid.uuid4().hex}"
    loads.scd2_load_in_buckets(spark, sf0001, state, max_batches=2)
    got = loads.scd2_load_in_buckets(spark, sf0001, state)
    assert Counter(got.collect()) == Counter(loads.scd2_load_all_batches(spark, sf0001).collect())


def test_stored_versions_are_not_shuffled(spark, sf0001):
    history = read_table(spark, sf0001, "customer_history")
    # One customer holds most versions, and one version has no customer.
    hot = history.withColumn("customer_id", F.when(F.col("credit_score") > 600, "C001").when(
        F.col("credit_score") > 590, F.col("customer_id")))
    path = write_buckets(in_buckets(hot), f"{work_root(spark)}/buckets-{uuid.uuid4().hex}")
    stored = read_buckets(spark, path, SCHEMA)
    changes = read_table(spark, sf0001, "customer_changes").where("batch_id = 1").dropDuplicates(["seq"])
    largest = max(Counter(r[0] for r in stored.select(F.input_file_name()).collect()).values())
    assert largest < 0.3 * hot.count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = scd2_apply_in_buckets(stored, changes, loads.run_date_of(1), loads.ORDER)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        want = scd2_apply(hot, changes, order_by=loads.ORDER, run_date=loads.run_date_of(1))
        assert Counter(merged.drop("salt").collect()) == Counter(want.select(*hot.columns).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
    assert not any("Exchange" in line for line in lines[join:scan]), plan


def test_a_pending_batch_is_stored_without_joins_or_shuffles(spark, sf0001):
    step, rows = loads._bucket_step(4), read_table(spark, sf0001, "customer_changes").dropDuplicates(["seq"])
    stored = in_buckets(read_table(spark, sf0001, "customer_history"), 4)
    prepared = step.prepare(stored, rows.where("customer_id IS NOT NULL"), 1)
    path = step.write(prepared, f"{work_root(spark)}/buckets-{uuid.uuid4().hex}")
    plan = step.apply(step.read(spark, path, prepared.schema), 2)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan


def test_one_task_writes_several_buckets_without_dictionaries_of_ids(spark, sf0001):
    setting = spark.conf.get(OPEN_FILES)
    rows = in_buckets(read_table(spark, sf0001, "customer_history"), 4).coalesce(1)
    path = write_buckets(rows, f"{work_root(spark)}/buckets-{uuid.uuid4().hex}", 4)
    assert spark.conf.get(OPEN_FILES) == setting
    files = glob.glob(path.removeprefix("file:") + "/*.parquet")
    columns = [pq.ParquetFile(f).metadata.row_group(0).column(0) for f in files]
    assert len(files) == 4 and {c.compression for c in columns} == {"ZSTD"}
    assert not any("DICTIONARY" in e for c in columns for e in c.encodings)
    assert Counter(read_buckets(spark, path, SCHEMA, 4).collect()) == Counter(rows.collect())
