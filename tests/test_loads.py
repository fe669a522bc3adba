"""Batch loads: resume after a stop, refuse existing folders, prune partitions."""

import dataclasses
import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dimflow.operators.changes import merge_touched
from dimflow.operators.scd1 import scd1_apply
from dimflow.operators.scd3 import scd3_apply, scd3_init
from dimflow.plans import loads
from dimflow.plans.batches import applied_batches, load_batches
from dimflow.session import work_root
from dimflow.sources.ingest import clean_changes
from dimflow.sources.storage import read_by_month, write_by_month, write_new
from dimflow.sources.tables import SCHEMAS, read_table
from tests import models


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("kind", [1, 2, 3])
def test_resume_equals_uninterrupted_run(spark, sf0001, kind):
    full = loads.load_all(spark, sf0001, kind)
    state = f"{work_root(spark)}/resume-{uuid.uuid4().hex}"
    loads.load_all(spark, sf0001, kind, state_dir=state, max_batches=3)
    loads.load_all(spark, sf0001, kind, state_dir=state, max_batches=4)
    resumed = loads.load_all(spark, sf0001, kind, state_dir=state)
    assert _rows(resumed) == _rows(full)
    again = loads.load_all(spark, sf0001, kind, state_dir=state)
    assert _rows(again) == _rows(full)


@pytest.mark.parametrize("kind", [1, 2, 3])
def test_every_batch_has_its_own_result_and_late_batches_take_their_place(spark, data_root, kind):
    base = os.path.join(data_root, "sf0.001")
    step = {1: loads.SCD1_STEP, 2: loads.SCD2_STEP, 3: loads.SCD3_STEP}[kind]
    initial = read_table(spark, base, "customer_history" if kind == 2 else "customer_dim")
    initial = scd3_init(initial) if kind == 3 else initial
    changes = read_table(spark, base, "customer_changes").where("batch_id <= 5")
    state, fresh = (f"{work_root(spark)}/{name}-{uuid.uuid4().hex}" for name in ("late", "whole"))
    load_batches(spark, initial, changes.where("batch_id <> 3"), state, step)
    assert sorted(applied_batches(spark, state)) == [1, 2, 4, 5]
    got = load_batches(spark, initial, changes, state, step)
    assert _rows(got) == _rows(load_batches(spark, initial, changes, fresh, step))
    assert len(set(applied_batches(spark, state).values())) == 5


def test_small_batch_does_not_shuffle_the_dimension(spark):
    dim = spark.range(100_000).select(F.format_string("C%06d", "id").alias("customer_id"), F.lit("x").alias("city"))
    path = f"{work_root(spark)}/dim-{uuid.uuid4().hex}"
    dim = spark.read.parquet(write_new(dim, path))
    rows = spark.createDataFrame([("C000001", "y", 1), ("new", "z", 2), (None, "n", 3)],
                                 "customer_id string, city string, seq long")
    rows = spark.read.parquet(write_new(rows, f"{path}-batch"))
    merged = merge_touched(dim, rows, lambda d, r: scd1_apply(d, r, order_by=["seq"]))
    assert merged.count() == 100_002 and merged.where("city <> 'x'").count() == 3
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    for kind in ("LeftSemi", "LeftAnti"):
        assert all("BroadcastHashJoin" in line for line in plan.split("\n") if kind in line) and kind in plan


def test_partitioned_ingest_writes_few_files(spark, sf0001, tmp_path):
    from dimflow.sources.ingest import ingest_purchases
    many = read_table(spark, sf0001, "purchases").repartition(40)
    ingest_purchases(spark, many, str(tmp_path / "p"))
    days = [d for d in os.listdir(tmp_path / "p") if d.startswith("purchase_date=")]
    files = [f for d in days for f in os.listdir(tmp_path / "p" / d) if f.endswith(".parquet")]
    assert len(days) > 300 and len(files) <= 2 * len(days)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_type2_batch_stats_match_batch_by_batch_loads(spark, data_root, scale):
    from dimflow.operators import scd2
    from dimflow.sources.ingest import split_valid
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    got = {r["batch_id"]: r.asDict() for r in loads.scd2_load_batch_stats(spark, base).collect()}
    changes = read_table(spark, base, "customer_changes")
    current = read_table(spark, base, "customer_history")
    ids = sorted(r[0] for r in changes.select("batch_id").distinct().collect() if r[0] is not None)
    assert sorted(got) == ids
    for b in ids:
        clean = split_valid(changes.where(f"batch_id = {b}"))[0].dropDuplicates(["seq"])
        want = scd2.scd2_stats(current, clean).first().asDict()
        assert {k: got[b][k] for k in want} == want, b
        current = spark.createDataFrame(
            scd2.scd2_apply(current, clean, order_by=loads.ORDER, run_date=loads.run_date_of(b)).collect(),
            current.schema)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_type2_all_batches_match_a_row_at_a_time_model(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    history = [r.asDict() for r in read_table(spark, base, "customer_history").collect()]
    changes = read_table(spark, base, "customer_changes")
    batches = [r[0] for r in changes.select("batch_id").distinct().collect()]
    rows = models.clean([r.asDict() for r in changes.collect()])
    want = models.type2(history, rows, lambda b: dt.date(2025 + b // 12, b % 12 + 1, 1))
    assert set(batches) == {r["batch_id"] for r in rows}
    got = loads.scd2_load_all_batches(spark, base)
    assert _rows(got) == sorted((tuple(v[c] for c in got.columns) for v in want), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_prepared_together_equal_one_merge_after_another(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    dim, changes = read_table(spark, base, "customer_dim"), clean_changes(read_table(spark, base, "customer_changes"))
    changes = changes.where("batch_id is not null and batch_id <= 5")
    want1, want3 = dim, scd3_init(dim)
    for batch in range(1, 6):
        rows = changes.where(F.col("batch_id") == batch)
        want1 = scd1_apply(want1, rows, order_by=loads.ORDER, total_order=True)
        want1 = spark.createDataFrame(want1.collect(), dim.schema)
        want3 = spark.createDataFrame(scd3_apply(want3, rows, order_by=loads.ORDER).collect(), loads.TYPE3_SCHEMA)
    for kind, want in ((1, want1), (3, want3)):
        initial = dim if kind == 1 else scd3_init(dim)
        step = {1: loads.SCD1_STEP, 3: loads.SCD3_STEP}[kind]
        got = load_batches(spark, initial, changes, f"{work_root(spark)}/together-{uuid.uuid4().hex}", step)
        assert _rows(got.select(*want.columns)) == _rows(want)


def test_type2_all_batches_row_count(spark, sf0001):
    history = read_table(spark, sf0001, "customer_history").count()
    changes = read_table(spark, sf0001, "customer_changes")
    valid = changes.where("customer_id rlike '^C[0-9]{3,}$'").dropDuplicates(["seq"]).count()
    out = loads.scd2_load_all_batches(spark, sf0001)
    assert out.count() == history + valid
    assert out.where("is_current").groupBy("customer_id").count().where("count > 1").count() <= \
        read_table(spark, sf0001, "customer_history").where("is_current").groupBy("customer_id").count() \
        .where("count > 1").count()


def test_write_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a int")
    path = str(tmp_path / "out")
    write_new(df, path)
    with pytest.raises(FileExistsError):
        write_new(df, path)


def test_range_read_prunes_partitions(spark, sf0001, tmp_path):
    path = write_by_month(read_table(spark, sf0001, "customer_history"), str(tmp_path / "h"))
    df = read_by_month(spark, path, SCHEMAS["customer_history"], "2022-01-01", "2022-12-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(effective_month" in plan
    months = os.listdir(path)
    assert len([m for m in months if m.startswith("effective_month=")]) > 12
    assert df.count() == read_table(spark, sf0001, "customer_history").where(
        "effective_date between '2022-01-01' and '2022-12-31'").count()


@pytest.mark.parametrize("grain", ["year", "day"])
def test_other_grains_prune_and_round_trip(spark, sf0001, tmp_path, grain):
    from dimflow.sources.storage import read_partitioned, scd2_write_partitioned
    history = read_table(spark, sf0001, "customer_history")
    path = scd2_write_partitioned(history, str(tmp_path / grain), grain)
    df = read_partitioned(spark, path, SCHEMAS["customer_history"], "2022-03-05", "2022-11-20", grain)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert f"PartitionFilters: [isnotnull(effective_{grain}" in plan
    want = history.where("effective_date between '2022-03-05' and '2022-11-20'")
    assert _rows(df) == _rows(want)
    whole = read_partitioned(spark, path, SCHEMAS["customer_history"], grain=grain)
    assert _rows(whole) == _rows(history)


def test_unknown_grain_rejected(spark, sf0001, tmp_path):
    from dimflow.sources.storage import scd2_write_partitioned
    with pytest.raises(ValueError):
        scd2_write_partitioned(read_table(spark, sf0001, "customer_history"), str(tmp_path / "w"), "week")


def test_schema_mismatch_fails(spark, tmp_path):
    from dimflow.sources.tables import SchemaMismatch
    bad = tmp_path / "base"
    bad.mkdir()
    spark.createDataFrame([("C001", "x")], "customer_id string, seq string").write.parquet(
        str(bad / "customer_changes.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "customer_changes")


@pytest.mark.parametrize("kind", [1, 2, 3])
def test_a_prepared_batch_is_merged_without_joins_or_shuffles(spark, sf0001, kind):
    step = {1: loads.SCD1_STEP, 2: loads.SCD2_STEP, 3: loads.SCD3_STEP}[kind]
    initial = read_table(spark, sf0001, "customer_history" if kind == 2 else "customer_dim")
    changes = clean_changes(read_table(spark, sf0001, "customer_changes"))
    prepared = step.prepare(initial, changes, 1)
    stored = step.read(spark, step.write(prepared, f"{work_root(spark)}/prepared-{uuid.uuid4().hex}"), prepared.schema)
    plan = step.apply(stored, 7)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize("kind", [1, 3])
def test_replays_make_no_difference_and_are_not_looked_for(spark, sf0001, kind):
    step, taken = {1: loads.SCD1_STEP, 3: loads.SCD3_STEP}[kind], []

    def prepare(current, rows, first):
        taken.append(rows)
        return step.prepare(current, rows, first)

    dim = read_table(spark, sf0001, "customer_dim")
    initial = dim if kind == 1 else scd3_init(dim)
    changes = clean_changes(read_table(spark, sf0001, "customer_changes"))
    got, want = (load_batches(spark, initial, rows, f"{work_root(spark)}/replays-{uuid.uuid4().hex}",
                              dataclasses.replace(step, prepare=prepare), max_batches=3)
                 for rows in (changes.union(changes).checkpoint(), changes.checkpoint()))
    assert _rows(got) == _rows(want)
    assert all("Aggregate" not in rows._jdf.queryExecution().sparkPlan().toString() for rows in taken)
