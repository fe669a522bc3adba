"""Streams cut into several micro-batches end in the same state as the batch jobs."""

import os
import shutil
import time
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimflow.operators import as_of
from dimflow.operators.scd2 import scd2_apply_chained
from dimflow.plans import loads
from dimflow.sources.tables import read_table
from dimflow.streaming import jobs

from tests import models
from tests.compare import assert_same, duck


def _split(src, dst_dir, parts, order=None):
    os.makedirs(dst_dir)
    t = pq.read_table(src)
    if order is not None:
        t = t.take(order(t))
    step = -(-t.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))


@pytest.fixture(scope="module")
def streamed_base(sf0001, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream_base")
    for name in ("customer_dim", "customer_history", "city_regions"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), base / f"{name}.parquet")
    _split(os.path.join(sf0001, "customer_changes.parquet"), str(base / "customer_changes.parquet"), 4)
    _split(os.path.join(sf0001, "purchases.parquet"), str(base / "purchases.parquet"), 3)
    return str(base)


SMALL = 1  # bytes per micro-batch: every file is one of its own


def _backwards(column):
    """Row order with the largest values of a column first, nulls last."""
    return lambda t: pc.sort_indices(t, [(column, "descending")])


@pytest.fixture(scope="module")
def shuffled_base(data_root, tmp_path_factory):
    """Feeds whose newest rows come first, so most rows arrive months late."""
    source = os.path.join(data_root, "odd")
    if not os.path.isdir(source):
        pytest.skip(f"{source} is missing")
    base = tmp_path_factory.mktemp("late_base")
    for name in ("customer_dim", "customer_history", "city_regions"):
        os.symlink(os.path.join(source, f"{name}.parquet"), base / f"{name}.parquet")
    _split(os.path.join(source, "customer_changes.parquet"), str(base / "customer_changes.parquet"), 4, _backwards("seq"))
    _split(os.path.join(source, "purchases.parquet"), str(base / "purchases.parquet"), 4, _backwards("purchased_at"))
    return source, str(base)


STREAMS = [jobs.stream_changes_validate, jobs.stream_scd1_upsert, jobs.stream_scd3_segment, jobs.stream_scd2_chained,
           jobs.stream_purchase_counts_hourly, jobs.stream_hot_buyers_daily, jobs.stream_purchases_enrich,
           jobs.stream_late_purchases, jobs.stream_purchases_as_of, jobs.stream_lapsed_buyers]


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_stopped_stream_goes_on_and_does_not_depend_on_cuts(spark, shuffled_base, tmp_path, job):
    source, late = shuffled_base
    base = tmp_path / "base"
    base.mkdir()
    for name in os.listdir(late):
        if os.path.isdir(os.path.join(late, name)):
            (base / name).mkdir()
            for part in sorted(os.listdir(os.path.join(late, name)))[:2]:
                shutil.copy2(os.path.join(late, name, part), base / name / part)
        else:
            os.symlink(os.path.join(source, name), base / name)
    state = str(tmp_path / "state")
    job(spark, str(base), state_dir=state, max_bytes=SMALL)
    for name in ("customer_changes.parquet", "purchases.parquet"):
        for part in sorted(os.listdir(os.path.join(late, name)))[2:]:
            shutil.copy2(os.path.join(late, name, part), base / name / part)
    resumed = _rows(job(spark, str(base), state_dir=state))
    whole = _rows(job(spark, source))
    assert Counter(map(repr, resumed)) == Counter(map(repr, whole))


def test_small_files_share_micro_batches(spark, sf0001, tmp_path):
    base = tmp_path / "many"
    base.mkdir()
    _split(os.path.join(sf0001, "purchases.parquet"), str(base / "purchases.parquet"), 100)
    got = jobs.stream_late_purchases(spark, str(base), state_dir=str(tmp_path / "state"))
    assert_same(got, duck(sf0001), jobs.PURCHASES_A_DAY_LATE_SQL)
    commits = os.listdir(tmp_path / "state" / "_checkpoints" / "out" / "commits")
    assert len([c for c in commits if c.isdigit()]) <= 3


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_validate_stream(spark, streamed_base, sf0001):
    assert_same(jobs.stream_changes_validate(spark, streamed_base, max_bytes=SMALL), duck(sf0001), loads.CLEAN_CHANGES_SQL)


def test_type1_stream(spark, streamed_base, sf0001):
    dim = _rows(read_table(spark, sf0001, "customer_dim"))
    ch = models.clean(_rows(read_table(spark, sf0001, "customer_changes")))
    want = sorted((tuple(v[c] for c in models.DIM) for v in models.type1(dim, ch, order=("seq",)).values()),
                  key=repr)
    got = sorted((tuple(r) for r in jobs.stream_scd1_upsert(spark, streamed_base, max_bytes=SMALL).collect()), key=repr)
    assert got == want


def test_type3_stream(spark, streamed_base, sf0001):
    dim = _rows(read_table(spark, sf0001, "customer_dim"))
    ch = models.clean(_rows(read_table(spark, sf0001, "customer_changes")))
    cols = [*models.DIM, "previous_segment", "change_date"]
    want = sorted((tuple(v[c] for c in cols) for v in models.type3(dim, ch, order=("seq",)).values()), key=repr)
    got = sorted((tuple(r) for r in jobs.stream_scd3_segment(spark, streamed_base, max_bytes=SMALL).collect()), key=repr)
    assert got == want


def test_type2_chained_stream(spark, streamed_base, sf0001):
    history = read_table(spark, sf0001, "customer_history")
    changes = read_table(spark, sf0001, "customer_changes")
    u = changes.where("customer_id rlike '^C[0-9]{3,}$'").dropDuplicates(["seq"])
    want = sorted((tuple(r) for r in scd2_apply_chained(history, u).collect()), key=repr)
    got = sorted((tuple(r) for r in jobs.stream_scd2_chained(spark, streamed_base, max_bytes=SMALL).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_purchases_as_of, jobs.PURCHASES_WITH_SEGMENT_OF_THEIR_DAY_SQL),
    (jobs.stream_purchase_counts_hourly, jobs.PURCHASES_PER_HOUR_SQL),
    (jobs.stream_hot_buyers_daily, jobs.BUYERS_OF_FIVE_PERCENT_A_DAY_SQL),
    (jobs.stream_purchases_enrich, jobs.PURCHASES_WITH_CURRENT_SEGMENT_SQL),
    (jobs.stream_late_purchases, jobs.PURCHASES_A_DAY_LATE_SQL),
    (jobs.stream_lapsed_buyers, jobs.LAPSED_BUYERS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_purchase_streams(spark, streamed_base, sf0001, job, sql):
    assert_same(job(spark, streamed_base, max_bytes=SMALL), duck(sf0001), sql)


def test_hours_do_not_depend_on_the_session_time_zone(spark, sf0001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(jobs.stream_purchase_counts_hourly(spark, sf0001), duck(sf0001), jobs.PURCHASES_PER_HOUR_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_small_micro_batch_writes_little(spark, sf0001, tmp_path):
    """A late change to one customer rewrites that customer alone."""
    base = tmp_path / "base"
    (base / "customer_changes.parquet").mkdir(parents=True)
    os.symlink(os.path.join(sf0001, "customer_dim.parquet"), base / "customer_dim.parquet")
    changes = pq.read_table(os.path.join(sf0001, "customer_changes.parquet"))
    one = pc.equal(changes["customer_id"], "C007")
    pq.write_table(changes.filter(pc.invert(one)), base / "customer_changes.parquet" / "a.parquet")
    state = str(tmp_path / "state")
    jobs.stream_scd1_upsert(spark, str(base), state_dir=state)
    pq.write_table(changes.filter(one), base / "customer_changes.parquet" / "b.parquet")
    jobs.stream_scd1_upsert(spark, str(base), state_dir=state)
    written = [spark.read.parquet(f"{state}/state/results/{d}") for d in sorted(os.listdir(f"{state}/state/results"))]
    assert [w.count() for w in written][1:] == [1] and written[0].count() > 50


def test_type2_run_date_stream_matches_slice_by_slice_merges(spark, streamed_base, sf0001):
    from dimflow.operators.scd2 import scd2_apply
    from dimflow.sources.ingest import split_valid
    got = sorted((tuple(r) for r in jobs.stream_scd2_run_date(spark, streamed_base, max_bytes=SMALL).collect()), key=repr)
    folder = os.path.join(streamed_base, "customer_changes.parquet")
    current = read_table(spark, sf0001, "customer_history")
    seen = set()
    for name in sorted(os.listdir(folder)):
        part = spark.read.schema(read_table(spark, sf0001, "customer_changes").schema).parquet(
            os.path.join(folder, name))
        rows = [r for r in split_valid(part)[0].collect() if r["seq"] not in seen]
        seen.update(r["seq"] for r in rows)
        uniq = {r["seq"]: r for r in rows}
        if not uniq:
            continue
        batch = spark.createDataFrame(list(uniq.values()), part.schema)
        day = max(r["loaded_at"] for r in uniq.values()).date()
        merged = scd2_apply(current, batch, order_by=["effective_date", "seq"], run_date=day)
        current = spark.createDataFrame(merged.collect(), current.schema)
    assert got == sorted((tuple(r) for r in current.collect()), key=repr)


def test_a_single_micro_batch_is_read_back_without_grouping(spark, sf0001):
    got = jobs.stream_purchases_as_of(spark, sf0001)
    assert "Aggregate" not in got._jdf.queryExecution().sparkPlan().toString()


def test_purchases_are_read_once_to_find_their_segments(spark, sf0001, monkeypatch):
    """Also when a busy buyer's purchases are divided among tasks."""
    taken = []

    class Watched(jobs.CorrectedRowsSink):
        def __init__(self, spark, state_dir, keys, apply, **kwargs):
            super().__init__(spark, state_dir, keys, lambda *rows: taken.append(apply(*rows)) or taken[-1], **kwargs)

    monkeypatch.setattr(jobs, "CorrectedRowsSink", Watched)
    monkeypatch.setattr(as_of, "_ROWS_PER_PART", 10)
    got = jobs.stream_purchases_as_of(spark, sf0001)
    assert_same(got, duck(sf0001), jobs.PURCHASES_WITH_SEGMENT_OF_THEIR_DAY_SQL)
    plan = taken[0]._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 3, plan  # purchases, changes and stored history


def test_purchases_without_buyer_or_day_have_no_segment(spark):
    days = spark.createDataFrame([(1, "C1", "2024-03-01"), (2, "C1", "2024-01-01"), (3, None, "2024-03-01"), (4, "C1", None),
                                  (5, "C1", "2024-03-01"), (6, "", "2024-03-01"), (7, "C2", "2024-03-01")],
                                 "id int, customer_id string, day string").withColumn("day", F.to_date("day"))
    versions = spark.createDataFrame([("C1", "2024-02-01", "A"), ("C1", "2024-03-01", "B"), ("", "2024-02-01", "E"),
                                      (None, "2024-02-01", "N")], "customer_id string, effective_date string, segment string")
    versions = versions.withColumn("effective_date", F.to_date("effective_date"))
    for busy in (None, {}, {"C1": 60_000, "C9": 10**6}):
        asked = days if busy is None else as_of.divided(days, busy, "id")
        found = as_of.latest_on_day(asked, versions, ["segment"], busy=busy)
        assert dict(found.select("id", "version.segment").collect()) == {1: "B", 2: None, 3: None, 4: None, 5: "B", 6: "E", 7: None}
