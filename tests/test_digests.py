"""Snapshots compared by digests of their key ranges."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from dimflow.session import work_root
from dimflow.sources.digests import compare_snapshots, differing_ranges, write_with_digests


def _folder(spark):
    return f"{work_root(spark)}/digests-{uuid.uuid4().hex}"


def test_only_ranges_that_differ_are_read(spark):
    schema = "customer_id string, name string, city string"
    old = spark.range(5000).select(F.format_string("C%04d", "id").alias("customer_id"), F.lit("x").alias("name"),
                                   F.lit(None).cast("string").alias("city"))
    moved = F.col("customer_id") == "C2007"  # the same value in another column
    new = (old.where("customer_id <> 'C2001'").withColumns({
        "city": F.when(moved, F.col("name")), "name": F.when(~moved, F.col("name"))})
        .unionByName(spark.createDataFrame([("C9000", "y", None), (None, "z", None)], schema)))
    before, after = write_with_digests(old, _folder(spark)), write_with_digests(new, _folder(spark))
    assert sorted(differing_ranges(spark, before, after)) == ["kC2", "kC9"]
    found = compare_snapshots(spark, before, after, old)
    assert sorted(map(tuple, found.collect())) == [("C2001", "delete"), ("C2007", "update"), ("C9000", "insert")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = set(re.findall(r"FileScan parquet .*?PartitionFilters: \[(key_range#\d+ IN \(kC2,kC9\))?", plan))
    assert len(scans) == 2 and all(scans), plan


def test_equal_empty_and_odd_snapshots(spark):
    rows = [("", "a"), ("é/=", None), ("1", ""), ("1", ""), (None, "b")]
    table = spark.createDataFrame(rows, "customer_id string, name string")
    stored, again, empty = (write_with_digests(t, _folder(spark)) for t in (table, table.repartition(3), table.limit(0)))
    assert compare_snapshots(spark, stored, again, table).count() == 0
    assert compare_snapshots(spark, empty, empty, table).count() == 0
    assert {tuple(r) for r in compare_snapshots(spark, empty, stored, table).collect()} == {
        ("", "insert"), ("é/=", "insert"), ("1", "insert")}
    with pytest.raises(FileExistsError):
        write_with_digests(table, stored)
