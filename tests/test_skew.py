"""Salting and skew joins: golden hashes, spread, and equality with the plain forms."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimflow.operators import skew as sk
from dimflow.plans import skew as jobs
from dimflow.sources.tables import read_table


def test_key_salt_golden(spark):
    df = spark.createDataFrame([("Premium",), ("Standard",), ("Basic",), ("Elite",), (None,)], "segment string")
    got = {r["segment"]: r["salt"] for r in sk.salt_by_key(df, "segment", 5).collect()}
    assert got == {"Premium": 3, "Standard": 3, "Basic": 0, "Elite": 4, None: 2}


def test_zero_buckets_rejected(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        sk.salt_by_key(df, "k", 0)


def test_salt_rows_spreads_hot_keys(spark, sf001):
    df = jobs.salt_rows(spark, sf001)
    counts = Counter((r["customer_id"], r["salt"]) for r in df.select("customer_id", "salt").collect())
    per_key = Counter(r["customer_id"] for r in df.select("customer_id").collect())
    for key, n in per_key.items():
        if key is not None and n >= 1000:
            buckets = [counts[(key, s)] for s in range(10)]
            assert min(buckets) > 0 and max(buckets) <= 0.15 * n


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("n", [1, 3, 10])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, sf001, n, how):
    p = read_table(spark, sf001, "purchases")
    d = read_table(spark, sf001, "customer_dim")
    got = sk.skew_join(p, d, "customer_id", "purchase_id", n=n, how=how)
    plain = p.join(d, "customer_id", how).select(*got.columns)
    assert _multiset(got) == _multiset(plain)


def test_skew_join_rejects_full_join(spark):
    df = spark.createDataFrame([("a", 1)], "k string, id long")
    with pytest.raises(ValueError):
        sk.skew_join(df, df, "k", "id", how="full")


def test_cosalted_join_and_lookup(spark, sf001):
    p = read_table(spark, sf001, "purchases")
    d = read_table(spark, sf001, "customer_dim")
    got = jobs.cosalted_join(spark, sf001)
    plain = sk.salt_by_key(p.join(d, "customer_id", "inner"), "customer_id", 10).select(*got.columns)
    assert _multiset(got) == _multiset(plain)
    salted = jobs.salted_lookup(spark, sf001)
    assert _multiset(salted.drop("salt")) == _multiset(jobs.key_lookup(spark, sf001))


def test_salt_by_key_keeps_rows_and_shares_salt(spark, sf001):
    df = jobs.salt_by_key(spark, sf001)
    rows = df.select("customer_id", "salt").collect()
    assert len(rows) == read_table(spark, sf001, "purchases").count()
    salts = {}
    for k, s in rows:
        assert 0 <= s <= 9
        assert salts.setdefault(k, s) == s


def test_salt_distribution_sums_to_rows(spark, sf001):
    dist = jobs.salt_distribution(spark, sf001).collect()
    assert sum(r["count"] for r in dist) == read_table(spark, sf001, "customer_dim").count()
    keys = [(r["segment"] is not None, r["segment"] or "", r["salt"]) for r in dist]
    assert keys == sorted(keys)


def test_hotter_keys_are_split_further(spark):
    big = spark.range(60_000).select(F.col("id"), F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 20 == 1, "b")
                                     .otherwise(F.concat(F.lit("k"), "id")).alias("k"))
    shares = {r[0]: r[1] for r in sk.sample_hot_keys(big, ["k"], ["id"])}
    assert set(shares) == {"a", "b"} and abs(shares["a"] - 0.5) < 0.02 and abs(shares["b"] - 0.05) < 0.01
    other = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("none", 4)], "k string, v int")
    got = sk.skew_join(big, other, "k", "id")
    assert got.groupBy("v").count().orderBy("v").collect() == [(1, 30_000), (2, 3_000), (3, 3_000)]


def test_salted_rows_of_one_key_lie_in_many_partitions(spark):
    rows = spark.range(5_000).withColumn("k", F.lit("hot"))
    placed = sk.salt_rows(rows, "id", 16, spread_by="k").withColumn("p", F.spark_partition_id())
    assert placed.select("salt").distinct().count() == 16
    assert placed.groupBy("salt").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0


def test_segment_salting_stores_its_counts(spark, sf0001, tmp_path):
    from dimflow.plans.skew import salt_customers_by_segment
    salted = salt_customers_by_segment(spark, sf0001, out_dir=str(tmp_path / "out"))
    per_segment = spark.read.parquet(str(tmp_path / "out" / "rows_per_segment"))
    per_salt = spark.read.parquet(str(tmp_path / "out" / "rows_per_segment_and_salt"))
    assert {tuple(r) for r in per_segment.collect()} == {tuple(r) for r in salted.groupBy("segment").count().collect()}
    assert {tuple(r) for r in per_salt.collect()} == {tuple(r) for r in salted.groupBy("segment", "salt").count().collect()}
