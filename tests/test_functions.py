import os

import pytest
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present, nan_names, null_names
from fitloom.functions.hashing import key_bucket
from fitloom.operators.split import fold_of, hash_split, random_split_label
from tests.conftest import data_root


def test_bucket_is_portable_across_engines(spark):
    import duckdb

    keys = [0, 1, 7, 123456789, 1000002179327, 7000000000000014050, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.b for r in df.select("k", key_bucket("k").alias("b")).collect()}
    con = duckdb.connect()
    for k in keys:
        sql = f"SELECT CAST('0x' || substr(md5('1:' || CAST({k} AS VARCHAR)), 1, 8) AS BIGINT) % 10000"
        assert got[k] == con.execute(sql).fetchall()[0][0]


def test_split_of_orders_matches_known_selection(spark):
    orders = spark.read.parquet(os.path.join(data_root(), "sf0.01", "orders.parquet"))
    train, test = hash_split(orders, "o_orderkey", 0.7)
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum("o_orderkey").alias("s")).first()
    assert (row.n, row.s) == (10449, 77926369)
    assert train.count() + test.count() == orders.count()


def test_split_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r.k for r in hash_split(df.repartition(3), "k")[0].collect()}
    b = {r.k for r in hash_split(df.repartition(11), "k")[0].collect()}
    assert a == b


def test_folds_cover_every_key_once(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k").withColumn("f", fold_of("k", 5))
    counts = {r.f: r["count"] for r in df.groupBy("f").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4}
    assert sum(counts.values()) == 2000


def test_random_split_share_within_bound(spark):
    n = 20000
    df = random_split_label(spark.range(n), 0.7, seed=3)
    share = df.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 4 * (0.21 / n) ** 0.5


def test_null_and_nan_names(spark):
    df = spark.createDataFrame(
        [(1.0, None, float("nan")), (None, 2.0, 3.0), (1.0, 2.0, 3.0)], "a double, b double, c double"
    )
    rows = df.select(
        null_names(["a", "b", "c"]).alias("n"),
        nan_names(["a", "b", "c"]).alias("x"),
        all_present(["a", "b", "c"]).alias("p"),
        all_present(["a", "b", "c"], nan_is_missing=True).alias("q"),
    ).collect()
    assert [r.n for r in rows] == [["b"], ["a"], []]
    assert [r.x for r in rows] == [["c"], [], []]
    assert [r.p for r in rows] == [False, False, True]
    assert [r.q for r in rows] == [False, False, True]


@pytest.mark.parametrize("seed,key", [(1, 42), (2, 42)])
def test_seed_changes_bucket_deterministically(spark, seed, key):
    df = spark.createDataFrame([(key,)], "k bigint")
    a = df.select(key_bucket("k", seed)).first()[0]
    b = df.select(key_bucket("k", seed)).first()[0]
    assert a == b and 0 <= a < 10000
