import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fitloom.operators.encode import FeatureSpec, category_vocabulary, label_indexer, slot_table_rows

VALUES = ["b", "b", "a", "a", "c", "c", "c", "d"]


def _df(spark, values=VALUES):
    return spark.createDataFrame([(i, v, float(i)) for i, v in enumerate(values)], "id int, cat string, x double")


def test_vocabulary_counts_then_value_order(spark):
    vocab = {r.value: r.category_index for r in category_vocabulary(_df(spark), ["cat"]).collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2, "d": 3}


def test_label_indexer_gives_the_rarer_class_one(spark):
    df = spark.createDataFrame([("yes",), ("no",), ("no",)], "y string")
    got = {r.y: r.label for r in label_indexer("y").fit(df).transform(df).collect()}
    assert got == {"no": 0.0, "yes": 1.0}


def test_baseline_encoding_drops_the_least_frequent_level(spark):
    spec = FeatureSpec(categorical=["cat"], numeric=[], unseen="error")
    df = _df(spark)
    model = spec.pipeline().fit(df)
    got = {r.cat: r.f for r in model.transform(df).select("cat", vector_to_array("features").alias("f")).collect()}
    assert got == {"c": [1.0, 0.0, 0.0], "a": [0.0, 1.0, 0.0], "b": [0.0, 0.0, 1.0], "d": [0.0, 0.0, 0.0]}
    assert [r[3] for r in slot_table_rows(spec, model)] == ["cat_c", "cat_a", "cat_b"]


def test_keep_encoding_gives_k_slots_and_zeros_for_unseen_or_null(spark):
    spec = FeatureSpec(categorical=["cat"], numeric=["x"], unseen="keep")
    model = spec.pipeline().fit(_df(spark))
    new = spark.createDataFrame([(0, "z", 1.0), (1, None, 2.0), (2, "a", 3.0)], "id int, cat string, x double")
    got = [r.f for r in model.transform(new).select(vector_to_array("features").alias("f")).orderBy("f").collect()]
    assert sorted(got) == sorted([[0.0, 0.0, 0.0, 0.0, 1.0], [0.0, 0.0, 0.0, 0.0, 2.0], [0.0, 1.0, 0.0, 0.0, 3.0]])


def test_unseen_value_fails_under_error(spark):
    spec = FeatureSpec(categorical=["cat"], numeric=[], unseen="error")
    model = spec.pipeline().fit(_df(spark))
    new = spark.createDataFrame([(0, "z", 1.0)], "id int, cat string, x double")
    with pytest.raises(Exception):
        model.transform(new).collect()


def test_single_level_column_cannot_be_baseline_encoded(spark):
    spec = FeatureSpec(categorical=["cat"], numeric=[], unseen="error")
    with pytest.raises(Exception):
        spec.pipeline().fit(_df(spark, ["a"] * 4)).transform(_df(spark, ["a"] * 4)).collect()


def test_numeric_names_with_spaces_and_dots(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`a b` double, `a.b` double")
    spec = FeatureSpec(categorical=[], numeric=["a b", "a.b"])
    out = spec.pipeline().fit(df).transform(df).select(vector_to_array("features").alias("f")).first().f
    assert out == [1.0, 2.0]


def test_null_numeric_fails_assembly(spark):
    df = spark.createDataFrame([(None,)], "x double")
    with pytest.raises(Exception):
        FeatureSpec(categorical=[], numeric=["x"]).pipeline().fit(df).transform(df).collect()


def test_vocabulary_ignores_null(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "cat string")
    rows = category_vocabulary(df, ["cat"]).collect()
    assert [(r.value, r.n) for r in rows] == [("a", 1)]
    assert df.where(F.col("cat").isNull()).count() == 2
