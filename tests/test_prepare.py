import pytest
from pyspark.sql import types as T

from fitloom.operators.prepare import (
    cast_columns,
    column_roles,
    distinct_rows,
    one_per_key,
    preview,
    where_not_null_sql,
)


def test_strict_cast_fails_and_lenient_gives_null(spark):
    df = spark.createDataFrame([("1.5",), ("x",)], "v string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        cast_columns(df, ["v"], "float", strict=True).collect()
    got = [r.v for r in cast_columns(df, ["v"], "float", strict=False).collect()]
    assert got == [1.5, None]


def test_float_cast_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(149.62,), (None,), (float("nan"),)], "v double")
    got = [r.v for r in cast_columns(df, ["v"], "float").collect()]
    assert abs(got[0] - 149.6199951171875) < 1e-12
    assert got[1] is None and got[2] != got[2]


def test_sql_not_null_filter_accepts_keywords_and_lets_nan_pass(spark):
    df = spark.createDataFrame(
        [("yes", 1, 1.0), (None, 2, 2.0), ("no", None, 3.0), ("no", 4, float("nan"))],
        "default string, day int, x double",
    )
    out = where_not_null_sql(spark, df, "t_view", ["default", "day", "x"]).collect()
    assert [r.day for r in out] == [1, 4]


def test_column_roles_by_type_and_name():
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("flag", T.BooleanType()),
            T.StructField("amount", T.DecimalType(10, 2)),
            T.StructField("n", T.LongType()),
            T.StructField("d", T.DateType()),
            T.StructField("y", T.StringType()),
        ]
    )
    roles = column_roles(schema, label="y", exclude=["id"])
    assert roles.categorical == ["name"]
    assert roles.numeric == ["flag", "amount", "n"]
    assert roles.excluded == ["id", "d"]
    assert roles.label == "y"


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a")], "k int, v string")
    assert distinct_rows(df).count() == 3
    assert one_per_key(df, ["k"]).count() == 2


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a"), (3, "c")], "id int, v string")
    got = [(r.id, r.v) for r in preview(df, 3, first=["id"]).collect()]
    assert got == [(1, None), (1, "a"), (2, "b")]


def test_dropping_an_absent_column_is_a_no_op(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert df.drop("missing").columns == ["a"]
