import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors

from fitloom.sources.csv import infer_csv_schema, read_csv, write_csv
from fitloom.sources.sinks import read_back, write_table


def test_inferred_types_follow_the_cells(spark, scratch):
    path = os.path.join(scratch, "cells.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e,f,g\n")
        fh.write("1,3000000000,1.5,yes,true,2020-01-01,\n")
        fh.write("2,4,2,no,false,2020-01-02,\n")
    types = [f.dataType.simpleString() for f in infer_csv_schema(spark, path).fields]
    assert types == ["int", "bigint", "double", "string", "string", "string", "string"]


def test_csv_round_trip_keeps_spaces_quotes_and_line_breaks(spark, scratch):
    rows = [(1, "  lead space", 'say "hi", then go', "line\nbreak"), (2, "trail ", None, "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    target = write_csv(df, os.path.join(scratch, "export"))
    back = read_csv(spark, target, multi_line=True)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "string", "string", "string"]
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_table_sink_refuses_to_overwrite_and_stores_vectors_as_arrays(spark, scratch):
    df = spark.createDataFrame([(1, Vectors.dense([0.5, 0.5]))], ["id", "probability"])
    target = os.path.join(scratch, "t")
    write_table(df, target)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_table(df, target)
    back = read_back(spark, target)
    assert back.schema["probability"].dataType.simpleString() == "array<double>"
    assert back.first().probability == [0.5, 0.5]


def test_csv_cannot_hold_vectors(spark, scratch):
    df = spark.createDataFrame([(1, Vectors.dense([0.5]))], ["id", "v"])
    with pytest.raises(Exception, match="UNSUPPORTED_DATA_TYPE"):
        df.write.csv(os.path.join(scratch, "v"))


def test_one_plain_csv_file_is_read_by_several_tasks(spark, scratch):
    target = write_csv(spark.range(200_000).coalesce(1), os.path.join(scratch, "export.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = read_csv(spark, target)
        assert back.rdd.getNumPartitions() > 3 and back.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_named_table_is_written_once(spark):
    name = f"scores_{uuid.uuid4().hex[:8]}"
    df = spark.range(3)
    write_table(df, name)
    assert sorted(r.id for r in read_back(spark, name).collect()) == [0, 1, 2]
    with pytest.raises(AnalysisException):
        write_table(df, name)
    spark.sql(f"DROP TABLE {name}")
