import random

from pyspark.sql import functions as F

from fitloom.operators.rank import ordered_index


def test_positions_match_sorting_per_group(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice("abc"), rnd.randint(0, 50), f"v{i}") for i in range(3000)]
    rows.append((None, 1, "z"))
    df = spark.createDataFrame(rows, "g string, n int, v string")
    got = {(r.g, r.v): r.idx for r in ordered_index(df, ["g"], [F.col("n").desc(), F.col("v").asc()], "idx").collect()}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[(g, r[2])] for r in members] == list(range(len(members)))
