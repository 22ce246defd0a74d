"""Exact top-k per group equals ranking each whole group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linktrail.operators.rank import top_k


def test_top_k_equals_whole_group_ranking(spark):
    rnd = random.Random(11)
    data = [(f"2026-03-{rnd.randint(1, 3):02d}", f"u{i}", rnd.choice([1, 2, 2, 3, 50])) for i in range(2000)]
    # One group holds most rows, as a busy day would.
    data += [("2026-03-09", f"v{i}", rnd.randint(1, 5)) for i in range(3000)]
    df = spark.createDataFrame(data, "day string, user_id string, shares bigint")
    order = [F.col("shares").desc(), F.col("user_id").asc()]
    got = top_k(df, ["day"], order, 10, spread="user_id", parts=7)
    w = Window.partitionBy("day").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w).cast("int")).where("rank <= 10")
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.groupBy("day").count().where("count <> 10").count() == 0


def test_top_k_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("d", "b", 1), ("d", "a", 1)], "day string, user_id string, shares bigint")
    got = top_k(df, ["day"], [F.col("shares").desc(), F.col("user_id").asc()], 10, spread="user_id")
    assert [(r["user_id"], r["rank"]) for r in got.orderBy("rank").collect()] == [("a", 1), ("b", 2)]
