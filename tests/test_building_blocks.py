"""Small relational building blocks against brute force, with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from meridian.functions.dates import timeframes
from meridian.functions.money import bucketize
from meridian.operators.relational import (non_null_mean, null_aware_anti_join, ordered_string_agg,
                                           sort_by_labels, union_distinct, value_periods_back)


def test_null_aware_anti_join(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,)], "k int")
    right_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert sorted(r.k for r in null_aware_anti_join(left, right, "k", "k").collect()) == [1]
    assert null_aware_anti_join(left, right_null, "k", "k").count() == 0


def test_value_periods_back_gives_null_on_gaps(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("a", 4, 40), ("b", 3, 7)], "k string, p int, v int")
    got = {(r.k, r.p): r.prev for r in value_periods_back(df, ["k"], "p", "v", 1, "prev").collect()}
    assert got == {("a", 1): None, ("a", 2): 10, ("a", 4): None, ("b", 3): None}


def test_ordered_string_agg(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (1, "a", 3), (2, None, 1)], "k int, v string, o int")
    got = {r.k: r.v_list for r in ordered_string_agg(df, ["k"], "v", "o").collect()}
    assert got == {1: "a, b, a", 2: ""}
    got_d = {r.k: r.v_list for r in ordered_string_agg(df, ["k"], "v", "o", distinct=True).collect()}
    assert got_d[1] == "a, b"


def test_union_distinct_pads_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, s string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted((r.k, r.s) for r in union_distinct([a, b]).collect()) == [(1, "x"), (2, None)]


def test_non_null_mean_and_labels(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    assert [r.m for r in df.select(non_null_mean(["a", "b", "c"]).alias("m")).collect()] == [2.0, None]
    amounts = spark.createDataFrame([(0.0,), (349.5,), (350.0,), (900.0,), (None,)], "x double")
    labels = [r.t for r in amounts.select(bucketize(F.col("x"), [1, 350, 500, 750]).alias("t")).collect()]
    assert labels == ["below", "$1 - $349", "$350 - $499", "$750+", None]
    ordered = sort_by_labels(spark.createDataFrame([("z",), ("new",), ("canceled",)], "s string"), "s",
                             ["canceled", "new"]).collect()
    assert [r.s for r in ordered] == ["canceled", "new", "z"]


def test_timeframes(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 13, 47, 5),)], "ts timestamp_ntz")
    r = df.select(*[c.alias(n) for n, c in timeframes(F.col("ts"), "t").items()]).first()
    assert r.t_minute15 == dt.datetime(2024, 3, 4, 13, 45) and r.t_week == dt.date(2024, 3, 4)
    assert r.t_quarter == dt.date(2024, 1, 1) and r.t_day_of_week == 1 and r.t_month_name == "March"


def test_occurrence_number_matches_row_number_on_a_hot_group(spark):
    import random
    from pyspark.sql import Window
    from meridian.operators.relational import occurrence_number
    from meridian.session import shared_dir
    shared_dir(spark)
    rnd = random.Random(11)
    rows = [(0 if rnd.random() < 0.4 else rnd.randint(1, 30), rnd.randint(0, 500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, d int, k int")
    got = {r.k: r.occurrence for r in occurrence_number(df, ["g"], ["d", "k"], num_partitions=7).collect()}
    want = {r.k: r.n for r in df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("d", "k"))).collect()}
    assert got == want
