"""Globally ordered operators against plain single-task windows and numpy."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ipolens.operators.ordered import cumulative_mean, quantiles, rolling_mean, top_k, with_global_position


def test_rolling_mean_of_1_to_21(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 22)], "k int, gain double")
    got = {r["k"]: r["rolling_mean"] for r in rolling_mean(df, "gain", [F.col("k")]).collect()}
    assert [got[i] for i in range(1, 5)] == [None] * 4
    assert got[5] == 3.0 and got[21] == 11.5


def test_blocked_windows_equal_plain_windows(spark):
    rows = [(i, float((i * 37) % 101) - 50.0) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, gain double").repartition(7)
    w = Window.orderBy("k")
    plain = df.select(
        "k", F.row_number().over(w).alias("pos"),
        F.avg("gain").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.avg("gain").over(w.rowsBetween(-19, 0)).alias("roll"),
    ).collect()
    want = {r["k"]: r for r in plain}
    cum = {r["k"]: r for r in cumulative_mean(df, "gain", [F.col("k")], ).collect()}
    roll = {r["k"]: r for r in rolling_mean(df, "gain", [F.col("k")], block_rows=37).collect()}
    for k, r in want.items():
        assert cum[k]["pos"] == r["pos"] == roll[k]["pos"]
        assert abs(cum[k]["cum_mean"] - r["cum"]) < 1e-9
        if r["pos"] >= 5:
            assert abs(roll[k]["rolling_mean"] - r["roll"]) < 1e-9
        else:
            assert roll[k]["rolling_mean"] is None


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = sorted((r["pos"], r["v"]) for r in with_global_position(df, [F.col("v")], blocks=5).collect())
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_quantiles_interpolate_like_numpy(spark):
    data = {"a": [1.0, 2.0, 3.0, 10.0], "b": [5.0], "c": [3.0, 1.0, 2.0, 2.0, 9.0, None]}
    rows = [(k, v) for k, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for k, vs in data.items():
        arr = np.array([v for v in vs if v is not None])
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert abs(got[k][name] - np.quantile(arr, p)) < 1e-12
    assert got["a"]["med"] == 2.5


def test_top_k_ties(spark):
    df = spark.createDataFrame([(1, "b", 5.0), (2, "a", 5.0), (3, "c", 1.0)], "d int, s string, g double")
    got = top_k(df, [F.col("g").desc(), F.col("d"), F.col("s")], 2).orderBy("rank").collect()
    assert [(r["rank"], r["d"]) for r in got] == [(1, 1), (2, 2)]


def test_positions_hold_for_many_rows_and_wide_tables(spark):
    n = 50_000
    df = (spark.range(n).select((F.col("id") * 7919 % n).alias("v"), F.rand(3).alias("gain"),
                                F.repeat(F.lit("x"), 50).alias("text")))
    for parts, blocks in ((3, 8), (16, 5)):
        rolled = rolling_mean(df.repartition(parts), "gain", [F.col("v")], block_rows=7_000).select("v", "pos", "rolling_mean", "gain")
        rows = sorted(rolled.collect())
        assert [r["pos"] for r in rows] == list(range(1, n + 1))
        gains = np.array([r["gain"] for r in rows])
        total = np.r_[0, np.cumsum(gains)]
        want = (total[20:] - total[:-20]) / 20
        assert np.allclose([r["rolling_mean"] for r in rows[19:]], want)
        placed = with_global_position(df.repartition(parts), [F.col("v")], blocks=blocks)
        assert placed.filter("pos != v + 1").count() == 0


def test_quantiles_of_one_frequent_value_and_of_none(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id").cast("double")).otherwise(1.0).alias("v"))
    assert quantiles(df, [], "v", {"median": 0.5}).first()["median"] == 1.0
    assert quantiles(df.filter("v < 0"), [], "v", {"median": 0.5}).first()["median"] is None
