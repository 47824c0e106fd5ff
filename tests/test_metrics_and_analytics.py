"""Metrics and chart tables on small literal rows."""

import itertools

from pyspark.sql import functions as F

from ipolens.ml.features import fit_preprocessing
from ipolens.ml.metrics import classification_report, confusion_matrix, roc_auc
from ipolens.operators import analytics as A


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.5)], "label int, score double")
    assert roc_auc(df).first()["roc_auc"] == 0.5


def test_auc_matches_pair_counting(spark):
    rows = [(i % 3 == 0 and 1 or 0, float((i * 13) % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (
        len(pos) * len(neg))
    assert abs(roc_auc(df).first()["roc_auc"] - want) < 1e-12


def test_report_and_matrix(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    cm = {(r["actual"], r["predicted"]): r["n"] for r in confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    rep = {r["class"]: r for r in classification_report(df).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5
    assert abs(rep["0"]["precision"] - 2 / 3) < 1e-12 and rep["0"]["support"] == 2
    assert rep["macro avg"]["support"] == 4


def test_histogram_two_bins(spark):
    listed = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "gain double")
    got = A._binned(listed.select(F.col("gain").alias("v")), 2).orderBy("bin").collect()
    assert [r["n"] for r in got] == [1, 2] and got[0]["median"] == 5.0


def test_constant_column_correlation_is_null(spark):
    cols = A.CORRELATION_COLUMNS
    rows = [tuple(float(i) if c != "issue_price" else 1.0 for c in cols) for i in range(5)]
    listed = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    got = {(r["col_a"], r["col_b"]): r["r"] for r in A.correlation_matrix(listed).collect()}
    assert got[("issue_price", "day_gain")] is None and got[("issue_price", "issue_price")] is None
    assert abs(got[("day_gain", "week_gain")] - 1.0) < 1e-12 and len(got) == 49


def test_overview_counts_zero_as_neither(spark):
    listed = spark.createDataFrame([(10.0,), (0.0,), (-10.0,), (20.0,)], "gain double")
    r = A.overview(listed).first()
    assert (r["pct_positive"], r["pct_negative"], r["median_gain"]) == (50.0, 25.0, 5.0)


def test_preprocessing_median_and_scale(spark):
    from ipolens.ml.features import FEATURES

    vals = [1.0, 2.0, 3.0, 10.0, None]
    rows = [tuple(v if f == "issue_price" else 1.0 for f in FEATURES) for v in vals]
    train = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATURES))
    p = {r["feature"]: r for r in fit_preprocessing(train).collect()}
    assert p["issue_price"]["median"] == 2.5
    assert p["ipo_year"]["scale"] == 1.0
