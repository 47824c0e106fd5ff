"""Models on invented listings: optimum, repeatability, saving, and no look at test rows."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ipolens.ml import features as MF
from ipolens.ml import forward
from ipolens.ml import models as MD
from ipolens.operators.ordered import column_medians
from ipolens.sources import files as FS

SCHEMA = "symbol string, ipo_start_date date, label int, " + ", ".join(f"{f} double" for f in MF.FEATURES)


def listings(n=300, shift=0.0):
    """Rows whose label follows the subscription; ``shift`` changes only the last fifth."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        x = [rng.uniform(10, 900), rng.choice([None, rng.uniform(1, 50)]), *[rng.expovariate(0.1) for _ in range(4)],
             2016.0 + i // 30, float(i % 12 + 1), float(i % 2)]
        label = int(x[5] + rng.gauss(0, 5) > 8)
        if i >= 0.8 * n:
            x[0] += shift
        rows.append((f"S{i:04d}", date(2016, 1, 1) + timedelta(days=i), label, *x))
    return rows


@pytest.fixture(scope="module")
def split(spark):
    return MF.chronological_split(spark.createDataFrame(listings(), SCHEMA)).checkpoint()


def part(split, name):
    return split.filter(F.col("split") == name)


def test_logistic_fit_is_the_optimum(split):
    train = part(split, "train")
    model = MD.fit("logistic", train)
    rows = model.transform(train).select("features", "label").collect()
    x = np.array([[1.0, *r["features"]] for r in rows])
    y = np.array([r["label"] for r in rows])
    penalty, w = np.diag([0.0] + [1.0] * len(MF.FEATURES)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    fitted = np.r_[model.stages[-1].intercept, model.stages[-1].coefficients]
    assert np.abs(fitted - w).max() < 0.01
    shares = [r["importance"] for r in MD.feature_importance(model, k=9).orderBy("rank").collect()]
    assert shares == sorted(shares, reverse=True) and sum(shares) == pytest.approx(1)


def test_forests_repeat_and_survive_saving(spark, split):
    def scores(model):
        return [r["probability"] for r in MD.predict(model, part(split, "test")).orderBy("pos").collect()]

    first = MD.fit("forest", part(split, "train"))
    assert scores(first) == scores(MD.fit("forest", part(split.repartition(5), "train")))
    path = FS.workspace(spark, "test-forest")
    MD.save(first, path)
    assert scores(MD.load(path)) == scores(first)
    assert MD.feature_importance(first, k=1).first()["feature"] == "total_subscription"


def test_fitted_figures_ignore_test_rows(spark, split):
    other = MF.chronological_split(spark.createDataFrame(listings(shift=1e6), SCHEMA))
    figures = [sorted(map(tuple, MF.fit_preprocessing(part(s, "train")).collect())) for s in (split, other)]
    assert figures[0] == figures[1]
    assert part(split, "train").count() == 240


def test_years_are_foretold_from_earlier_ones_alone(spark):
    rows = [list(row) for row in listings(120)]
    for row in rows[:30]:
        row[2] = 1  # a first year with one label, which can't be learned from
    later = [row if row[9] < 2019 else [*row[:2], 1 - row[2], *[0.0] * 6, *row[9:]] for row in rows]
    first, second = ({r.test_year: tuple(r)[1:] for r in forward.walk_forward(spark.createDataFrame(table, SCHEMA), "logistic").collect()}
                     for table in (rows, later))
    assert list(first) == [2018, 2019]
    assert first[2018] == second[2018] and first[2019] != second[2019]
    assert first[2018][:3] == (60, 30, pytest.approx(sum(row[2] for row in rows[60:90]) / 0.3))
    assert first[2019][4] > 0.7


def test_preprocessing_counts_what_lies_beside_the_medians(spark):
    rng = random.Random(8)
    columns = [[rng.choice([None, rng.gauss(0, 9)]) for _ in range(n)] + [None] * (3001 - n) for n in (3001, 3000, 2, 1, 0)]
    columns += [[float(rng.randrange(2)) for _ in range(3001)], [1.0, 2.0] * 1500 + [None], [7.0] * 3001, [float(i) for i in range(3001)]]
    rows = spark.createDataFrame(list(zip(*columns)), ", ".join(f"{f} double" for f in MF.FEATURES))
    medians = column_medians(rows, MF.FEATURES)
    for fitted, values in zip(MF.fit_preprocessing(rows).collect(), columns):
        known = [v for v in values if v is not None]
        median = float(np.median(known)) if known else None
        filled = [(median or 0.0) if v is None else v for v in values]
        assert fitted.median == medians[fitted.feature] == (median if median is None else pytest.approx(median))
        assert (fitted.mean, fitted.std) == (pytest.approx(np.mean(filled)), pytest.approx(np.std(filled)))
        assert fitted.scale == (fitted.std or 1)


def test_training_rows_are_shared_between_tasks(spark):
    rows = spark.range(60_000).withColumnRenamed("id", "pos")
    sizes = [row["count"] for row in MD.in_fixed_layout(rows, MD.FOREST_PARTITIONS).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 10_000


def test_forest_rows_keep_their_nodes():
    assert MD.forest().getCacheNodeIds()
