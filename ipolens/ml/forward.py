"""How well earlier years foretell the next one."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import with_global_position
from . import metrics as MM
from . import models as MD

# Fits that run side by side. Each is a series of small jobs, which leave most of a cluster idle.
AT_ONCE = 4


def walk_forward(labelled: DataFrame, kind: str = "forest", at_once: int = AT_ONCE) -> DataFrame:
    """Test a model on each start year, fitted on all earlier years alone.

    Takes labelled rows with features. One row per year whose earlier rows have
    both labels: the sizes, the share of positive rows as ``hit_rate``, and the
    model's ``accuracy`` and ``roc_auc``, which is NULL for a year with one
    label. Preprocessing and class weights are fitted anew for each year. Rows
    without a year take no part.
    """
    order = [F.col("ipo_start_date").asc_nulls_last(), F.col("symbol").asc_nulls_last()]
    rows = with_global_position(labelled.filter("ipo_year is not null"), order, "pos").checkpoint()
    years = sorted(rows.groupBy("ipo_year").agg(F.count("*").alias("n"), F.sum("label").alias("hits")).collect())
    tests, n_train, hits_before = [], 0, 0
    for year, n, hits in years:
        if 0 < hits_before < n_train:
            tests.append((int(year), n_train, n, 100.0 * hits / n))
        n_train, hits_before = n_train + n, hits_before + hits

    def evaluate(year: int) -> tuple[float, float | None]:
        model = MD.fit(kind, rows.filter(F.col("ipo_year") < year))
        scored = MD.predict(model, rows.filter(F.col("ipo_year") == year)).withColumn("score", F.col("probability"))
        found = MM.summary(scored.select("label", "prediction", "score").checkpoint()).first()
        return found["accuracy"], found["roc_auc"]

    with ThreadPool(at_once) as pool:
        results = [pool.apply_async(inheritable_thread_target(rows.sparkSession)(evaluate), (year,)) for year, *_ in tests]
        found = [(*test, *result.get()) for test, result in zip(tests, results)]
    return rows.sparkSession.createDataFrame(
        found, "test_year int, n_train long, n_test long, hit_rate double, accuracy double, roc_auc double")
