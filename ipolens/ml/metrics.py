"""Evaluation of binary predictions: accuracy, ROC AUC, per-class report and
confusion matrix. Inputs have integer ``label`` and ``prediction`` columns and
a numeric score column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import with_global_position


def accuracy(pred: DataFrame) -> F.Column:
    """Share of rows whose prediction equals the label (an aggregate)."""
    return F.avg(F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0))


def roc_auc(pred: DataFrame, score: str = "score") -> DataFrame:
    """One-row ``roc_auc``: the probability that a random positive scores above
    a random negative, ties counting one half; NULL when a class is absent.

    Scores are grouped, then negatives below each score come from running
    totals over a distributed sort of the distinct scores.
    """
    per = pred.groupBy(score).agg(
        F.sum(F.when(F.col("label") == 1, 1.0).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0.0).otherwise(1.0)).alias("neg"),
    )
    placed = with_global_position(per, [F.col(score)], "_p", extra_sums=["neg"])
    below = F.col("cum_neg") - F.col("neg")
    return placed.agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    ).select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N"))).alias("roc_auc"))


def _counts(pred: DataFrame) -> DataFrame:
    a, p = F.col("label"), F.col("prediction")
    return pred.agg(*[
        F.count(F.when((a == i) & (p == j), 1)).alias(f"c{i}{j}") for i in (0, 1) for j in (0, 1)
    ])


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Rows by (actual, predicted) in {0, 1} x {0, 1}, zero cells included."""
    cells = [F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"), F.col(f"c{i}{j}").alias("n"))
             for i in (0, 1) for j in (0, 1)]
    return _counts(pred).select(F.explode(F.array(*cells)).alias("x")).select(
        F.col("x.actual").cast("int").alias("actual"), F.col("x.predicted").cast("int").alias("predicted"),
        F.col("x.n").cast("long").alias("n"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted
    averages; an empty denominator gives 0."""
    c = {f"c{i}{j}": F.col(f"c{i}{j}") for i in (0, 1) for j in (0, 1)}
    per = {}
    for k in (0, 1):
        tp = c[f"c{k}{k}"]
        predicted = c[f"c0{k}"] + c[f"c1{k}"]
        actual = c[f"c{k}0"] + c[f"c{k}1"]
        p, r = _ratio(tp, predicted), _ratio(tp, actual)
        per[k] = (p, r, _ratio(2 * p * r, p + r), actual)
    total = per[0][3] + per[1][3]
    rows = [F.struct(F.lit(str(k)).alias("class"), per[k][0].alias("precision"), per[k][1].alias("recall"),
                     per[k][2].alias("f1"), per[k][3].cast("long").alias("support")) for k in (0, 1)]
    rows.append(F.struct(F.lit("macro avg").alias("class"),
                         *[((per[0][i] + per[1][i]) / 2).alias(n) for i, n in enumerate(("precision", "recall", "f1"))],
                         total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("class"),
                         *[_ratio(per[0][i] * per[0][3] + per[1][i] * per[1][3], total).alias(n)
                           for i, n in enumerate(("precision", "recall", "f1"))],
                         total.cast("long").alias("support")))
    return _counts(pred).select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def summary(pred: DataFrame, score: str = "score") -> DataFrame:
    """One row: ``n``, ``accuracy`` and ``roc_auc``."""
    auc = roc_auc(pred, score).first()["roc_auc"]
    return pred.agg(F.count(F.lit(1)).cast("long").alias("n"), accuracy(pred).alias("accuracy")).select(
        "n", "accuracy", F.lit(auc).cast("double").alias("roc_auc"))
