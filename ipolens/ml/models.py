"""Classifiers that predict a listing above the issue price.

Each model is a ``PipelineModel``: a ``SQLTransformer`` holding the fitted
imputation and scaling constants, a ``VectorAssembler`` and the MLlib
estimator, so the saved forest carries its preprocessing with it. Training is
distributed by MLlib; only model-sized statistics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import FEATURES, balanced_weights, fit_preprocessing, preprocessing_statement

SEED = 42
# Partitions of a forest's training rows. Boosted trees run hundreds of short jobs, which more tasks only slow down.
FOREST_PARTITIONS = 24
# The fewest training rows that are worth a task, and the most of one.
FEWEST_ROWS = 4_000
MOST_ROWS = 100_000


def preprocessing_stages(train: DataFrame) -> list:
    """Imputation, scaling and assembly fitted on ``train`` rows only."""
    params = [r.asDict() for r in fit_preprocessing(train).collect()]
    return [
        SQLTransformer(statement=preprocessing_statement(params)),
        VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features"),
    ]


def logistic(n_train: int) -> LogisticRegression:
    """L2-regularised logistic regression minimising the summed log-loss plus
    half the squared weight norm: MLlib averages the loss, so the strength is
    ``1 / n_train``. The intercept is not penalised."""
    return LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-10)


def forest() -> RandomForestClassifier:
    """200 trees of depth at most 8, three features per split, class-balanced weights.

    Each row keeps its node in every tree, instead of walking down from the roots at each level.
    """
    return RandomForestClassifier(numTrees=200, maxDepth=8, featureSubsetStrategy="sqrt",
                                  weightCol="weight", cacheNodeIds=True, seed=SEED)


def boosting() -> GBTClassifier:
    """100 stages of depth-4 trees at rate 0.1 with log-loss."""
    return GBTClassifier(maxIter=100, maxDepth=4, stepSize=0.1, lossType="logistic", seed=SEED)


def with_weights(train: DataFrame) -> DataFrame:
    """Attach each training row's balanced class weight (a two-row broadcast)."""
    w = balanced_weights(train).select("label", "weight")
    return train.join(F.broadcast(w), "label", "left")


def in_fixed_layout(train: DataFrame, wanted: int = 1) -> DataFrame:
    """The rows in partitions that only their positions decide: trees draw
    their samples by partition, so the same seed then gives the same model.

    There are ``wanted`` partitions, or fewer for few rows and more for very many.
    """
    n = train.count()
    parts = max(min(n // FEWEST_ROWS + 1, wanted), n // MOST_ROWS + 1)
    return train.repartition(parts, "pos").sortWithinPartitions("pos")


def fit(kind: str, train: DataFrame) -> PipelineModel:
    """Fit ``logistic``, ``forest`` or ``boosting`` with its preprocessing."""
    stages = preprocessing_stages(train)
    data = train
    if kind == "logistic":
        est = logistic(train.count())
    elif kind == "forest":
        est, data = forest(), in_fixed_layout(with_weights(train), FOREST_PARTITIONS)
    elif kind == "boosting":
        est, data = boosting(), in_fixed_layout(train)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=[*stages, est.setLabelCol("label").setFeaturesCol("features")]).fit(data)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` (1 above 0.5, so 0.5 is 0)."""
    out = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return out.select(*keep, p1.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def feature_importance(model: PipelineModel, k: int = 7) -> DataFrame:
    """The ``k`` largest importances, ranked; ties by feature position.

    Trees have impurity importances. The features of the logistic model are
    scaled, so the shares of their absolute weights serve.
    """
    fitted = model.stages[-1]
    if hasattr(fitted, "coefficients"):
        weights = abs(fitted.coefficients.toArray())
        imp = (weights / (weights.sum() or 1.0)).tolist()
    else:
        imp = fitted.featureImportances.toArray().tolist()
    ranked = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], i))[:k]
    rows = [(r + 1, FEATURES[i], float(imp[i])) for r, i in enumerate(ranked)]
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def save(model: PipelineModel, path: str) -> None:
    """Store the model with its preprocessing."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
