"""Model queries over a folder of landed tables, each a function of ``(spark, root)``.

Labelled rows are split chronologically and materialized once per query, so
fitting (which scans its input many times) reads a checkpoint rather than
re-parsing the payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import features as MF
from ..ml import forward
from ..ml import metrics as MM
from ..ml import models as MD
from ..ml import permutation
from ..ml import reliability
from ..sources import files as FS
from . import pipeline as PL

# Stand-in rule used to exercise the metrics: predict a premium listing when
# the total subscription exceeds this multiple.
STAND_IN_THRESHOLD = 10.0

MODEL_KINDS = ("logistic", "forest", "boosting")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return MF.label_and_features(PL.enriched(spark, root))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with ``pos`` and ``split``, materialized."""
    return PL.materialized(MF.chronological_split(PL.materialized(labelled(spark, root))))


def label_and_features(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).select("symbol", "ipo_start_date", "pos", "split")


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def fit_preprocessing(spark: SparkSession, root: str) -> DataFrame:
    return MF.fit_preprocessing(_train(split_rows(spark, root)))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return MF.class_distribution(split_rows(spark, root))


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    return MF.balanced_weights(_train(split_rows(spark, root)))


def _scored(kind: str, split: DataFrame) -> tuple:
    model = MD.fit(kind, _train(split))
    pred = MD.predict(model, _test(split))
    return model, pred


def _test_output(pred: DataFrame) -> DataFrame:
    return pred.select("symbol", "ipo_start_date", "label", "probability", "prediction")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _test_output(_scored("logistic", split_rows(spark, root))[1])


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    return _test_output(_scored("forest", split_rows(spark, root))[1])


def fit_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _test_output(_scored("boosting", split_rows(spark, root))[1])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    model, _ = _scored("forest", split_rows(spark, root))
    return MD.feature_importance(model)


def stand_in_predictions(split: DataFrame, threshold: float = STAND_IN_THRESHOLD) -> DataFrame:
    """Test rows scored by total subscription (NULL as 0), predicted 1 above ``threshold``."""
    score = F.coalesce(F.col("total_subscription"), F.lit(0.0))
    return _test(split).select("label", score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") > threshold, 1).otherwise(0))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return MM.summary(stand_in_predictions(split_rows(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return MM.classification_report(stand_in_predictions(split_rows(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return MM.confusion_matrix(stand_in_predictions(split_rows(spark, root)))


def train_listing_models_job(split: DataFrame, out: str) -> DataFrame:
    """Fit the three models on the training rows, evaluate them on the test
    rows, write each model's report, confusion matrix and importances, and
    save the forest with its preprocessing under ``out/forest``."""
    spark = split.sparkSession
    n_train = _train(split).count()
    n_test = _test(split).count()
    rows = []
    for kind in MODEL_KINDS:
        model, pred = _scored(kind, split)
        pred = PL.materialized(pred.withColumn("score", F.col("probability")))
        FS.write_table(MM.classification_report(pred), f"{out}/reports/{kind}/classification_report")
        FS.write_table(MM.confusion_matrix(pred), f"{out}/reports/{kind}/confusion_matrix")
        FS.write_table(MD.feature_importance(model), f"{out}/reports/{kind}/feature_importance")
        if kind == "forest":
            MD.save(model, f"{out}/forest")
        m = MM.summary(pred).first()
        rows.append((kind, n_train, n_test, float(m["accuracy"]) if m["accuracy"] is not None else None,
                     m["roc_auc"]))
    result = spark.createDataFrame(rows, "model string, n_train long, n_test long, accuracy double, roc_auc double")
    return FS.write_table(result, f"{out}/reports/models")


def train_listing_models(spark: SparkSession, root: str) -> DataFrame:
    return train_listing_models_job(split_rows(spark, root), FS.workspace(spark, "models"))


def score(model_path: str, enriched: DataFrame) -> DataFrame:
    """Score every row with a saved model: predicted class, confidence (100
    times the probability of the predicted class), actual class and gain."""
    rows = MF.with_features(enriched).select("symbol", "ipo_start_date", "day_gain", *MF.FEATURES)
    pred = MD.predict(MD.load(model_path), rows)
    p = F.col("probability")
    return pred.select(
        "symbol", "ipo_start_date", F.col("prediction").cast("int").alias("predicted"),
        (F.when(F.col("prediction") == 1, p).otherwise(1 - p) * 100.0).alias("confidence"),
        F.when(F.col("day_gain") > 0, 1).when(F.col("day_gain") <= 0, 0).cast("int").alias("actual"),
        "day_gain",
    )


def score_listings(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the forest, then load it and score every IPO."""
    out = FS.workspace(spark, "scoring")
    enriched = FS.write_table(PL.enriched(spark, root), f"{out}/enriched")
    train_listing_models_job(PL.materialized(MF.chronological_split(MF.label_and_features(enriched))), out)
    return score(f"{out}/forest", enriched)


def walk_forward_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How well the forest foretells each year from the years before it."""
    return forward.walk_forward(labelled(spark, root))


def calibrated_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How reliable the forest's probabilities are before and after calibration, from the stored enriched table."""
    labelled = MF.label_and_features(PL.stored_ipos(spark, root), "row_id")
    return reliability.calibrated_confidence(labelled, f"{FS.workspace(spark, 'calibration')}/forest")


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each of the three models relies on each feature, from the stored enriched table."""
    return permutation.permutation_importance(MF.label_and_features(PL.stored_ipos(spark, root), "row_id"), MODEL_KINDS)
