"""Probabilities that can be taken at their word."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import models as MD
from .features import in_start_order

BINS = 10


def calibration_samples(labelled: DataFrame) -> DataFrame:
    """The rows in order of their start, as ``sample``: 60 % train, 20 % calibrate and the last 20 % test."""
    placed = in_start_order(labelled, "row_id").checkpoint()
    n = placed.count()
    sample = F.when(F.col("pos") <= n * 6 // 10, "train").when(F.col("pos") <= n * 8 // 10, "calibration").otherwise("test")
    return placed.withColumn("sample", sample)


def calibrated(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """The model followed by the never-decreasing function of its probability that fits the labels of ``rows`` best.

    Spark pools neighbouring rows within each partition, so only the steps of
    that function reach its driver.
    """
    steps = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated")
    return PipelineModel([*model.stages, steps.fit(model.transform(rows).select("label", "probability"))])


def reliability(model: PipelineModel, rows: DataFrame, bins: int = BINS) -> DataFrame:
    """By sample, stage and bin of the probability: rows, their mean probability and their share of label 1."""
    scored = model.transform(rows).select("sample", "label", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), vector_to_array("probability")[1].alias("p")),
        F.struct(F.lit("calibrated").alias("stage"), F.col("calibrated").alias("p")))).alias("s"))
    bin_of = F.least(F.floor(F.col("s.p") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy("sample", "s.stage", bin_of.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("s.p").alias("mean_probability"), F.avg("label").alias("positive_share"))


def calibrated_confidence(labelled: DataFrame, path: str) -> DataFrame:
    """Fit the forest and its calibration on successive rows, save both as one model, and show how reliable it is.

    The test rows influence neither. ``labelled`` needs ``row_id``.
    """
    rows = calibration_samples(labelled)
    forest = MD.fit("forest", rows.filter("sample = 'train'"))
    MD.save(calibrated(forest, rows.filter("sample = 'calibration'")), path)
    return reliability(MD.load(path), rows.filter("sample != 'train'"))
