"""How much each model relies on each feature, on rows that it hasn't seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordered import with_global_position
from . import models as MD
from .features import FEATURES, in_start_order

AS_IT_WAS = len(FEATURES)  # the variant in which no feature is permuted


def permuted(rows: DataFrame, seed: int = MD.SEED) -> DataFrame:
    """All rows once per feature, as ``variant``, with that feature's values in random order, and once unchanged.

    One distributed sort by hash shuffles the values of all features. The value
    at place i then goes to the i-th row.
    """
    placed = with_global_position(rows, [F.col("pos")], "place").checkpoint()
    n = placed.count()
    values = placed.select("place", F.posexplode(F.array(*FEATURES)).alias("variant", "value"))
    order = [F.col("variant"), F.xxhash64(F.lit(seed), "variant", "place"), F.col("place")]
    dealt = with_global_position(values, order, "at").select(
        "variant", "value", (F.col("at") - F.col("variant") * n).alias("place"))
    changed = dealt.join(placed, "place").withColumns(
        {name: F.when(F.col("variant") == i, F.col("value")).otherwise(F.col(name)) for i, name in enumerate(FEATURES)})
    return changed.drop("value").unionByName(placed.withColumn("variant", F.lit(AS_IT_WAS)))


def roc_auc_by(scored: DataFrame, keys: list[str], score: str = "probability") -> DataFrame:
    """``roc_auc`` for each group, from one distributed sort of all groups' scores; NULL where a label is absent."""
    positive = F.when(F.col("label") == 1, 1.0).otherwise(0.0)
    ties = scored.groupBy(*keys, score).agg(F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    below = F.col("cum_neg") - F.col("neg")  # negatives before this score, in earlier groups too
    groups = with_global_position(ties, [*map(F.col, keys), F.col(score)], "at", extra_sums=["neg"]).groupBy(*keys).agg(
        F.sum(F.col("pos") * (below + F.col("neg") / 2)).alias("wins"), F.min(below).alias("earlier"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return groups.select(*keys, F.when((F.col("p") > 0) & (F.col("n") > 0), (
        F.col("wins") - F.col("earlier") * F.col("p")) / (F.col("p") * F.col("n"))).alias("roc_auc"))


def permutation_importance(labelled: DataFrame, kinds: tuple[str, ...], train_share: float = 0.8) -> DataFrame:
    """For each model and feature, how far the ROC AUC on the test rows falls once the feature's values are permuted.

    Each model is fitted once, on the earliest rows. ``labelled`` needs ``row_id``.
    """
    rows = in_start_order(labelled, "row_id").checkpoint()
    cut = int(rows.count() * train_share)
    train, variants = rows.filter(F.col("pos") <= cut), permuted(rows.filter(F.col("pos") > cut)).checkpoint()
    scored = [MD.predict(MD.fit(kind, train), variants).select(F.lit(kind).alias("model"), "variant", "label", "probability") for kind in kinds]
    found = roc_auc_by(reduce(DataFrame.unionByName, scored), ["model", "variant"]).checkpoint()
    whole = found.filter(F.col("variant") == AS_IT_WAS).select("model", "roc_auc")
    each = found.filter(F.col("variant") < AS_IT_WAS).withColumnRenamed("roc_auc", "permuted_roc_auc").join(F.broadcast(whole), "model")
    importance = F.col("roc_auc") - F.col("permuted_roc_auc")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "variant"))
    return each.withColumn("importance", importance).withColumn("rank", rank).select(
        "model", F.element_at(F.array(*map(F.lit, FEATURES)), F.col("variant") + 1).alias("feature"),
        "roc_auc", "permuted_roc_auc", "importance", "rank")
