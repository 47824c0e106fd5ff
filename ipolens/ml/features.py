"""Labels, features, the chronological split and fitted preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.categories import is_sme
from ..functions.numbers import digits_or_dots
from ..operators.ordered import column_medians, with_global_position

# Model features in fixed order.
FEATURES = ("issue_price", "issue_size_numeric", "qib_subscription", "nii_subscription",
            "rii_subscription", "total_subscription", "ipo_year", "ipo_month", "is_sme")

# Share of the chronologically ordered rows used for training.
TRAIN_SHARE = 0.8


def with_features(ipos: DataFrame) -> DataFrame:
    """Add the nine features as doubles, NULL where their source is NULL."""
    return ipos.withColumns({
        "issue_size_numeric": digits_or_dots(F.col("issue_size")),
        "ipo_month": F.month("ipo_start_date"),
        "is_sme": is_sme(F.col("security_type")),
    }).withColumns({f: F.col(f).cast("double") for f in FEATURES})


def label_and_features(enriched: DataFrame, *also: str) -> DataFrame:
    """Every row with a listing-day gain, labelled 1 when the gain is positive,
    with its features and the columns ``also``; every security type is kept."""
    rows = with_features(enriched.filter(F.col("day_gain").isNotNull()))
    return rows.select("symbol", "ipo_start_date",
                       F.when(F.col("day_gain") > 0, 1).otherwise(0).cast("int").alias("label"), *FEATURES, *also)


def in_start_order(labelled: DataFrame, *ties: str) -> DataFrame:
    """Number the rows as ``pos`` by start date, then symbol, then the columns ``ties``, NULLs last."""
    return with_global_position(labelled, [F.col(c).asc_nulls_last() for c in ("ipo_start_date", "symbol", *ties)], "pos")


def chronological_split(labelled: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Order by start date (NULLs last), then symbol; the first
    ``floor(train_share * n)`` rows train and the rest test. No randomness;
    positions come from a distributed sort, not a single-task window."""
    placed = in_start_order(labelled)
    n = labelled.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    cut = int(n * train_share)
    return placed.withColumn("split", F.when(F.col("pos") <= cut, "train").otherwise("test"))


def fit_preprocessing(train: DataFrame) -> DataFrame:
    """Median imputation and standard scaling fitted on training rows only.

    One row per feature: the interpolated median of its non-NULL values (NULL
    when all are NULL), then the mean and population deviation after
    imputing; ``scale`` is the deviation, or 1 when it is 0. An all-NULL
    feature imputes 0.
    """
    medians = column_medians(train, FEATURES)
    filled = {f: F.coalesce(F.col(f), F.lit(medians[f]), F.lit(0.0)) for f in FEATURES}
    stats = train.agg(*[F.avg(x).alias(f"mean_{f}") for f, x in filled.items()],
                      *[F.stddev_pop(x).alias(f"std_{f}") for f, x in filled.items()]).first()
    rows = [(f, i, medians[f], stats[f"mean_{f}"] or 0.0, stats[f"std_{f}"] or 0.0) for i, f in enumerate(FEATURES, 1)]
    return train.sparkSession.createDataFrame(
        [(*row, row[-1] or 1.0) for row in rows],
        "feature string, position int, median double, mean double, std double, scale double")


def preprocessing_statement(params: list[dict]) -> str:
    """SQL that imputes and scales the features into ``f_<name>`` columns,
    for a ``SQLTransformer``; constants come from :func:`fit_preprocessing`."""
    parts = []
    for p in params:
        fill = 0.0 if p["median"] is None else float(p["median"])
        parts.append(f"(coalesce(CAST(`{p['feature']}` AS DOUBLE), {fill!r}) - {float(p['mean'])!r}) "
                     f"/ {float(p['scale'])!r} AS `f_{p['feature']}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def class_distribution(split: DataFrame) -> DataFrame:
    """Rows per split and label, with the split size and the label's share;
    all four cells are present."""
    counts = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("split_size"),
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n1"),
    )
    grid = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    cells = grid.join(counts, "split", "left").select(
        "split", F.coalesce("split_size", F.lit(0)).alias("split_size"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("label"), F.coalesce("n0", F.lit(0)).alias("n")),
            F.struct(F.lit(1).alias("label"), F.coalesce("n1", F.lit(0)).alias("n")),
        )).alias("c"))
    return cells.select(
        "split", F.col("c.label").cast("int").alias("label"), F.col("c.n").cast("long").alias("n"),
        F.col("split_size").cast("long"),
        F.when(F.col("split_size") > 0, F.col("c.n") / F.col("split_size")).alias("share"))


def balanced_weights(train: DataFrame) -> DataFrame:
    """Per label in the training rows: its count and weight ``n_train / (2 n)``."""
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # A window over the per-label table: at most two rows.
    total = F.sum("n").over(Window.partitionBy())
    return per.select(F.col("label").cast("int"), F.col("n").cast("long"),
                      (total / (2.0 * F.col("n"))).alias("weight"))
