"""Calibration and permutation importance, against plain Python."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ipolens.ml import models as MD
from ipolens.ml import permutation, reliability
from ipolens.ml.features import FEATURES

LABELLED = "symbol string, ipo_start_date date, label int, " + ", ".join(f"{name} double" for name in FEATURES) + ", row_id long"


def issues(n, seed=1):
    """Issues whose total subscription tells the label in most cases, and nothing else does."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        label = draw.randrange(2)
        values = [draw.choice([None, draw.random()]) for _ in FEATURES]
        values[FEATURES.index("total_subscription")] = label * 2 + draw.gauss(0, 1)
        values[FEATURES.index("is_sme")] = 1.0
        rows.append((f"S{i % 7}", date(2020, 1, 1) + timedelta(i // 3), label, *values, i))
    return rows


def pooled(points):
    """The best never-decreasing fit of (score, label) points: merge neighbours while one exceeds the next."""
    blocks = []
    for score in sorted({score for score, _ in points}):
        labels = [label for other, label in points if other == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            hits, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hits, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {score: hits / n for hits, n, scores in blocks for score in scores}


def test_calibration_is_the_best_rising_fit(spark, tmp_path):
    rows = reliability.calibration_samples(spark.createDataFrame(issues(400), LABELLED)).checkpoint()
    assert dict(map(tuple, rows.groupBy("sample").count().collect())) == {"train": 240, "calibration": 80, "test": 80}
    model = reliability.calibrated(MD.fit("logistic", rows.filter("sample = 'train'")), rows.filter("sample = 'calibration'"))
    MD.save(model, str(tmp_path / "model"))
    scored = MD.load(str(tmp_path / "model")).transform(rows.filter("sample = 'calibration'")).collect()
    expected = pooled([(row.probability[1], row.label) for row in scored])
    assert [row.calibrated for row in scored] == pytest.approx([expected[row.probability[1]] for row in scored])

    table = reliability.reliability(model, rows.filter("sample != 'train'")).collect()
    for sample in ("calibration", "test"):
        for stage in ("raw", "calibrated"):
            assert sum(row.n for row in table if (row.sample, row.stage) == (sample, stage)) == 80
    of_fit = [row for row in table if (row.sample, row.stage) == ("calibration", "calibrated")]
    assert [row.mean_probability for row in of_fit] == pytest.approx([row.positive_share for row in of_fit])


def test_auc_of_groups_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    rows = [(draw.choice("abc"), draw.randrange(2), draw.randrange(12) / 12) for _ in range(300)] + [("only", 1, 0.5)]

    def auc(group):
        ups, downs = ([score for key, label, score in rows if (key, label) == (group, wanted)] for wanted in (1, 0))
        return sum((up > down) + (up == down) / 2 for up in ups for down in downs) / (len(ups) * len(downs)) if downs else None

    got = permutation.roc_auc_by(spark.createDataFrame(rows, "kind string, label int, probability double"), ["kind"])
    assert dict(map(tuple, got.collect())) == {group: pytest.approx(auc(group)) for group in "abc"} | {"only": None}


def test_only_one_feature_is_permuted(spark):
    rows = spark.createDataFrame(issues(60), LABELLED).withColumn("pos", F.col("row_id") + 1000)
    whole = {row.row_id: row for row in rows.collect()}
    variants = permutation.permuted(rows).collect()
    assert len(variants) == 60 * (len(FEATURES) + 1)
    for i, name in enumerate([*FEATURES, None]):
        found = [row for row in variants if row.variant == i]
        assert all(row[other] == whole[row.row_id][other] for row in found for other in ("label", *FEATURES) if other != name)
        if name:
            assert sorted(map(str, (row[name] for row in found))) == sorted(str(row[name]) for row in whole.values())
            assert name == "is_sme" or any(row[name] != whole[row.row_id][name] for row in found)


def test_importance_of_the_telling_feature(spark):
    labelled = spark.createDataFrame(issues(300), LABELLED)
    got = permutation.permutation_importance(labelled, ("logistic",)).collect()
    by_name = {row.feature: row for row in got}
    assert sorted(row["rank"] for row in got) == list(range(1, 10)) and by_name["total_subscription"]["rank"] == 1
    assert by_name["total_subscription"].importance > 0.2 and by_name["is_sme"].importance == 0
    assert sorted(got) == sorted(permutation.permutation_importance(labelled, ("logistic",)).collect())
