"""Quality grades from ordinal regression on hashed text.

Graded ratings have an order but no scale. A cumulative-link model fits that:
one set of weights gives each text a single value, and ordered thresholds cut
the range of values into grades. The likelihood of each grade follows, and from
it the expected grade and the tail probability by which documents are selected.

The text is hashed as a bag of words, of word shapes (so that stray marks and
numbers count, whatever the word) and of immediate repeats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import passage, with_text_results

BUCKETS = 1 << 16
SAMPLE_DOCUMENTS = 1500  # of each grade
SAMPLE_LENGTH = 8_000  # characters learned from a document
STEPS, RATE, DECAY = 150, 0.05, 1e-5
MAX_WORDS = 500_000
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def buckets(word: str) -> tuple[int, int]:
    """Where the word and its shape are counted; bucket 0 counts repeats."""
    shape = DIGITS.sub("9", LETTERS.sub("a", word))
    return tuple(1 + crc32(part.encode(errors="replace")) % (BUCKETS - 1) for part in (word.lower(), "\0" + shape))


def repeats(words: list[str]) -> int:
    """How many words equal the one before."""
    return sum(map(eq, words, words[1:]))


def learn_grades(texts: Sequence[str], grades: Sequence[int]) -> dict | None:
    """Weights and thresholds by maximum likelihood; None if there are fewer than two grades.

    Each step is one of Adam's over the whole sample.
    """
    levels = sorted(set(grades))
    if len(levels) < 2:
        return None
    words = [text.split() for text in texts]
    flat = np.array([bucket for row in words for word in row for bucket in buckets(word)] or [0])
    owner = np.repeat(np.arange(len(words)), [2 * len(row) for row in words]) if any(words) else np.array([0])
    size = np.array([max(1, len(row)) for row in words], float)
    again = np.array([repeats(row) for row in words]) / size
    grade = np.searchsorted(levels, grades)
    importance = (1 / np.bincount(grade))[grade] / len(levels)
    cells, counts = np.unique(owner * BUCKETS + flat, return_counts=True)
    row, column = np.divmod(cells, BUCKETS)
    value = np.sqrt(counts / size[row])
    # Thresholds are a first one and positive gaps, so that they keep their order.
    gaps = np.zeros(len(levels) - 1)
    weights = np.zeros(BUCKETS)
    first, second = (np.zeros(BUCKETS + len(gaps)) for _ in range(2))
    for step in range(1, STEPS + 1):
        scores = np.bincount(row, value * weights[column], len(words)) + again * weights[0]
        cuts = np.r_[-np.inf, thresholds(gaps), np.inf]
        below, above = sigmoid(cuts[grade] - scores), sigmoid(cuts[grade + 1] - scores)
        chance = np.maximum(above - below, 1e-9)
        steep_below, steep_above = below * (1 - below) / chance, above * (1 - above) / chance
        pull = importance * (steep_above - steep_below)
        slope = np.bincount(column, value * pull[row], BUCKETS) + DECAY * weights
        slope[0] += again @ pull
        per_cut = (np.bincount(grade, importance * steep_below, len(levels))[1:]
                   - np.bincount(grade, importance * steep_above, len(levels))[:-1])
        later = np.cumsum(per_cut[::-1])[::-1]
        slope = np.r_[slope, later * np.r_[1, np.exp(gaps[1:])]]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        move = RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:BUCKETS]
        gaps -= move[BUCKETS:]
    return {"weights": weights, "thresholds": thresholds(gaps), "grades": levels}


def thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class TextValue:
    """The value of a text on the model's scale; keeps the buckets of recent words."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.known: dict[str, tuple[int, int]] = {}

    def __call__(self, text: str) -> float:
        words, known = text.split(), self.known
        if not words:
            return 0.0
        if len(known) >= MAX_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = buckets(word)
        flat = np.array([known[word] for word in words]).ravel()
        flat.sort()
        starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
        counts = np.diff(np.r_[starts, len(flat)])
        return float(np.sqrt(counts / len(words)) @ self.weights[flat[starts]]
                     + self.weights[0] * repeats(words) / len(words))


def grade_documents(docs: DataFrame, model: dict | None, least: int, keep=("doc_id",), text: str = "text") -> DataFrame:
    """Add the expected grade of each whole text and the likelihood of at least grade ``least``.

    The columns are ``expected_grade`` and ``tail_probability``, behind those
    in ``keep``. A text that is null, empty or blank has the lowest grade for
    sure; if there was nothing to learn, both results are null. Repeated rows
    are graded each; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = sent.value
        if model is None:
            return lambda texts: [[None] * len(texts)] * 2
        value, levels = TextValue(model["weights"]), np.array(model["grades"], float)

        def grade(texts: list[str]) -> list:
            scores = np.array([value(text) for text in texts])
            least_of = 1 - sigmoid(model["thresholds"] - scores[:, None])  # likelihood of each grade but the first, or more
            least_of[[not text.strip() for text in texts]] = 0
            sure = np.c_[np.ones(len(texts)), least_of, np.zeros(len(texts))]
            return [levels[0] + least_of @ np.diff(levels), sure[:, np.searchsorted(levels, least)]]

        return grade

    return with_text_results(docs, start, {"expected_grade": "double", "tail_probability": "double"}, keep, text)


def rated_sample(docs: DataFrame, ratings: DataFrame) -> tuple[list[str], list[int]]:
    """Texts and grades of at most ``SAMPLE_DOCUMENTS`` documents of each grade, chosen by a hash of the id.

    A passage of ``SAMPLE_LENGTH`` characters stands for a longer text.
    """
    known = ratings.groupBy("doc_id").agg(F.min("grade").alias("grade")).join(docs.filter("text is not null").select("doc_id"), "doc_id")
    grades = [row.grade for row in known.select("grade").distinct().collect() if row.grade is not None]
    chosen = {row.doc_id: grade for grade in grades
              for row in known.filter(F.col("grade") == grade).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()}
    rows = docs.filter(F.col("doc_id").isin(list(chosen)) & F.col("text").isNotNull()).select(
        "doc_id", passage(F.col("text"), F.col("doc_id"), SAMPLE_LENGTH).alias("text")).collect()
    return [row.text for row in rows], [chosen[row.doc_id] for row in rows]


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document as 0 (poor), 1 (well written but toxic) or 2 (good), and select the well written ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ratings = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))
    graded = grade_documents(docs, learn_grades(*rated_sample(docs, ratings)), least=1)
    return graded.select("*", (F.col("tail_probability") >= 0.5).alias("selected"))
