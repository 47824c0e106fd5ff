"""Toxicity scores from averaged subword embeddings.

Every word is the mean of the vectors of its character n-grams, a passage of a
few words is the mean of its words, and a linear softmax tells toxic passages
from clean ones. Vectors and softmax are trained together. A misspelling that
was never seen shares most n-grams with the word it stems from, and so its
vector.

Labels are given for documents, but a document is toxic by a few words. So
training starts from all passages of toxic documents and then keeps only those
that the model itself finds most toxic. A document scores as its worst passage.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import WORD, passage, with_text_results

BUCKETS = 1 << 16
DIMENSIONS = 8
PASSAGE_WORDS = 5
SAMPLE_DOCUMENTS = {1: 800, 0: 2000}  # labelled documents that are learned from, by label
SAMPLE_LENGTH = 8_000  # characters learned from a document
STEPS, ROUNDS, RATE, DECAY = 25, 3, 0.08, 0.05
MAX_WORDS = 600_000


def grams(word: str) -> list[int]:
    """Buckets of the n-grams of 3 to 5 bytes, with marks for the ends of the word, and of the whole word."""
    marked = b"<" + word.encode(errors="replace") + b">"
    return [crc32(marked[i:i + n]) % BUCKETS for n in (3, 4, 5) for i in range(len(marked) - n + 1)] + [
        crc32(marked) % BUCKETS]


class SubwordModel:
    """Trains passage embeddings with their softmax; full-batch steps with Adam."""

    def __init__(self, words: list[str], seed: int = 0):
        pieces = [grams(word) for word in words]
        self.sizes = np.array([len(row) for row in pieces])
        self.flat = np.concatenate(pieces)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        random = np.random.default_rng(seed)
        self.values = [random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
        self.moments = [[np.zeros_like(value) for value in self.values] for _ in range(2)]
        self.steps = 0

    def word_vectors(self) -> np.ndarray:
        return np.add.reduceat(self.values[0][self.flat], self.firsts) / self.sizes[:, None]

    def logits(self, passages: np.ndarray) -> np.ndarray:
        """Toxic against clean, for passages of equally many words."""
        weight = self.values[1][:, 1] - self.values[1][:, 0]
        return (self.word_vectors() @ weight)[passages].mean(1) + self.values[2][1] - self.values[2][0]

    def step(self, passages: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        vectors, softmax, bias = self.values
        mean = self.word_vectors()[passages].mean(1)
        scores = mean @ softmax + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.eye(2)[toxic]) * weight[:, None]
        per_word = np.repeat(error @ softmax.T / passages.shape[1], passages.shape[1], axis=0)
        spread = [np.bincount(passages.ravel(), column, len(self.sizes)) / self.sizes for column in per_word.T]
        slopes = [np.array([np.bincount(self.flat, np.repeat(column, self.sizes), BUCKETS) for column in spread]).T,
                  mean.T @ error, error.sum(0)]
        self.steps += 1
        for value, first, second, slope in zip(self.values, *self.moments, slopes):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            value *= 1 - RATE * DECAY
            value -= RATE * (first / (1 - 0.9 ** self.steps)) / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)


def learn_toxicity(texts: list[str], toxic: list[int]) -> dict | None:
    """Vectors, reduced to what each n-gram adds to a score, and the calibration of document scores.

    A quarter of the documents of each label only serves calibration. Where that would be less
    than two, all of the label's documents serve both. Without documents of both labels there is
    nothing to learn and the result is None.
    """
    words = [WORD.findall(text.lower()) for text in texts]
    kept = [i for i, row in enumerate(words) if row]
    labels = np.array([toxic[i] for i in kept], int)
    number = np.bincount(labels, minlength=2)
    if not number.all():
        return None
    order = np.zeros(len(kept), int)  # of each document among those of its label
    for value in (0, 1):
        order[labels == value] = np.arange((labels == value).sum())
    few = number[labels] < 8
    held = (order % 4 == 3) | few
    learned = ~held | few
    ids: dict[str, int] = {}
    rows, owners = [], []
    for document, i in enumerate(kept):
        row = [ids.setdefault(word, len(ids)) for word in words[i]] if learned[document] else []
        if 0 < len(row) < PASSAGE_WORDS:
            row = (row * PASSAGE_WORDS)[:PASSAGE_WORDS]
        for at in range(0, len(row) - PASSAGE_WORDS + 1, PASSAGE_WORDS):
            rows.append(row[at:at + PASSAGE_WORDS])
            owners.append(document)
    passages, first = np.unique(rows, axis=0, return_index=True)  # copies of a document count once
    owner = np.array(owners)[first]
    model, label = SubwordModel(list(ids)), labels[owner]
    used = np.ones(len(owner), bool)
    for _ in range(ROUNDS):
        share = np.bincount(label[used], minlength=2)
        weight = 0.5 / share[label[used]]
        for _ in range(STEPS):
            model.step(passages[used], label[used], weight)
        logits = model.logits(passages)
        worst = np.full(len(kept), -np.inf)
        np.maximum.at(worst, owner, logits)
        used = (label == 0) | (logits >= np.maximum(worst[owner] - 1, 0)) | (logits == worst[owner])
    weight = model.values[1][:, 1] - model.values[1][:, 0]
    learned_model = {"grams": model.values[0] @ weight, "scale": 1.0, "shift": 0.0}
    scorer = WordScores(learned_model)
    x = np.array([scorer.worst(words[i]) for i, keep in zip(kept, held) if keep])
    return learned_model | calibrated(x, labels[held])


def calibrated(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Scale and shift that turn the worst passage's score into a likelihood."""
    spread = x.std() + 1e-9
    z = (x - x.mean()) / spread
    a, b = 1.0, 0.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(a * z + b))) - y
        a, b = max(1e-3, a - 0.5 * ((error * z).mean() + 1e-3 * a)), b - 0.5 * error.mean()
    return {"scale": a / spread, "shift": b - a * x.mean() / spread}


class WordScores(dict):
    """What each word adds to the score of its passage; keeps recent words."""

    def __init__(self, model: dict):
        self.grams, self.scale, self.shift = model["grams"], model["scale"], model["shift"]

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = float(self.grams[grams(word)].mean())
        return value

    def worst(self, words: list[str]) -> float:
        """Mean score of the words in the worst passage."""
        total = np.cumsum([0.0, *map(self.__getitem__, words)])
        size = min(len(words), PASSAGE_WORDS)
        return float((total[size:] - total[:-size]).max() / size)

    def score(self, text: str) -> float:
        words = WORD.findall(text.lower())
        return float(1 / (1 + np.exp(-(self.scale * self.worst(words) + self.shift)))) if words else 0.0


def score_toxicity(docs: DataFrame, model: dict | None, keep=("doc_id",), text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, to the columns in ``keep``, from every passage of each whole text.

    A text that is null, empty or without words scores 0, as does every text if
    there was nothing to learn. Repeated rows are scored each; an empty table
    gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        if sent.value is None:
            return lambda texts: [[0.0] * len(texts)]
        scorer = WordScores(sent.value)
        return lambda texts: [[scorer.score(text) for text in texts]]

    return with_text_results(docs, start, {"score": "double"}, keep, text)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of the id.

    A passage of ``SAMPLE_LENGTH`` characters stands for a longer text.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(docs.filter("text is not null").select("doc_id"), "doc_id")
    chosen = {row.doc_id: int(toxic) for toxic, n in SAMPLE_DOCUMENTS.items()
              for row in known.filter(F.col("toxic") == toxic).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).collect()}
    rows = docs.filter(F.col("doc_id").isin(list(chosen)) & F.col("text").isNotNull()).select(
        "doc_id", passage(F.col("text"), F.col("doc_id"), SAMPLE_LENGTH).alias("text")).collect()
    rows.sort(key=lambda row: (crc32(str(row.doc_id).encode()), row.text))
    return [row.text for row in rows], [chosen[row.doc_id] for row in rows]


def checksum(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the labels of a third of them are never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(checksum(3) != 1)
    model = learn_toxicity(*labelled_sample(docs, labels))
    return score_toxicity(docs, model).select(
        "doc_id", (checksum(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
