"""Turn raw documents into tokens for training a language model.

Each stage takes the documents that the one before has kept and returns those
it keeps, with the same columns; the last one returns tokens. ``run`` writes
each stage's result once, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipolens.llm import decontamination, languages, near_duplicates, personal_data, sentencepieces
from ipolens.llm.storage import stored


USED = ("doc_id", "text", "lang", "n_chars")


def plainly_named(docs: DataFrame) -> DataFrame:
    """The same columns, where those that no stage uses have names that clash with nothing."""
    return docs.toDF(*[name if name in USED else f"column_{i}" for i, name in enumerate(docs.columns)])


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language, which replaces their label; those without letters go.

    Labels of the documents themselves are learned from. Without any, all stay
    as they are. Null and empty texts have no letters. Repeated rows are judged
    each.
    """
    model = languages.learn_languages(languages.sample_languages(docs))
    if not model["tables"]:
        return docs
    plain = plainly_named(docs)
    found = languages.identify_languages(plain, model, keep=plain.columns)
    known = found.filter(F.col("lang_pred") != languages.UNKNOWN).withColumn("lang", F.col("lang_pred"))
    return known.select(plain.columns).toDF(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, with a number of its own as ``row``, since ids may repeat or be null."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")


def texts_by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of all rows but those in ``gone``.

    These are written first, so that Spark knows their size: where they are few,
    the documents stay where they are instead of being shuffled.
    """
    return rows.join(stored(gone, "gone"), "row", "left_anti").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, that with the smallest id.

    Rows are compared by their texts, whether or not they share an id. A null
    id comes after all others; of rows with the same id, the first one stays.
    """
    rows = numbered(docs)
    classes = near_duplicates.near_duplicate_classes(texts_by_row(rows)).withColumnRenamed("doc_id", "row")
    place = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document.doc_id", "row")
    firsts = (rows.select("row", place.alias("place")).join(classes, "row")
              .groupBy("class_id").agg(F.min("place").alias("place")).select("place.row"))
    return without(rows, classes.select("row").join(firsts, "row", "left_anti"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; others with the same id stay."""
    rows = numbered(docs)
    found = decontamination.contained_items(texts_by_row(rows), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(rows, found.select(F.col("doc_id").alias("row")).distinct())


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; all rows stay, and a null text becomes empty."""
    scores = personal_data.learn_classifier(personal_data.vote_counts(docs))
    plain = plainly_named(docs)
    redacted = personal_data.redact_documents(plain, scores)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(plain.columns).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each row, as ``tokens``, by the model in the folder ``TOKENIZER_DIR``.

    A null or empty text has none.
    """
    model = sentencepieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = sentencepieces.encode_documents(docs, model)
    tokens = F.when(F.col("n_tokens") > 0, F.split("ids", ",").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return coded.select("doc_id", "n_tokens", tokens.alias("tokens"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_items),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
