"""Stages of the corpus pipeline."""

import random

import corpus_pipeline
from ipolens.llm.storage import shared_folder

DOCS = "doc_id long, text string, source string"


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))


def kept(stage, spark, rows, tables_dir=""):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, tables_dir).collect()), key=str)


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d, e = map(prose, range(5))
    rows = [(7, a, "x")] * 3 + [(7, b, "x"), (3, b + " end", "x"), (None, c, "x"), (None, c, "x"), (None, d, "x"), (9, d, "x"), (1, e, "x")]
    assert kept(corpus_pipeline.keep_one_of_each, spark, rows) == sorted(
        [(7, a), (3, b + " end"), (None, c), (9, d), (1, e)], key=str)


def test_benchmark_items_go_row_by_row(spark):
    a, b, c, d = map(prose, range(4))
    folder = shared_folder(spark, "test-benchmark")
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(5, a + " " + b, "x"), (5, c, "x"), (None, b + " " + a, "x"), (None, d, "x")]
    assert kept(corpus_pipeline.drop_benchmark_items, spark, rows, folder) == sorted([(5, c), (None, d)], key=str)


def test_stages_keep_columns_of_any_name(spark):
    # Made-up rows: a null text, an empty one, repeats, and columns that are named like results or hold a dot.
    rows = [(i, f"the {prose(i)} and der {i}@mail.example.com", "en" if i % 2 else "de", 0, "kept", 7.0, "x") for i in range(12)]
    rows += [(20, None, "en", 0, "kept", 7.0, "x"), (21, "", None, 0, "kept", 7.0, "x"), (3, rows[3][1], "en", 0, "kept", 7.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, `a.b` string, score double, lang_pred string")
    known = corpus_pipeline.keep_languages(spark, docs, "")
    clean = corpus_pipeline.redact_personal_data(spark, docs, "")
    for result, n in ((known, 13), (clean, 15)):
        assert result.columns == docs.columns and result.count() == n
        assert {tuple(r)[4:] for r in result.collect()} == {("kept", 7.0, "x")}
    assert {r.doc_id for r in known.collect()} == set(range(12))
    assert all(r.text.endswith("<email>") and r.n_chars == len(r.text) for r in clean.collect() if r.doc_id < 20)
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert tokens[20] == tokens[21] == 0 < tokens[3]
    for stage in (corpus_pipeline.keep_languages, corpus_pipeline.redact_personal_data, corpus_pipeline.tokenize):
        assert stage(spark, docs.limit(0), "").collect() == []
