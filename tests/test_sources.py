"""Landed bodies and written files keep what they hold."""

from datetime import date

from pyspark.sql import functions as F

from ipolens.functions.json import with_document
from ipolens.operators.wide import ENRICHED_COLUMNS
from ipolens.sources import files as FS


def test_json_status(spark):
    cases = {
        '{"a":1,"a":2}': "ok", '{"a":1},null]x{}': "malformed", '{"a":1} x': "malformed", "[1,2],[3]": "malformed",
        "[]": "ok", "null": "ok", '"text"': "ok", " {} ": "ok", " ": "malformed", "": "empty", "<html>": "markup",
        '{"a":': "malformed", "[" + ",".join(["1"] * 200_000) + "]": "ok",
    }
    df = spark.createDataFrame([(body,) for body in cases], "body string")
    got = {r["body"]: r["status"] for r in with_document(df).select("body", "status").collect()}
    assert got == cases
    last = with_document(df).filter(F.col("body").startswith('{"a":1,"a"')).select(F.variant_get("doc", "$.a", "int"))
    assert last.first()[0] == 2


def test_csv_returns_the_text_that_was_written(spark):
    names = ["plain", " outer spaces ", "\ttab\t", 'a "quoted" name', "comma, name", "two\nlines", "NA", "é ₹", '"', "back\\slash"]
    schema = ", ".join(f"{name} {kind}" for name, kind in ENRICHED_COLUMNS)
    values = {"string": None, "date": date(2024, 5, 3), "double": 1.5, "int": 7, "bigint": 7}
    rows = [tuple(f"s{i}" if c == "symbol" else name if c == "company_name" else values[kind] for c, kind in ENRICHED_COLUMNS)
            for i, name in enumerate(names)]
    path = FS.workspace(spark, "test-csv")
    FS.write_ipo_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, FS.read_ipo_csv(spark, path).collect())) == sorted(rows)
