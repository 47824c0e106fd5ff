"""Plans over landed bodies: each body is parsed once, whatever is filtered afterwards."""

from pyspark.sql import functions as F

from ipolens.functions.json import with_document
from ipolens.functions.text import strip_quotes, strip_ws
from ipolens.operators.issues import ATTRIBUTE_COLUMNS, pivot_issue_info
from ipolens.operators.enrich import payload_closes
from ipolens.sources.payloads import detail_documents, price_documents


def parses(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().lower().count("parsejson")


def test_filters_after_validation_parse_no_body_again(spark, tmp_path):
    path = str(tmp_path / "prices")
    spark.createDataFrame(
        [(1, "ABC", "EQ", "03-01-2024", '{"data": [{"CH_TIMESTAMP": "03-Jan-2024", "CH_CLOSING_PRICE": "1,050.5"},'
                                        ' {"CH_TIMESTAMP": "04-Jan-2024", "CH_CLOSING_PRICE": 1e3}]}'),
         (2, "ABC", "EQ", "03-01-2024", "[]"), (3, "ABC", "EQ", "03-01-2024", "<html>"), (4, "ABC", "EQ", None, None)],
        "fetch_id long, symbol string, series string, from_date string, body string").write.parquet(path)
    closes = payload_closes(price_documents(spark.read.parquet(path)))
    assert parses(closes) == 1
    assert [(r.fetch_id, r.n_bars, r.day_close, r.week_close) for r in closes.collect()] == [(1, 2, 1050.5, 1000.0)]
    malformed = with_document(spark.read.parquet(path)).filter("status = 'markup' and symbol = 'ABC'")
    assert parses(malformed) == 1 and [r.fetch_id for r in malformed.collect()] == [3]
    assert "EqualTo(symbol,ABC)" in malformed._jdf.queryExecution().executedPlan().toString()


def test_first_item_of_a_column_wins(spark):
    bodies = ['{"issueInfo": {"dataList": [{"title": " Issue Size ", "value": " \\"10\\" "}, "x",'
              ' {"title": "Issue Size (in Crores)", "value": "20"}, {"title": "Lot Size", "value": null},'
              ' {"title": "Lot Size", "value": "5"}, {"title": "Unknown", "value": "6"}, {"value": "7"}]}}',
              '{"issueInfo": []}', '{"issueInfo": "none"}', "{}"]
    docs = spark.createDataFrame(list(enumerate(bodies)), "fetch_id long, body string")
    found = pivot_issue_info(detail_documents(docs)).collect()
    assert [r.fetch_id for r in found] == [0]
    assert {c: found[0][c] for c in ATTRIBUTE_COLUMNS if found[0][c] is not None} == {"issue_size": "10", "lot_size": ""}


def test_outer_white_space_and_quotes(spark):
    every = "".join(chr(i) for i in range(1, 0x3001) if chr(i).isspace())
    texts = [f"{every}a b{every}", every, "", None, "\u200bx", '""a"b"']
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string").orderBy("i")
    assert [r[0] for r in table.select(strip_ws(F.col("x"))).collect()] == [t and t.strip() for t in texts]
    assert [r[0] for r in table.select(strip_quotes(F.col("x"))).collect()] == [t and t.strip('"') for t in texts]
