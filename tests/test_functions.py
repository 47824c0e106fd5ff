"""Edge cases of the column parsers, on literal rows."""

import datetime as dt

from pyspark.sql import functions as F

from ipolens.functions import (
    bid_category, clip, digits_or_dots, first_digits, first_number, last_number, null_sentinel,
    parse_date, plain_decimal, price_bucket_label, price_bucket_order, registrar_name, strip_ws,
)
from ipolens.functions.json import with_document
from ipolens.functions.text import name_key


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sentinels(spark):
    assert one_col(spark, ["-", "", "nan", "-5", "NaN"], null_sentinel) == [None, None, None, "-5", "NaN"]


def test_prices_and_band(spark):
    assert one_col(spark, ["Rs.1,390", "390.50", "TBA", "₹1,260", "Rs. 1,260.00", None], first_number) == \
        [1390.0, 390.5, None, 1260.0, 1260.0, None]
    band = ["Rs.100 to Rs.105", "Rs.90", "Rs.100 to Rs.105 (FV 10)", "-"]
    assert one_col(spark, band, first_number) == [100.0, 90.0, 100.0, None]
    assert one_col(spark, band, last_number) == [105.0, 90.0, 10.0, None]


def test_lot_size_and_issue_size(spark):
    assert one_col(spark, ["1,200 Equity Shares", "nan", "shares"], first_digits) == [1200, None, None]
    assert one_col(spark, ["Rs. 5,000 million", "Rs.500 crore", "1,200,000 shares", "120.50", None],
                   digits_or_dots) == [None, 0.5, 1200000.0, 120.5, None]


def test_plain_decimal(spark):
    assert one_col(spark, ["1,234.5", "1d", "1.2.3", " 7 ", "-", "", "-2.5", "NaN"], plain_decimal) == \
        [1234.5, None, None, 7.0, None, None, -2.5, None]


def test_dates(spark):
    vals = ["25-MAR-2026", "3-Nov-2024", "13-November-2024", "2024-11-13 10:00:00", " 2024-1-3\t",
            "31-Feb-2024", "-", "", None, "03-may-2024 x"]
    got = one_col(spark, vals, parse_date)
    assert got == [dt.date(2026, 3, 25), dt.date(2024, 11, 3), dt.date(2024, 11, 13), dt.date(2024, 11, 13),
                   dt.date(2024, 1, 3), None, None, None, None, None]


def test_bid_categories(spark):
    vals = ["Total QIB", "QIB - Mutual Funds", "Non-Institutional", None, "Qualified Institutional Buyers(QIBs)",
            "NII (Bid amount of more than Ten Lakh)", "Non Institutional Investors", "RETAIL INDIVIDUAL INVESTORS",
            "Employees", "Shareholder Reservation"]
    assert one_col(spark, vals, bid_category) == \
        ["Total", None, None, "Other", "QIB", None, "NII", "RII", "Employee", None]


def test_clip_keeps_null(spark):
    assert one_col(spark, [None, -150.0, 400.0, 5.0], lambda c: clip(c, -100, 300), "double") == \
        [None, -100.0, 300.0, 5.0]


def test_price_buckets(spark):
    got = one_col(spark, [0.0, 50.0, 50.01, 2500.0, 2500.5],
                  lambda c: price_bucket_label(price_bucket_order(c)), "double")
    assert got == [None, "₹0-50", "₹50-100", "₹1000-2500", "₹2500+"]


def test_registrar_and_strip(spark):
    assert one_col(spark, ["  Zyrex Registry Limited , Unit 12\t", "Pranel ", None], registrar_name) == \
        ["Zyrex Registry Limited ", "Pranel", None]
    assert one_col(spark, ["　 a b \n"], strip_ws) == ["a b"]


def test_name_key(spark):
    assert one_col(spark, ["Belomni Logistics Ltd.", "BELOMNI LOGISTICS LIMITED", "A&amp;B Ltd"], name_key) == \
        ["belomnilogistics", "belomnilogistics", "aampb"]


def test_payload_status(spark):
    bodies = [None, "", "<html>", "{bad", "{}", "[]", "   ", "{} x", "[1]]", '"s"', "1,2", ' {"a": [1, 2]} ']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r["status"] for r in with_document(df).collect()]
    assert got == ["empty", "empty", "markup", "malformed", "ok", "ok", "malformed", "malformed", "malformed",
                   "ok", "malformed", "ok"]
