"""Returns after the listing day, from merged prices, and what is still to be fetched."""

import random
from datetime import date, datetime

import pytest

from ipolens.operators import backlog

DAY = date(2024, 1, 1)
BARS = "fetch_id long, from_date string, bars array<struct<trade_date: date, seq: int, close: double>>"
PAYLOAD = "struct<fetch_id: long, day_close: double>"


def test_backlog_lists_open_requests_once(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lists = spark.createDataFrame([("page=0", early, None), ("page=0", late, None), ("page=1", late, None), ("page=1", early, [1])],
                                  "request string, fetched_at timestamp, records array<int>")
    details = spark.createDataFrame([("A", early), ("A", late), ("B", late)], "symbol string, fetched_at timestamp")
    prices = spark.createDataFrame([("C", "05-01-2024", late), ("C", "06-01-2024", late)], "symbol string, from_date string, fetched_at timestamp")
    failed = spark.createDataFrame([("A", "EQ"), ("A", "EQ"), ("D", "SM")], "symbol string, preferred_series string")
    listed = date(2024, 1, 5)
    enriched = spark.createDataFrame(
        [("C", DAY, "SME", listed, 10.0, None), ("C", listed, "SME", listed, 10.0, None), ("E", DAY, "EQ", listed, 10.0, 5.0),
         ("F", DAY, "EQ", None, 10.0, None), ("G", DAY, "EQ", listed, None, None)],
        "symbol string, ipo_start_date date, security_type string, listing_date date, issue_price double, day_gain double")
    got = sorted(map(tuple, backlog.fetch_backlog(lists, details, prices, failed, enriched).collect()), key=str)
    assert got == [
        ("detail", None, "A", "EQ", None, None, 2, late), ("detail", None, "D", "SM", None, None, 0, None),
        ("list", "page=0", None, None, None, None, 2, late), ("price", None, "C", "SM", "05-01-2024", "20-01-2024", 1, late)]
