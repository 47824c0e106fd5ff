"""The history of issues, from invented list records."""

import random
from datetime import date, datetime

from ipolens.operators.revisions import issue_revisions

RECORDS = ("symbol string, company_name string, security_type string, ipo_start_date string, ipo_end_date string, price_range string, "
           "issue_price string, listing_date string, payload_id long, position int, fetched_at timestamp")


def record(fetched, payload=1, position=0, symbol="AB", name="Ab Ltd", start="05-JAN-2020", end="08-JAN-2020", band="Rs.90 to Rs.95",
           price=None, listed=None):
    return symbol, name, "EQ", start, end, band, price, listed, payload, position, fetched


def at(day, hour=6):
    return datetime(2020, 1, day, hour)


def test_versions_whatever_the_landing_order(spark):
    records = [
        record(at(1)), record(at(1, 9), band="Rs. 90 - 95"),  # only spelt differently
        record(at(2), payload=1, price="Rs.70"), record(at(2), payload=2, price="Rs.95"),  # the larger payload counts
        record(at(2), payload=2, position=1, price="Rs.95", listed="15-Jan-2020"),  # and in it, the later place
        record(at(3)),  # as at first
        record(at(3, 9)), record(at(3, 10), name=None), record(at(3, 11)), record(at(4)),
        record(at(1), symbol="OLD", start="05-JAN-2015"), record(at(1), symbol="NONE", start="soon"),
        record(at(1), symbol=None),
    ]
    first = ("Ab Ltd", "EQ", date(2020, 1, 8), None, None, 90.0, 95.0)
    priced = ("Ab Ltd", "EQ", date(2020, 1, 8), date(2020, 1, 15), 95.0, 90.0, 95.0)
    start = date(2020, 1, 5)
    expected = [
        (None, start, 1, *first, at(1), None, None),
        ("AB", start, 1, *first, at(1), at(2), None),
        ("AB", start, 2, *priced, at(2), at(3), "listing_date,issue_price"),
        ("AB", start, 3, *first, at(3), at(3, 10), "listing_date,issue_price"),
        ("AB", start, 4, None, *first[1:], at(3, 10), at(3, 11), "company_name"),
        ("AB", start, 5, *first, at(3, 11), None, "company_name"),
    ]
    for seed in range(2):
        random.Random(seed).shuffle(records)
        got = issue_revisions(spark.createDataFrame(records, RECORDS))
        assert [tuple(r) for r in got.orderBy("symbol", "version").collect()] == expected
    assert issue_revisions(spark.createDataFrame([], RECORDS)).count() == 0
