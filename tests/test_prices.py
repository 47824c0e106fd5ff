"""The daily price table on invented payloads."""

from datetime import date, datetime

from ipolens.plans import jobs
from ipolens.sources import files as FS


def bar(day, close, low="1"):
    return f'{{"CH_TIMESTAMP":"{day}","CH_CLOSING_PRICE":{close},"CH_TRADE_LOW_PRICE":"{low}","CH_TOT_TRADED_QTY":7}}'


def test_latest_fetch_wins_whole(spark):
    rows = [
        (1, "A", "EQ", 10, [bar("03-May-2024", 5, "1,000.5"), bar("04-May-2024", 6)]),
        (2, "A", "EQ", 12, [bar("03-May-2024", 7, "-"), bar("03-May-2024", '"8"', "-"), bar("05-May-2024", "null")]),
        (3, "A", "EQ", 11, [bar("03-May-2024", 9), bar("2024-05-04", 6.5)]),
        (4, "A", "SM", 9, [bar("03-May-2024", 1)]),
    ]
    payloads = [(i, s, k, "03-05-2024", datetime(2024, 6, 1, hour), '{"data":[' + ",".join(bars) + "]}") for i, s, k, hour, bars in rows]
    payloads.append((5, "A", "EQ", "03-05-2024", datetime(2024, 6, 2), "<html>"))
    df = spark.createDataFrame(payloads, "fetch_id long, symbol string, series string, from_date string, fetched_at timestamp, body string")
    out = FS.workspace(spark, "test-prices")
    got = sorted(tuple(r) for r in jobs.build_price_history_job(df, out).select(
        "series", "trade_date", "close", "low", "volume", "open", "fetch_id", "n_fetches").collect())
    assert got == [
        ("EQ", date(2024, 5, 3), 8.0, None, 7.0, None, 2, 3),
        ("EQ", date(2024, 5, 4), 6.5, 1.0, 7.0, None, 3, 2),
        ("SM", date(2024, 5, 3), 1.0, 1.0, 7.0, None, 4, 1),
    ]
    assert [r["payload_id"] for r in spark.read.parquet(f"{out}/rejects/price_payloads").collect()] == [5]
