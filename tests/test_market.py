"""Figures of finished tables, on invented issues with answers worked out by hand."""

import random
from datetime import date, timedelta

import pytest

from ipolens.operators import market

ISSUES = ("row_id long, symbol string, security_type string, ipo_start_date date, listing_date date, day_gain double, "
          "ipo_year int, issue_price double, lot_size long, rii_subscription double, registrar string, gain double")


def issue(i, kind, start, listed, gain, price=100.0, lot=10, retail=2.0, registrar="Link, Mumbai"):
    return (i, f"S{i}", kind, start, listed, gain, start.year, price, lot, retail, registrar, gain)


def test_groups(spark):
    rows = [issue(1, "EQ", date(2020, 1, 5), None, 10.0), issue(2, "SM", date(2020, 1, 9), None, -4.0, price=50.0, registrar=None),
            issue(3, "SME", date(2021, 12, 1), None, 0.0, price=None, registrar=" Link ")]
    got = {(r.grouping, r.value): tuple(r)[2:] for r in market.group_figures(spark.createDataFrame(rows, ISSUES)).collect()}
    first, second, third = (1, 10.0, 10.0, 100.0, 10.0, 10.0), (1, -4.0, -4.0, 0.0, -4.0, -4.0), (1, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert got == {
        ("all", "all"): (3, 2.0, 0.0, pytest.approx(100 / 3), 10.0, -4.0), ("year", "2020"): (2, 3.0, 3.0, 50.0, 10.0, -4.0),
        ("year", "2021"): third, ("month", "1"): (2, 3.0, 3.0, 50.0, 10.0, -4.0), ("month", "12"): third,
        ("security_type", "EQ"): first, ("security_type", "SM"): second, ("security_type", "SME"): third,
        ("board", "Mainboard (EQ)"): first, ("board", "SME"): (2, -2.0, -2.0, 0.0, 0.0, -4.0),
        ("price_bucket", "₹50-100"): first, ("price_bucket", "₹0-50"): second, ("registrar", "Link"): (2, 5.0, 5.0, 50.0, 10.0, 0.0)}


def test_payoff_counts_the_chance_of_an_allotment(spark):
    day = date(2020, 5, 1)
    rows = [issue(1, "EQ", day, None, 50.0, retail=4.0), issue(2, "EQ", day, None, -20.0, lot=20, retail=0.5),
            issue(3, "EQ", day, None, 900.0, retail=0.0), issue(4, "EQ", day, None, 900.0, lot=None)]
    got = market.application_payoff(spark.createDataFrame(rows, ISSUES)).collect()
    # 1000 x 50 % x 1/4 = 125 and 2000 x -20 % x 1 = -400.
    assert [tuple(r) for r in got] == [(2020, "Mainboard (EQ)", 2, 15.0, 0.625, 3000.0, -275.0, pytest.approx(-275 / 30))]


def test_climate_equals_comparing_all_issues(spark):
    rng, rows = random.Random(6), []
    for i in range(300):
        start = date(2020, 1, 1) + timedelta(days=rng.randint(0, 400))
        listed = rng.choice([None, start + timedelta(days=rng.randint(-95, 12))])
        rows.append(issue(i, rng.choice(["EQ", "SM", "SME", "DEBT", None]), start, listed, rng.choice([None, 0.0, rng.gauss(5, 20)])))
    got = {r.row_id: r for r in market.market_climate(spark.createDataFrame(rows, ISSUES)).collect()}
    boards = {"EQ": 1, "SM": 2, "SME": 2, "BE": 2}
    for i, _, kind, start, *_ in rows:
        earlier = [(boards[r[2]], r[5]) for r in rows if r[2] in boards and r[5] is not None and r[4] and r[0] != i
                   and 1 <= (start - r[4]).days <= 90]
        for gains, names in (([g for _, g in earlier], ("n_earlier", "mean_earlier_gain", "earlier_hit_rate")),
                             ([g for b, g in earlier if b == boards.get(kind)], ("n_board", "mean_board_gain", "board_hit_rate"))):
            n = len(gains)
            expected = (n, sum(gains) / n, 100 * sum(g > 0 for g in gains) / n) if n else (0, None, None)
            for name, value in zip(names, expected):
                assert got[i][name] == (value if value is None else pytest.approx(value, abs=1e-9)), (i, name)
