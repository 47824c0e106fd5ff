"""Chart tables of seven invented listings, with answers worked out by hand."""

from datetime import date

import pytest

from ipolens.operators import analytics as A

SCHEMA = ("symbol string, ipo_start_date date, ipo_year int, security_type string, gain double, issue_price double, "
          "registrar string, total_subscription double, qib_subscription double, nii_subscription double, "
          "rii_subscription double, week_gain double, day_gain double")
ROWS = [
    ("A", date(2020, 1, 10), 2020, "EQ", -50.0, 40.0, "Link, Mumbai", 2.0, 10.0, 150.0, 1.0, -150.0, -50.0),
    ("B", date(2020, 1, 20), 2020, "SM", 0.0, 50.0, " Link ", 4.0, 20.0, 250.0, 3.0, None, 0.0),
    ("C", date(2020, 3, 1), 2020, "EQ", 10.0, 51.0, "Kfin", 0.0, 900.0, 900.0, 900.0, None, 10.0),
    ("D", date(2020, 3, 5), 2020, "SME", 20.0, 100.0, None, None, 900.0, 900.0, 900.0, None, 20.0),
    ("E", date(2020, 3, 9), 2020, "EQ", 30.0, 2500.0, None, None, None, None, None, None, 30.0),
    ("F", date(2020, 12, 1), 2020, "EQ", 150.0, 2501.0, None, None, None, None, None, None, 150.0),
    ("G", date(2020, 12, 2), 2020, "BE", 250.0, None, None, 500.0, None, None, None, 400.0, 250.0),
]


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_box_plot(listed):
    # Without G, the quartiles of -50, 0, 10, 20, 30, 150 are 2.5 and 27.5, so the fences are -35 and 65.
    assert rows(A.gain_box_stats(listed), "ipo_year", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                "n_outliers") == [(2020, 6, 2.5, 15.0, 27.5, 25.0, 0.0, 30.0, 2)]
    assert sorted(rows(A.gain_box_outliers(listed), "symbol", "gain")) == [("A", -50.0), ("F", 150.0)]


def test_subscription_medians_are_capped(listed):
    assert rows(A.subscription_by_year(listed), "ipo_year", "qib", "nii", "rii") == [(2020, 15.0, 100.0, 2.0)]


def test_seasonality_has_all_months(listed):
    got = {month: (n, median) for month, n, median in rows(A.monthly_seasonality(listed), "month", "n", "median_gain")}
    assert got == {month: (0, 0.0) for month in range(1, 13)} | {1: (2, -25.0), 3: (3, 20.0), 12: (2, 200.0)}


def test_boards(listed):
    got = {r["board"]: r for r in A.board_comparison(listed).collect()}
    main, sme = got["Mainboard (EQ)"], got["SME"]
    assert (main["n"], main["mean_gain"], main["median_gain"], main["hit_rate"]) == (4, 35.0, 20.0, 75.0)
    assert (sme["n"], sme["mean_gain"], sme["median_gain"]) == (3, 90.0, 20.0)
    assert sme["hit_rate"] == pytest.approx(200 / 3)


def test_price_buckets_include_their_upper_edge(listed):
    got = {bucket: (n, mean) for bucket, n, mean in rows(A.by_price_bucket(listed), "bucket", "n", "mean_gain")}
    assert got == {"₹0-50": (2, -25.0), "₹50-100": (2, 15.0), "₹1000-2500": (1, 30.0), "₹2500+": (1, 150.0)}


def test_registrars_are_named_up_to_the_comma(listed):
    assert rows(A.registrar_league(listed).orderBy("rank"), "rank", "registrar_name", "n", "median_gain", "hit_rate") == [
        (1, "Link", 2, -25.0, 0.0), (2, "Kfin", 1, 10.0, 100.0)]


def test_yearly_figures(listed):
    year = A.yearly_summary(listed).first()
    assert (year["n"], year["median_gain"], year["best"], year["worst"]) == (7, 20.0, 250.0, -50.0)
    assert year["mean_gain"] == pytest.approx(410 / 7) and year["hit_rate"] == pytest.approx(500 / 7)
    assert rows(A.gain_by_year(listed), "n", "median_gain") == [(7, 20.0)]
    assert rows(A.hit_rate_by_year(listed), "n") == [(7,)]


def test_point_sets_are_clipped(listed):
    assert sorted(rows(A.subscription_vs_gain(listed), "symbol", "x", "y")) == [
        ("A", 2.0, -50.0), ("B", 4.0, 0.0), ("G", 200.0, 250.0)]
    assert sorted(rows(A.retail_subscription_vs_gain(listed), "symbol", "x")) == [("A", 1.0), ("B", 3.0)]
    assert sorted(rows(A.day_vs_week(listed), "symbol", "day", "week")) == [("A", -50.0, -100.0), ("G", 200.0, 200.0)]


def test_extremes_and_quantiles(listed):
    assert rows(A.top_losers(listed, 2).orderBy("rank"), "label", "gain") == [("A (2020)", -50.0), ("B (2020)", 0.0)]
    assert rows(A.top_gainers(listed, 1), "label") == [("G (2020)",)]
    assert rows(A.approx_quantiles_by_year(listed), "n", "q50") == [(7, 20.0)]
    assert sorted(rows(A.by_security_type(listed), "security_type", "n"))[1] == ("EQ", 4)
