"""Queries over a folder of landed tables, each a function of ``(spark, root)``.

``root`` is the folder holding ``list_payloads``, ``detail_payloads``,
``price_payloads`` and ``result_pages`` as Parquet. Every function returns a
lazy DataFrame computed from those tables; the jobs that must also write
tables live in :mod:`ipolens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import board, is_sme, request_series
from ..functions.dates import parse_date
from ..functions.numbers import digits_or_dots, first_digits, first_number, last_number
from ..functions.text import registrar_name
from ..operators import analytics as A
from ..operators import bids as B
from ..operators import enrich as E
from ..operators import issues as I
from ..operators import market
from ..operators import wide as W
from ..operators.ordered import cumulative_mean, rolling_mean
from ..sources import payloads as P
from . import pipeline as PL


# Ingest ---------------------------------------------------------------------

def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Status of every landed list, detail and price payload."""
    return P.validate_payloads(PL.list_payloads(spark, root), PL.detail_payloads(spark, root),
                               PL.price_payloads(spark, root))


def parse_issue_list(spark: SparkSession, root: str) -> DataFrame:
    """Issue records of the ok list pages, as stored text."""
    return PL.issue_records(spark, root).drop("fetched_at")


def parse_issue_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed start, end and listing dates of every issue record."""
    recs = PL.issue_records(spark, root)
    start = parse_date(F.col("ipo_start_date"))
    return recs.select(
        "payload_id", "position", start.alias("start_date"), parse_date(F.col("ipo_end_date")).alias("end_date"),
        parse_date(F.col("listing_date")).alias("listing_date"),
        F.year(start).cast("int").alias("ipo_year"), F.month(start).cast("int").alias("ipo_month"),
    )


def ingest_issue_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per (symbol, start_date) from 2016 on, latest fetch winning."""
    return PL.issues(spark, root)


def parse_issue_info(spark: SparkSession, root: str) -> DataFrame:
    """Title and value pairs of issueInfo of every ok detail object."""
    return P.parse_issue_info(PL.detail_payloads(spark, root))


def pivot_issue_info(spark: SparkSession, root: str) -> DataFrame:
    """The 14 attribute columns of each detail payload with issueInfo items."""
    docs = P.detail_documents(PL.detail_payloads(spark, root).select("fetch_id", "body"))
    return I.pivot_issue_info(docs)


def parse_bids(spark: SparkSession, root: str) -> DataFrame:
    """Bid items of every ok detail object."""
    return P.parse_bids(PL.detail_payloads(spark, root))


def ingest_issue_details(spark: SparkSession, root: str) -> DataFrame:
    """Issues with their preferred-series detail payload and attributes."""
    return PL.details(spark, root).drop("bids")


def failed_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issues with no valid detail payload in either series."""
    return I.failed_issues(PL.attached(spark, root))


def parse_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars of every ok price object."""
    return P.parse_price_history(PL.price_payloads(spark, root))


# Cleaning and the wide table -------------------------------------------------

def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Issue price, price band and face value as numbers."""
    d = PL.details(spark, root)
    return d.select(
        "symbol", "start_date", first_number(F.col("issue_price")).alias("issue_price"),
        first_number(F.col("price_range")).alias("price_band_low"),
        last_number(F.col("price_range")).alias("price_band_high"),
        first_number(F.col("face_value")).alias("face_value"),
    )


def parse_lot_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Lot size in shares of every issue with details."""
    return PL.details(spark, root).select("symbol", "start_date", first_digits(F.col("lot_size")).alias("lot_size"))


def categorize_bids(spark: SparkSession, root: str) -> DataFrame:
    """Bid category and numeric measures of every bid item."""
    return B.categorize_bids(P.parse_bids(PL.detail_payloads(spark, root))).select(
        "fetch_id", "seq", "bid_category", "offered", "bid", "times")


def bid_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recognised main bid rows per category over the payloads in use."""
    return B.bid_category_counts(B.categorize_bids(I.used_bids(PL.details(spark, root))))


def pivot_bids(spark: SparkSession, root: str) -> DataFrame:
    """First non-null subscription and share counts per symbol and category."""
    return B.pivot_bids(B.categorize_bids(I.used_bids(PL.details(spark, root))))


def build_ipo_table(spark: SparkSession, root: str) -> DataFrame:
    """The 30-column wide IPO table."""
    return PL.wide(spark, root)


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count per column of the wide table."""
    return W.column_completeness(PL.wide(spark, root))


def issue_size_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Issue size read the way the classifier reads it."""
    return PL.wide(spark, root).select("symbol", "ipo_start_date",
                                       digits_or_dots(F.col("issue_size")).alias("issue_size_numeric"))


def clean_registrars(spark: SparkSession, root: str) -> DataFrame:
    """Registrar text shortened to its name."""
    return PL.wide(spark, root).select("symbol", "ipo_start_date",
                                       registrar_name(F.col("registrar")).alias("registrar_name"))


def security_segments(spark: SparkSession, root: str) -> DataFrame:
    """Request series, analysis board and model SME flag of every issue."""
    st = F.col("security_type")
    return PL.wide(spark, root).select("symbol", "ipo_start_date", request_series(st).alias("series"),
                                       board(st).alias("board"), is_sme(st).cast("int").alias("is_sme"))


# Enrichment -------------------------------------------------------------------

def pending_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows that still need listing returns."""
    return E.pending_enrichment(PL.wide(spark, root)).select(
        "symbol", "ipo_start_date", "security_type", "listing_date", "issue_price")


def price_windows(spark: SparkSession, root: str) -> DataFrame:
    """Preferred series and price window of each pending row."""
    return E.price_windows(E.pending_enrichment(PL.wide(spark, root)))


def listing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Window bars of the payloads requested for each pending row."""
    windows = E.price_windows(E.pending_enrichment(PL.wide(spark, root)))
    return E.listing_bars(windows, P.parse_price_history(PL.price_payloads(spark, root)))


def prefer_series(spark: SparkSession, root: str) -> DataFrame:
    """The price payload that decides each pending row's returns."""
    return E.prefer_series(PL.decided(spark, root))


def listing_closes(spark: SparkSession, root: str) -> DataFrame:
    """Day close, fifth-bar close and bar count from the deciding payload."""
    return E.listing_closes(PL.decided(spark, root))


def listing_gains(spark: SparkSession, root: str) -> DataFrame:
    """Listing-day and first-week gains of each decided row."""
    return E.listing_gains(PL.decided(spark, root))


def enrich_listing_gains(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with listing closes and gains."""
    return PL.enriched(spark, root)


def listed_ipos(spark: SparkSession, root: str) -> DataFrame:
    """Equity rows of the enriched table and whether each is listed."""
    return A.equity_flags(PL.equity(spark, root))


# Analysis -----------------------------------------------------------------------

def overview_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.overview(PL.listed(spark, root))


def best_worst_listing(spark: SparkSession, root: str) -> DataFrame:
    return A.extremes(PL.listed(spark, root))


def ipo_volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.volume_by_year(PL.equity(spark, root)).select(
        F.col("ipo_year").cast("int"), F.col("n").cast("long"))


def gain_histogram_clipped(spark: SparkSession, root: str) -> DataFrame:
    return A.gain_histogram_clipped(PL.listed(spark, root))


def gain_histogram_window(spark: SparkSession, root: str) -> DataFrame:
    return A.gain_histogram_window(PL.listed(spark, root))


def gain_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.gain_box_stats(PL.listed(spark, root))


def gain_box_outliers(spark: SparkSession, root: str) -> DataFrame:
    return A.gain_box_outliers(PL.listed(spark, root))


def gain_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.gain_by_year(PL.listed(spark, root))


def hit_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.hit_rate_by_year(PL.listed(spark, root))


def gain_by_security_type(spark: SparkSession, root: str) -> DataFrame:
    return A.by_security_type(PL.listed(spark, root))


def subscription_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.subscription_by_year(PL.listed(spark, root))


def gain_by_price_bucket(spark: SparkSession, root: str) -> DataFrame:
    return A.by_price_bucket(PL.listed(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.correlation_matrix(PL.listed(spark, root))


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_seasonality(PL.listed(spark, root))


def board_comparison(spark: SparkSession, root: str) -> DataFrame:
    return A.board_comparison(PL.listed(spark, root))


def registrar_league(spark: SparkSession, root: str) -> DataFrame:
    return A.registrar_league(PL.listed(spark, root))


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.yearly_summary(PL.listed(spark, root))


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    return A.summary_report(PL.equity(spark, root))


def subscription_vs_gain_points(spark: SparkSession, root: str) -> DataFrame:
    return A.subscription_vs_gain(PL.listed(spark, root))


def retail_subscription_vs_gain_points(spark: SparkSession, root: str) -> DataFrame:
    return A.retail_subscription_vs_gain(PL.listed(spark, root))


def day_vs_week_points(spark: SparkSession, root: str) -> DataFrame:
    return A.day_vs_week(PL.listed(spark, root))


def top_gainers(spark: SparkSession, root: str) -> DataFrame:
    return A.top_gainers(PL.listed(spark, root))


def top_losers(spark: SparkSession, root: str) -> DataFrame:
    return A.top_losers(PL.listed(spark, root))


def approx_gain_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_quantiles_by_year(PL.listed(spark, root))


def first_labelled(spark: SparkSession, root: str) -> DataFrame:
    return A.first_rows_with_gain(PL.enriched(spark, root))


def cumulative_mean_gain(spark: SparkSession, root: str) -> DataFrame:
    rows = PL.listed(spark, root).select("symbol", "ipo_start_date", "listing_date", "gain")
    order = [F.col("listing_date"), F.col("ipo_start_date"), F.col("symbol")]
    return cumulative_mean(rows, "gain", order).select("symbol", "ipo_start_date", "listing_date", "pos",
                                                      "cum_mean")


def rolling_mean_gain(spark: SparkSession, root: str) -> DataFrame:
    rows = PL.listed(spark, root).select("symbol", "ipo_start_date", "listing_date", "gain")
    order = [F.col("listing_date"), F.col("ipo_start_date"), F.col("symbol")]
    return rolling_mean(rows, "gain", order).select("symbol", "ipo_start_date", "listing_date", "pos",
                                                   "rolling_mean")


def application_payoff(spark: SparkSession, root: str) -> DataFrame:
    """Expected profit of small applications, from the stored enriched table."""
    return market.application_payoff(PL.listed_rows(PL.stored_ipos(spark, root)))


def market_climate(spark: SparkSession, root: str) -> DataFrame:
    """The market that each issue of the stored enriched table met when it opened."""
    return market.market_climate(PL.stored_ipos(spark, root))


def performance_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Computed day gains against those published on the results site."""
    from ..operators.crosscheck import cross_check
    from ..sources.html import extract_result_rows

    return cross_check(PL.listed(spark, root), extract_result_rows(PL.result_pages(spark, root)))
