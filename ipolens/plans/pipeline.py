"""Lazy builders of the shared tables, from a folder of landed tables.

Each function returns a DataFrame whose plan starts at the landed Parquet
scans, so Catalyst prunes columns and fuses the per-row parsing into the scan
stage. Multi-output jobs in :mod:`ipolens.plans.jobs` write these tables once
and read them back instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import EQUITY_TYPES
from ..operators import bids as B
from ..operators import enrich as E
from ..operators import issues as I
from ..operators import wide as W
from ..sources import payloads as P


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Analyses scan their input several times (range sampling, quantile ranks,
    one-row statistics); reading a checkpoint instead of the plan keeps the
    JSON parsing to one pass and cuts the lineage, so a lost executor only
    recomputes from the written table.
    """
    return df.checkpoint(eager=True)


def list_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.read_landed(spark, root, "list_payloads")


def detail_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.read_landed(spark, root, "detail_payloads")


def price_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.read_landed(spark, root, "price_payloads")


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.read_landed(spark, root, "result_pages")


def issue_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every ok list page (see :func:`ipolens.sources.payloads.parse_issue_list`)."""
    return P.parse_issue_list(list_payloads(spark, root))


def issues_from_lists(lists: DataFrame) -> DataFrame:
    """Deduplicated issues from 2016 on, from list payload rows."""
    return I.latest_issues(P.parse_issue_list(lists))


def issues(spark: SparkSession, root: str) -> DataFrame:
    return issues_from_lists(list_payloads(spark, root))


def attached_from(issues_df: DataFrame, details: DataFrame) -> DataFrame:
    """Issues joined to their per-symbol detail summary."""
    staged = I.staged_details(P.validated(details.select("fetch_id", "symbol", "series", "fetched_at", "body")))
    return I.attach_details(issues_df, I.detail_summaries(staged))


def attached(spark: SparkSession, root: str) -> DataFrame:
    return attached_from(issues(spark, root), detail_payloads(spark, root))


def details(spark: SparkSession, root: str) -> DataFrame:
    """Issues with their used detail payload, attributes and bid items,
    materialized: the wide table reads them twice (issues and bids)."""
    return materialized(I.with_details(attached(spark, root)))


def wide_from_details(details_df: DataFrame) -> DataFrame:
    """The 30-column wide table from issues with details."""
    pivot = B.pivot_bids(B.categorize_bids(I.used_bids(details_df)))
    return W.merge_issues_bids(W.clean_issues(details_df), pivot)


def wide(spark: SparkSession, root: str) -> DataFrame:
    return wide_from_details(details(spark, root))


def price_closes(prices: DataFrame) -> DataFrame:
    """Per valid price payload: window bar count and closes."""
    docs = P.price_documents(prices.select("fetch_id", "symbol", "series", "from_date", "body"))
    # Materialized: the candidate choice reads the closes twice.
    return materialized(E.payload_closes(docs))


def decided(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with their pending flag and deciding price payload."""
    return E.decide_listing(wide(spark, root), E.window_choices(price_closes(price_payloads(spark, root))))


def enriched_from(wide_df: DataFrame, prices: DataFrame) -> DataFrame:
    return E.enrich_listing_gains(wide_df, price_closes(prices))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with listing returns: the base of every analysis."""
    return enriched_from(wide(spark, root), price_payloads(spark, root))


def without_nan(table: DataFrame) -> DataFrame:
    """The table with NULL for NaN."""
    return table.withColumns({name: F.when(~F.isnan(name), F.col(name)) for name, kind in table.dtypes if kind == "double"})


def stored_ipos(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table that an earlier run has left in ``enriched_ipos``, with NULL for NaN."""
    return without_nan(P.read_landed(spark, root, "enriched_ipos"))


def equity_rows(enriched_df: DataFrame) -> DataFrame:
    """Rows whose security type is exactly EQ, BE, SM or SME, with ``listed``."""
    return enriched_df.filter(F.col("security_type").isin(*EQUITY_TYPES)).withColumn(
        "listed", F.col("day_gain").isNotNull()
    )


def listed_rows(enriched_df: DataFrame) -> DataFrame:
    """Equity rows with a listing-day gain; ``gain`` is the day gain."""
    return (
        enriched_df.filter(F.col("security_type").isin(*EQUITY_TYPES) & F.col("day_gain").isNotNull())
        .withColumn("gain", F.col("day_gain"))
    )


def listed(spark: SparkSession, root: str) -> DataFrame:
    """Listed rows, materialized once for the analyses that read them."""
    return materialized(listed_rows(enriched(spark, root)))


def equity(spark: SparkSession, root: str) -> DataFrame:
    """Equity rows with ``listed``, materialized once."""
    return materialized(equity_rows(enriched(spark, root)))
