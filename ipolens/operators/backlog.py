"""Requests that have no usable answer yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .enrich import pending_enrichment, price_windows

COLUMNS = ("source", "request", "symbol", "series", "from_date", "to_date", "attempts", "last_fetched_at")


def _tries(payloads: DataFrame, *keys: str) -> DataFrame:
    return payloads.groupBy(*keys).agg(F.count("*").alias("attempts"), F.max("fetched_at").alias("last_fetched_at"))


def _listed(source: str, requests: DataFrame) -> DataFrame:
    return requests.select(*[
        F.lit(source).alias(name) if name == "source" else F.coalesce(name, F.lit(0)).cast("long").alias(name) if name == "attempts"
        else F.col(name) if name in requests.columns else F.lit(None).cast("string").alias(name) for name in COLUMNS])


def fetch_backlog(lists: DataFrame, details: DataFrame, prices: DataFrame, failed: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every list page, issue detail and price window still to be fetched.

    Takes the staged payloads of each kind, the failed issues and the enriched
    table. A list request is open until one of its payloads is a JSON array; a
    detail request while its issue has no valid payload; a price window while
    its issue has no day gain. ``attempts`` counts the payloads fetched for it,
    whatever their state and series, and ``last_fetched_at`` is the latest.
    """
    pages = lists.groupBy("request").agg(
        F.count("*").alias("attempts"), F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.col("records").isNotNull()).alias("answered")).filter("not answered")
    issues = failed.select("symbol", F.col("preferred_series").alias("series")).distinct()
    windows = price_windows(pending_enrichment(enriched)).select(
        "symbol", "series", F.col("from_text").alias("from_date"), F.col("to_text").alias("to_date")).distinct()
    return (_listed("list", pages)
            .unionByName(_listed("detail", issues.join(_tries(details, "symbol"), "symbol", "left")))
            .unionByName(_listed("price", windows.join(_tries(prices, "symbol", "from_date"), ["symbol", "from_date"], "left"))))
