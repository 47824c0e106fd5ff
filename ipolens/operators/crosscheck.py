"""Cross-check of computed listing gains against a second published source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import PLAIN_DECIMAL
from ..functions.text import name_key, strip_ws


def page_gain(text) -> F.Column:
    """A published gain text (``12.45%``, ``-3.20 %``) as a double, else NULL."""
    t = strip_ws(F.regexp_replace(text, "%", ""))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def published_rows(page_rows: DataFrame) -> DataFrame:
    """Published rows with a name key, as ``key``, ``year``, their place and the gain ``pg``."""
    pages = page_rows.select(name_key(F.col("company")).alias("key"), F.col("year").cast("int").alias("year"),
                             "page_id", "row", page_gain(F.col("listing_gain_text")).alias("pg"))
    return pages.filter(F.col("key").isNotNull() & (F.col("key") != ""))


def first_published_gain() -> F.Column:
    """The first gain of a group of published rows that is a number (an aggregate)."""
    return F.min_by(F.col("pg"), F.when(F.col("pg").isNotNull(), F.struct("page_id", "row")))


def cross_check(listed: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Listed IPOs matched to published rows by name key and listing year.

    One row per listed IPO with at least one match: the count of matching
    rows, the first published gain (smallest page_id, row) that parses, and
    the difference of the computed day gain to it. The join is on
    (name key, year), both small per value.
    """
    ipos = listed.select("symbol", "ipo_start_date", "day_gain",
                         name_key(F.col("company_name")).alias("key"), F.year("listing_date").alias("year"))
    matched = ipos.join(published_rows(page_rows), ["key", "year"], "inner")
    return matched.groupBy("symbol", "ipo_start_date", "day_gain").agg(
        F.count(F.lit(1)).alias("n_matches"), first_published_gain().alias("page_gain")
    ).select("symbol", "ipo_start_date", "day_gain", "page_gain",
             (F.col("day_gain") - F.col("page_gain")).alias("diff"), F.col("n_matches").cast("long"))
