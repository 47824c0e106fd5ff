"""Bid tables: category mapping, the per-symbol subscription pivot and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import bid_category
from ..functions.numbers import plain_decimal

# Pivot output: (column, category, measure) in published order. Of the
# Employee measures only the subscription multiple is kept.
PIVOT_COLUMNS = (
    ("qib_subscription", "QIB", "times"),
    ("nii_subscription", "NII", "times"),
    ("rii_subscription", "RII", "times"),
    ("employee_subscription", "Employee", "times"),
    ("total_subscription", "Total", "times"),
    ("qib_shares_offered", "QIB", "offered"),
    ("nii_shares_offered", "NII", "offered"),
    ("rii_shares_offered", "RII", "offered"),
    ("total_shares_offered", "Total", "offered"),
    ("qib_shares_bid", "QIB", "bid"),
    ("nii_shares_bid", "NII", "bid"),
    ("rii_shares_bid", "RII", "bid"),
    ("total_shares_bid", "Total", "bid"),
)


def categorize_bids(bids: DataFrame) -> DataFrame:
    """Add ``bid_category`` and the numeric ``offered``, ``bid`` and ``times``."""
    return bids.withColumns({
        "bid_category": bid_category(F.col("category")),
        "offered": plain_decimal(F.col("shares_offered")),
        "bid": plain_decimal(F.col("shares_bid")),
        "times": plain_decimal(F.col("subscription")),
    })


def main_bids(categorized: DataFrame) -> DataFrame:
    """Drop sub-category and unrecognised rows (NULL category)."""
    return categorized.filter(F.col("bid_category").isNotNull())


def pivot_bids(categorized: DataFrame) -> DataFrame:
    """One row per symbol with the first non-null value of each measure and
    main category, first meaning the smallest (fetch_id, seq).

    Each measure is chosen independently, so one output row may mix input
    rows; symbols without any value are dropped. ``min_by`` with the ordering
    key nulled for other rows is a map-side-combinable aggregate, so a symbol
    with very many rows does not pile up in one task.
    """
    rows = main_bids(categorized)
    aggs = []
    for name, category, measure in PIVOT_COLUMNS:
        wanted = (F.col("bid_category") == category) & F.col(measure).isNotNull()
        aggs.append(F.min_by(F.col(measure), F.when(wanted, F.struct("fetch_id", "seq"))).alias(name))
    names = [c[0] for c in PIVOT_COLUMNS]
    out = rows.groupBy("symbol").agg(*aggs)
    return out.filter(F.greatest(*[F.col(c).isNotNull() for c in names]))


def bid_category_counts(categorized: DataFrame) -> DataFrame:
    """Rows per recognised main bid category."""
    return main_bids(categorized).groupBy("bid_category").agg(F.count(F.lit(1)).alias("n"))
