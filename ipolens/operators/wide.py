"""The wide IPO table: cleaned issue fields, attributes and subscription pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.numbers import first_digits, first_number, last_number
from ..functions.text import null_sentinel
from .bids import PIVOT_COLUMNS

# Columns of the wide table in published order, with their types.
WIDE_COLUMNS = (
    ("symbol", "string"), ("company_name", "string"), ("security_type", "string"),
    ("ipo_year", "int"), ("ipo_start_date", "date"), ("ipo_end_date", "date"),
    ("listing_date", "date"), ("issue_price", "double"), ("price_band_low", "double"),
    ("price_band_high", "double"), ("face_value", "double"), ("lot_size", "bigint"),
    ("issue_size", "string"), ("issue_type", "string"), ("listing_at", "string"),
    ("categories", "string"), ("registrar", "string"),
    *[(name, "double") for name, _, _ in PIVOT_COLUMNS],
)

# Return columns added by the listing enrichment.
RETURN_COLUMNS = (("day_close", "double"), ("week_close", "double"),
                  ("day_gain", "double"), ("week_gain", "double"))

ENRICHED_COLUMNS = WIDE_COLUMNS + RETURN_COLUMNS

# Column names and the header each one carries in the published CSV.
HEADERS = {
    "symbol": "Symbol", "company_name": "Company Name", "security_type": "Security Type",
    "ipo_year": "IPO Year", "ipo_start_date": "IPO Start Date", "ipo_end_date": "IPO End Date",
    "listing_date": "Listing Date", "issue_price": "Issue Price (₹)",
    "price_band_low": "Price Band Low (₹)", "price_band_high": "Price Band High (₹)",
    "face_value": "Face Value (₹)", "lot_size": "Lot Size (shares)", "issue_size": "Issue Size",
    "issue_type": "Issue Type", "listing_at": "Listing At", "categories": "Categories",
    "registrar": "Registrar",
    "qib_subscription": "QIB Subscription (x)", "nii_subscription": "NII Subscription (x)",
    "rii_subscription": "RII Subscription (x)", "employee_subscription": "Employee Subscription (x)",
    "total_subscription": "Total Subscription (x)",
    "qib_shares_offered": "QIB Shares Offered", "nii_shares_offered": "NII Shares Offered",
    "rii_shares_offered": "RII Shares Offered", "total_shares_offered": "Total Shares Offered",
    "qib_shares_bid": "QIB Shares Bid For", "nii_shares_bid": "NII Shares Bid For",
    "rii_shares_bid": "RII Shares Bid For", "total_shares_bid": "Total Shares Bid For",
    "day_close": "Listing Day Close (₹)", "week_close": "Listing Week Close (₹)",
    "day_gain": "Listing Day Gain (%)", "week_gain": "Listing Week Gain (%)",
}


def clean_issues(details: DataFrame) -> DataFrame:
    """Typed issue columns of the wide table from issues with attributes.

    Text loses the exact sentinels ``-``, ``''`` and ``nan``; dates, prices,
    the price band and the lot size are parsed. ``join_symbol`` keeps the raw
    symbol for the subscription join.
    """
    s = null_sentinel
    return details.select(
        F.col("symbol").alias("join_symbol"),
        s(F.col("symbol")).alias("symbol"),
        s(F.col("company_name")).alias("company_name"),
        s(F.col("security_type")).alias("security_type"),
        F.year("start_date").cast("int").alias("ipo_year"),
        F.col("start_date").alias("ipo_start_date"),
        parse_date(s(F.col("ipo_end_date"))).alias("ipo_end_date"),
        parse_date(s(F.col("listing_date"))).alias("listing_date"),
        first_number(F.col("issue_price")).alias("issue_price"),
        first_number(F.col("price_range")).alias("price_band_low"),
        last_number(F.col("price_range")).alias("price_band_high"),
        first_number(F.col("face_value")).alias("face_value"),
        first_digits(F.col("lot_size")).alias("lot_size"),
        *[s(F.col(c)).alias(c) for c in ("issue_size", "issue_type", "listing_at", "categories", "registrar")],
    )


def merge_issues_bids(issues: DataFrame, pivot: DataFrame) -> DataFrame:
    """Left join of the cleaned issues to the subscription pivot on symbol, in
    the published column order; issues without bids keep NULL measures."""
    joined = issues.join(pivot.withColumnRenamed("symbol", "join_symbol"), "join_symbol", "left")
    return joined.select(*[F.col(c).cast(t).alias(c) for c, t in WIDE_COLUMNS])


def with_return_columns(wide: DataFrame) -> DataFrame:
    """Add the four return columns as NULL when the table lacks them."""
    missing = {c: F.lit(None).cast(t) for c, t in RETURN_COLUMNS if c not in wide.columns}
    return wide.withColumns(missing) if missing else wide


def order_wide(wide: DataFrame) -> DataFrame:
    """Published order: IPO year ascending with NULLs last, then start date and symbol."""
    return wide.orderBy(F.asc_nulls_last("ipo_year"), F.asc_nulls_last("ipo_start_date"),
                        F.asc_nulls_last("symbol"))


def column_completeness(wide: DataFrame) -> DataFrame:
    """Non-null count of every column against the row count, in one aggregate."""
    cols = wide.columns
    counts = wide.agg(F.count(F.lit(1)).alias("__total"),
                      *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"))
        for i, c in enumerate(cols)
    ])).alias("s")
    return counts.select(stack, "__total").select(
        "s.column_name", F.col("s.non_null").cast("long").alias("non_null"),
        F.col("__total").cast("long").alias("total"),
    )
