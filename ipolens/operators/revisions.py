"""What the exchange's list said about each issue, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.numbers import first_number, last_number
from .issues import FIRST_YEAR

# What makes a revision, in the order in which changes are named.
TRACKED = ("company_name", "security_type", "end_date", "listing_date", "issue_price", "price_band_low", "price_band_high")
ISSUE = ("symbol", "start_date")


def changed_only(fetched: DataFrame, *block) -> DataFrame:
    """Rows that say something else than the one before them of their issue (and block), which they get as ``before``."""
    order = Window.partitionBy(*ISSUE, *block).orderBy("fetched_at")
    rows = fetched.withColumn("before", F.lag("said").over(order))
    return rows.filter(F.col("before").isNull() | ~F.col("said").eqNullSafe(F.col("before")))


def issue_revisions(records: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """One row per issue and version of what the list said about it.

    Takes the records of all list pages, in any order. Successive fetches that
    agree once dates and prices are parsed are one version; values that return
    are a new one. ``changed`` names what differs from the version before.

    An issue that is fetched all the time is first reduced to its changes within
    each day, so that few rows of it meet in one task.
    """
    start = parse_date(F.col("ipo_start_date"))
    rows = records.withColumn("start_date", start).filter(F.year("start_date") >= first_year)
    said = F.struct(
        "company_name", "security_type", parse_date(F.col("ipo_end_date")).alias("end_date"),
        parse_date(F.col("listing_date")).alias("listing_date"), first_number(F.col("issue_price")).alias("issue_price"),
        first_number(F.col("price_range")).alias("price_band_low"), last_number(F.col("price_range")).alias("price_band_high"))
    fetched = rows.withColumn("said", said).groupBy(*ISSUE, "fetched_at").agg(
        F.max_by("said", F.struct("payload_id", "position")).alias("said"))
    changes = changed_only(changed_only(fetched, F.to_date("fetched_at")).drop("before"))
    order = Window.partitionBy(*ISSUE).orderBy("fetched_at")
    differs = [F.when(~F.col(f"said.{name}").eqNullSafe(F.col(f"before.{name}")), name) for name in TRACKED]
    return changes.select(
        *ISSUE, F.row_number().over(order).alias("version"), "said.*", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        F.when(F.col("before").isNotNull(), F.concat_ws(",", *differs)).alias("changed"))
