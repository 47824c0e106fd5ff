"""Issue ingestion: deduplicated issue records, their detail payloads and attributes.

Shuffles: one aggregate on (symbol, start_date) for the issue winners, one
aggregate on symbol for the detail winners, and one join on symbol. The
issueInfo pivot works inside each payload row with higher-order functions, so
it needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import request_series
from ..functions.dates import parse_date
from ..functions.text import strip_quotes, strip_ws
from ..sources.payloads import bid_items, issue_info_items
from ..functions.json import as_struct

# First issue start year kept by the ingest.
FIRST_YEAR = 2016

# issueInfo titles (after outer white space is stripped) and the attribute
# column each one fills.
ISSUE_INFO_TITLES = {
    "Issue Period": "issue_period",
    "Issue Type": "issue_type",
    "Issue Size": "issue_size",
    "Issue Size (in Crores)": "issue_size",
    "Price Range": "detail_price_range",
    "Discount": "discount",
    "Face Value": "face_value",
    "Lot Size": "lot_size",
    "Fresh Issue Size": "fresh_issue_size",
    "Fresh Issue Size (in Crores)": "fresh_issue_size",
    "OFS Issue Size": "ofs_issue_size",
    "OFS Issue Size (in Crores)": "ofs_issue_size",
    "Total Issue Size": "total_issue_size",
    "Total Issue Size (in Crores)": "total_issue_size",
    "Listing At": "listing_at",
    "Categories applicable": "categories",
    "Sub-Categories applicable for UPI": "upi_sub_categories",
    "Name of the Registrar": "registrar",
}

# Attribute columns in output order.
ATTRIBUTE_COLUMNS = (
    "issue_period", "issue_type", "issue_size", "detail_price_range", "discount", "face_value",
    "lot_size", "fresh_issue_size", "ofs_issue_size", "total_issue_size", "listing_at",
    "categories", "upi_sub_categories", "registrar",
)

# Raw text columns of an issue record.
ISSUE_TEXT_COLUMNS = (
    "company_name", "security_type", "ipo_start_date", "ipo_end_date", "price_range",
    "issue_price", "listing_date",
)


def latest_issues(records: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """One row per (symbol, start_date) for issues starting in ``first_year`` or later.

    Among records of one key the one fetched last wins, then the larger
    payload_id, then the larger position. A ``max_by`` aggregate combines
    map-side, so a symbol listed on many pages costs one row per partition.
    """
    start = parse_date(F.col("ipo_start_date"))
    kept = records.withColumn("start_date", start).filter(
        F.col("start_date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))
    )
    rec = F.struct(*ISSUE_TEXT_COLUMNS, "payload_id", "position")
    order = F.struct("fetched_at", "payload_id", "position")
    return (
        kept.groupBy("symbol", "start_date")
        .agg(F.max_by(rec, order).alias("r"))
        .select("symbol", "start_date", *[F.col(f"r.{c}").alias(c) for c in ISSUE_TEXT_COLUMNS],
                F.col("r.payload_id").alias("payload_id"), F.col("r.position").alias("position"))
    )


def issue_attributes(doc) -> F.Column:
    """The 14 attribute values of one detail document as a struct.

    Titles are stripped and mapped; per column the first mapped item wins,
    even when its value is empty. Values lose outer white space, then all
    leading and trailing double quotes; a NULL value counts as empty. Each item
    is mapped and cleaned once, and each column then looks up its first item.
    """
    title_map = F.create_map(*[F.lit(x) for kv in ISSUE_INFO_TITLES.items() for x in kv])
    pairs = F.filter(
        F.transform(issue_info_items(doc), lambda x: as_struct(x, "title string, value string")),
        lambda p: p.isNotNull(),
    )

    def looked_up(items):
        columns = F.transform(
            items, lambda p: F.try_element_at(title_map, strip_ws(F.coalesce(p["title"], F.lit("")))))
        values = F.transform(items, lambda p: strip_quotes(strip_ws(F.coalesce(p["value"], F.lit("")))))
        return F.struct(columns.alias("columns"), values.alias("values"))

    def first_values(found):
        return F.struct(*[
            F.get(found["values"], (F.array_position(found["columns"], c) - 1).cast("int")).alias(c)
            for c in ATTRIBUTE_COLUMNS
        ])

    # A lambda binds its argument once, so 14 look-ups share the mapped items.
    by_column = F.transform(F.array(pairs), looked_up)
    return F.when(pairs.isNotNull(), F.get(F.transform(by_column, first_values), F.lit(0)))


def has_issue_info(doc) -> F.Column:
    """True when the document's issueInfo holds at least one object item."""
    items = F.filter(
        F.transform(issue_info_items(doc), lambda x: as_struct(x, "title string, value string")),
        lambda p: p.isNotNull(),
    )
    return F.coalesce(F.size(items) > 0, F.lit(False))


def pivot_issue_info(detail_docs: DataFrame) -> DataFrame:
    """One row per detail document with at least one issueInfo item: its 14
    attribute columns (see :func:`issue_attributes`)."""
    return (
        detail_docs.filter(has_issue_info(F.col("doc")))
        .select(F.col("fetch_id").cast("long").alias("fetch_id"), issue_attributes(F.col("doc")).alias("a"))
        .select("fetch_id", *[f"a.{c}" for c in ATTRIBUTE_COLUMNS])
    )


def staged_details(validated_details: DataFrame) -> DataFrame:
    """Detail payloads parsed once: status, ``doc_kind``, the body only when
    rejected, and for ok objects the 14 ``attrs``, ``has_info`` and ``bids``."""
    obj = (F.col("status") == "ok") & (F.col("doc_kind") == "object")
    keep = [c for c in validated_details.columns if c not in ("body", "doc", "doc_kind", "status")]
    return validated_details.select(
        *keep, "status", "doc_kind",
        F.when(F.col("status") != "ok", F.col("body")).alias("body"),
        F.when(obj, issue_attributes(F.col("doc"))).alias("attrs"),
        F.when(obj, has_issue_info(F.col("doc"))).alias("has_info"),
        F.when(obj, bid_items(F.col("doc"))).alias("bids"),
    )


def detail_summaries(staged: DataFrame) -> DataFrame:
    """Per symbol: the number of detail fetches (any series or state) and the
    winning valid payload of each series, latest fetch first, then larger id.

    ``staged`` holds every detail payload row (:func:`staged_details`); a
    payload is valid when it is an ok JSON object. One aggregate computes
    everything, and each winner carries its attributes and bid items, so later
    steps need no join back to the payload table.
    """
    valid = (F.col("status") == "ok") & (F.col("doc_kind") == "object")
    payload = F.struct(
        F.col("fetch_id").cast("long").alias("fetch_id"),
        F.col("series").alias("series"),
        F.col("attrs").alias("attrs"),
        F.col("bids").alias("bids"),
    )
    order = F.struct("fetched_at", "fetch_id")

    def winner(series):
        pick = valid & (F.col("series") == series)
        return F.max_by(F.when(pick, payload), F.when(pick, order))

    return staged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("attempts"),
        winner("EQ").alias("eq"),
        winner("SM").alias("sm"),
    )


def attach_details(issues: DataFrame, summaries: DataFrame) -> DataFrame:
    """Issues joined to the payload of their preferred series, else the other one.

    The preferred series is SM when the security type is exactly SME, else EQ.
    Issues with neither keep ``used`` NULL; :func:`with_details` drops them and
    :func:`failed_issues` lists them.
    """
    preferred = request_series(F.col("security_type"))
    used = F.when(preferred == "SM", F.coalesce("sm", "eq")).otherwise(F.coalesce("eq", "sm"))
    return (
        issues.join(summaries, "symbol", "left")
        .withColumn("preferred_series", preferred)
        .withColumn("used", used)
        .withColumn("attempts", F.coalesce("attempts", F.lit(0)).cast("long"))
        .drop("eq", "sm")
    )


def with_details(attached: DataFrame) -> DataFrame:
    """Issues that have a detail payload, with ``series_used``, ``fetch_id``,
    the 14 attributes and the payload's ``bids`` array."""
    return attached.filter(F.col("used").isNotNull()).select(
        "symbol", "start_date", *ISSUE_TEXT_COLUMNS,
        F.col("used.series").alias("series_used"),
        F.col("used.fetch_id").alias("fetch_id"),
        *[F.col(f"used.attrs.{c}").alias(c) for c in ATTRIBUTE_COLUMNS],
        F.col("used.bids").alias("bids"),
    )


def failed_issues(attached: DataFrame) -> DataFrame:
    """Issues with no valid detail payload in either series, to be refetched."""
    return attached.filter(F.col("used").isNull()).select(
        "symbol", "start_date", "company_name", "preferred_series", "attempts"
    )


def used_bids(details: DataFrame) -> DataFrame:
    """Bid items of the distinct payloads used by the issues, one row per item."""
    return (
        details.select("fetch_id", "symbol", "series_used", "bids")
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", "symbol", F.col("series_used").alias("series"), F.explode("bids").alias("b"))
        .select("fetch_id", F.col("b.seq").cast("int").alias("seq"), "symbol", "series",
                "b.category", "b.shares_offered", "b.shares_bid", "b.subscription")
    )


def issue_bids(details: DataFrame) -> DataFrame:
    """Staging bid rows: each used payload's items with the issue's company name."""
    return details.select(
        "symbol", "start_date", "company_name", "fetch_id", F.col("series_used").alias("series"), F.explode("bids").alias("b")
    ).select("symbol", "start_date", "company_name", "fetch_id", "series", F.col("b.seq").cast("int").alias("seq"),
             "b.category", "b.shares_offered", "b.shares_bid", "b.subscription")
