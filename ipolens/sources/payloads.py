"""Landed payload tables and their parsers.

Each landed table holds raw responses: list pages of past issues, issue-detail
objects and daily price histories. Bodies are validated and parsed once into a
variant document (:func:`ipolens.functions.json.with_document`); the parsers
below flatten those documents with ``posexplode`` and typed variant casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.json import OK, as_array, as_struct, json_number_or_text, member, with_document
from ..functions.numbers import plain_decimal

# The landed tables and the column that identifies one fetch in each.
PAYLOAD_TABLES = {
    "list_payloads": "payload_id",
    "detail_payloads": "fetch_id",
    "price_payloads": "fetch_id",
}

# Raw text fields of an issue-list record and the names they get.
LIST_FIELDS = {
    "symbol": "symbol",
    "securityType": "security_type",
    "ipoStartDate": "ipo_start_date",
    "ipoEndDate": "ipo_end_date",
    "priceRange": "price_range",
    "issuePrice": "issue_price",
    "listingDate": "listing_date",
}

# Keys of a bid item, case-sensitive as the exchange spells them.
BID_FIELDS = {
    "category": "category",
    "noOfSharesOffered": "shares_offered",
    "noOfsharesBid": "shares_bid",
    "noOfTime": "subscription",
}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def validated(df: DataFrame) -> DataFrame:
    """The payload rows with ``status``, ``doc`` and ``doc_kind`` added."""
    return with_document(df, "body")


def validate_payloads(list_payloads: DataFrame, detail_payloads: DataFrame,
                      price_payloads: DataFrame) -> DataFrame:
    """Classify every landed payload as empty, markup, malformed or ok.

    One row per payload of the three tables: ``source`` (the table name),
    ``payload_id`` (its id column) and ``status``.
    """
    parts = []
    for name, df in (("list_payloads", list_payloads), ("detail_payloads", detail_payloads),
                     ("price_payloads", price_payloads)):
        id_col = PAYLOAD_TABLES[name]
        parts.append(
            validated(df.select(id_col, "body")).select(
                F.lit(name).alias("source"), F.col(id_col).cast("long").alias("payload_id"), "status"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_LIST_DDL = ", ".join(f"`{k}` string" for k in [*LIST_FIELDS, "companyName", "company"])


def list_records(doc):
    """Issue records of a list document as ``array<struct<position, symbol,
    company_name, ...>>``: object elements with a non-null, non-empty symbol,
    ``position`` being the 0-based index. The company name is ``companyName``,
    else ``company``, else the symbol."""
    items = F.transform(
        as_array(doc, "$"), lambda x, i: F.struct(i.alias("position"), as_struct(x, _LIST_DDL).alias("r"))
    )
    kept = F.filter(items, lambda e: e["r"]["symbol"].isNotNull() & (e["r"]["symbol"] != ""))
    return F.transform(
        kept,
        lambda e: F.struct(
            e["position"].alias("position"),
            e["r"]["symbol"].alias("symbol"),
            F.coalesce(e["r"]["companyName"], e["r"]["company"], e["r"]["symbol"]).alias("company_name"),
            *[e["r"][k].alias(v) for k, v in LIST_FIELDS.items() if k != "symbol"],
        ),
    )


def staged_lists(list_payloads: DataFrame) -> DataFrame:
    """List payloads parsed once: status, the body only when rejected, and the
    ``records`` array of ok JSON-array pages (empty otherwise)."""
    v = validated(list_payloads.select("payload_id", "fetched_at", "request", "body"))
    is_array = (F.col("status") == OK) & (F.col("doc_kind") == "array")
    return v.select(
        F.col("payload_id").cast("long").alias("payload_id"), "fetched_at", "request", "status",
        F.when(F.col("status") != OK, F.col("body")).alias("body"),
        F.when(is_array, list_records(F.col("doc"))).alias("records"),
    )


def records_of(staged: DataFrame) -> DataFrame:
    """One row per issue record of staged list payloads."""
    return staged.select("payload_id", "fetched_at", F.explode("records").alias("r")).select(
        "payload_id", F.col("r.position").cast("int").alias("position"), "r.symbol", "r.company_name",
        *[f"r.{v}" for k, v in LIST_FIELDS.items() if k != "symbol"], "fetched_at",
    )


def parse_issue_list(list_payloads: DataFrame) -> DataFrame:
    """One row per issue record of the ok JSON-array list pages, values as
    stored text (see :func:`list_records`)."""
    return records_of(staged_lists(list_payloads))


def issue_info_items(doc):
    """The ``issueInfo`` items of a detail document as ``array<variant>``.

    The items are the ``dataList`` member when ``issueInfo`` is an object that
    has one, else its ``data`` member when it has that, else ``issueInfo``
    itself when it is an array; any other shape gives NULL.
    """
    info = member(doc, "$.issueInfo")
    return (
        F.when(member(info, "$.dataList").isNotNull(), as_array(info, "$.dataList"))
        .when(member(info, "$.data").isNotNull(), as_array(info, "$.data"))
        .otherwise(as_array(info, "$"))
    )


def detail_documents(detail_payloads: DataFrame) -> DataFrame:
    """Detail payloads whose body is an ok JSON object, with the parsed ``doc``."""
    return validated(detail_payloads).filter((F.col("status") == OK) & (F.col("doc_kind") == "object"))


def parse_issue_info(detail_payloads: DataFrame) -> DataFrame:
    """Title and value pairs of ``issueInfo``: one row per object item, ``seq``
    its 0-based index; values as stored."""
    docs = detail_documents(detail_payloads.select("fetch_id", "body"))
    return (
        docs.select("fetch_id", F.posexplode(issue_info_items(F.col("doc"))).alias("seq", "item"))
        .select("fetch_id", F.col("seq").cast("int").alias("seq"),
                as_struct(F.col("item"), "title string, value string").alias("p"))
        .filter(F.col("p").isNotNull())
        .select(F.col("fetch_id").cast("long").alias("fetch_id"), "seq", "p.title", "p.value")
    )


def bid_items(doc):
    """``bidDetails`` items as structs with their 0-based ``seq``, dropping
    non-objects, header rows (category ``Category``) and empty categories."""
    ddl = ", ".join(f"`{k}` string" for k in BID_FIELDS)
    items = F.transform(
        as_array(doc, "$.bidDetails"),
        lambda x, i: F.struct(i.alias("seq"), as_struct(x, ddl).alias("b")),
    )
    kept = F.filter(
        items,
        lambda e: e["b"].isNotNull() & e["b"]["category"].isNotNull()
        & (e["b"]["category"] != "") & (e["b"]["category"] != "Category"),
    )
    return F.transform(
        kept,
        lambda e: F.struct(
            e["seq"].alias("seq"),
            *[e["b"][k].alias(v) for k, v in BID_FIELDS.items()],
        ),
    )


def parse_bids(detail_payloads: DataFrame) -> DataFrame:
    """One row per investor-category item of ``bidDetails`` of ok detail objects."""
    docs = detail_documents(detail_payloads.select("fetch_id", "symbol", "series", "body"))
    return (
        docs.select("fetch_id", "symbol", "series", F.explode(bid_items(F.col("doc"))).alias("b"))
        .select(F.col("fetch_id").cast("long").alias("fetch_id"), F.col("b.seq").cast("int").alias("seq"),
                "symbol", "series", *[f"b.{v}" for v in BID_FIELDS.values()])
    )


def _close_text(text):
    return plain_decimal(text, strip=False)


# Further figures of a daily bar, by the column each becomes.
PRICE_FIGURES = {
    "open": "CH_OPENING_PRICE", "high": "CH_TRADE_HIGH_PRICE", "low": "CH_TRADE_LOW_PRICE",
    "volume": "CH_TOT_TRADED_QTY", "turnover": "CH_TOT_TRADED_VAL",
}


def price_bars(doc, figures=None):
    """``data`` items of a price document as ``array<struct<trade_date, seq, close>>``.

    Non-object items are dropped. ``trade_date`` parses ``CH_TIMESTAMP``;
    ``close`` is ``CH_CLOSING_PRICE`` when it is a JSON number or plain
    decimal text (commas removed), else NULL. ``figures`` maps further columns
    to the keys they are read from, by the same rule. The field order makes
    ``array_sort`` order bars by date, then position.
    """
    figures = figures or {}
    wanted = ", ".join(f"{key} variant" for key in ["CH_CLOSING_PRICE", *figures.values()])
    items = F.transform(
        as_array(doc, "$.data"),
        lambda x, i: F.struct(
            i.alias("seq"),
            as_struct(x, f"CH_TIMESTAMP string, {wanted}").alias("b"),
        ),
    )
    kept = F.filter(items, lambda e: e["b"].isNotNull())
    return F.transform(
        kept,
        lambda e: F.struct(
            parse_date(e["b"]["CH_TIMESTAMP"]).alias("trade_date"),
            e["seq"].alias("seq"),
            json_number_or_text(e["b"]["CH_CLOSING_PRICE"], _close_text).alias("close"),
            *[json_number_or_text(e["b"][key], _close_text).alias(name) for name, key in figures.items()],
        ),
    )


def staged_prices(price_payloads: DataFrame, figures=None) -> DataFrame:
    """Price payloads parsed once: status, ``doc_kind``, the body only when
    rejected, and the ``bars`` array of ok objects (see :func:`price_bars`)."""
    v = validated(price_payloads)
    keep = [c for c in price_payloads.columns if c != "body"]
    return v.select(
        *keep, "status", "doc_kind",
        F.when(F.col("status") != OK, F.col("body")).alias("body"),
        F.when((F.col("status") == OK) & (F.col("doc_kind") == "object"), price_bars(F.col("doc"), figures)).alias("bars"),
    )


def price_documents(price_payloads: DataFrame) -> DataFrame:
    """Price payloads whose body is an ok JSON object, with their parsed ``bars``
    array; the body and document are dropped."""
    return (
        staged_prices(price_payloads)
        .filter((F.col("status") == OK) & (F.col("doc_kind") == "object"))
        .drop("body", "doc_kind", "status")
    )


def parse_price_history(price_payloads: DataFrame) -> DataFrame:
    """Daily bars: one row per object item of ``data`` in ok price objects,
    keeping items whose close is missing."""
    docs = price_documents(price_payloads.select("fetch_id", "symbol", "series", "from_date", "body"))
    return docs.select(
        F.col("fetch_id").cast("long").alias("fetch_id"), "symbol", "series", "from_date",
        F.explode("bars").alias("b"),
    ).select("fetch_id", F.col("b.seq").cast("int").alias("seq"), "symbol", "series", "from_date",
             F.col("b.trade_date").alias("trade_date"), F.col("b.close").alias("close"))
