"""Categorical derivations: bid categories, market segments and price buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Main investor categories of a bid table, in the order subscriptions are published.
MAIN_BID_CATEGORIES = ("QIB", "NII", "RII", "Employee", "Total")

# Security types that count as equity issues.
EQUITY_TYPES = ("EQ", "BE", "SM", "SME")

# Issue-price buckets: right-closed upper edges and their labels; above the
# last edge is the open-ended top bucket.
PRICE_BUCKET_EDGES = (50, 100, 200, 500, 1000, 2500)
PRICE_BUCKET_LABELS = ("₹0-50", "₹50-100", "₹100-200", "₹200-500", "₹500-1000", "₹1000-2500", "₹2500+")


def bid_category(col: Column) -> Column:
    """Map a free-text bid category to Total, QIB, NII, RII, Employee, Other or NULL.

    Rules are tried in order on the lower-cased text and the first match wins.
    Sub-categories (foreign or mutual-fund QIBs, bid-amount NII bands) give NULL.
    """
    t = F.lower(col)

    def has(*words):
        cond = F.lit(False)
        for w in words:
            cond = cond | t.contains(w)
        return cond

    return (
        F.when(col.isNull(), F.lit("Other"))
        .when(has("total"), F.lit("Total"))
        .when(has("qualified institutional", "qib"),
              F.when(has("foreign", "domestic", "mutual", "others", "insurance"), F.lit(None))
              .otherwise(F.lit("QIB")))
        .when(has("non institutional", "nii"),
              F.when(has("more than", "less than"), F.lit(None)).otherwise(F.lit("NII")))
        .when(has("retail", "rii"), F.lit("RII"))
        .when(has("employee"), F.lit("Employee"))
        .otherwise(F.lit(None))
        .cast("string")
    )


def request_series(security_type: Column) -> Column:
    """Series used for exchange requests: SM for SME issues, EQ otherwise."""
    return F.when(security_type == "SME", F.lit("SM")).otherwise(F.lit("EQ"))


def board(security_type: Column) -> Column:
    """Analysis board: ``Mainboard (EQ)`` for EQ, ``SME`` for BE, SM and SME."""
    return (
        F.when(security_type == "EQ", F.lit("Mainboard (EQ)"))
        .when(security_type.isin("BE", "SM", "SME"), F.lit("SME"))
        .otherwise(F.lit(None).cast("string"))
    )


def is_sme(security_type: Column) -> Column:
    """Model flag: 1 for SM and SME, else 0."""
    return F.when(security_type.isin("SM", "SME"), F.lit(1)).otherwise(F.lit(0))


def price_bucket_order(price: Column) -> Column:
    """1-based right-closed issue-price bucket; NULL for prices <= 0 or NULL."""
    expr = F.when(price > F.lit(PRICE_BUCKET_EDGES[-1]), F.lit(len(PRICE_BUCKET_EDGES) + 1))
    for i in range(len(PRICE_BUCKET_EDGES) - 1, -1, -1):
        expr = F.when((price > 0) & (price <= F.lit(PRICE_BUCKET_EDGES[i])), F.lit(i + 1)).otherwise(expr)
    return F.when(price > 0, expr)


def price_bucket_label(order: Column) -> Column:
    """Label of a bucket number from :func:`price_bucket_order`."""
    labels = F.array(*[F.lit(x) for x in PRICE_BUCKET_LABELS])
    return F.when(order.between(1, len(PRICE_BUCKET_LABELS)), F.element_at(labels, order))
