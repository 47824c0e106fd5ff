"""Figures of a finished enriched table: by group, for applicants, and as known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import board, price_bucket_label, price_bucket_order
from ..functions.text import registrar_name
from .analytics import hit_rate
from .ordered import median_over

# Days before its start in which other listings make up an issue's market.
CLIMATE_DAYS = 90


def group_figures(listed: DataFrame) -> DataFrame:
    """Gains of listed issues as a whole and by year, month, type, board, price bucket and registrar.

    One row per ``grouping`` and ``value``. A row without a value is left out of
    that grouping alone. All groupings are computed together.
    """
    values = {
        "all": F.lit("all"), "year": F.col("ipo_year"), "month": F.month("ipo_start_date"), "security_type": F.col("security_type"),
        "board": board(F.col("security_type")), "price_bucket": price_bucket_label(price_bucket_order(F.col("issue_price"))),
        "registrar": registrar_name(F.col("registrar")),
    }
    rows = listed.select("gain", F.explode(F.array(*[
        F.struct(F.lit(name).alias("grouping"), value.cast("string").alias("value")) for name, value in values.items()])).alias("g")
    ).select("g.*", "gain").filter("value is not null")
    key = ["grouping", "value"]
    figures = rows.groupBy(*key).agg(F.count("*").alias("n"), F.avg("gain").alias("mean_gain"), hit_rate().alias("hit_rate"),
                                     F.max("gain").alias("best"), F.min("gain").alias("worst"))
    return figures.join(median_over(rows, "gain", key), key).select(
        *key, "n", "mean_gain", F.col("median").alias("median_gain"), "hit_rate", "best", "worst")


def application_payoff(listed: DataFrame) -> DataFrame:
    """What applying for one lot of every issue can be expected to earn, by year and board.

    The more often the retail part is subscribed, the less likely an application
    is allotted. Issues without a price, a lot size or a retail subscription
    above 0 are left out.
    """
    stake = F.col("lot_size") * F.col("issue_price")
    chance = F.least(1 / F.col("rii_subscription"), F.lit(1.0))
    rows = listed.filter("issue_price > 0 and lot_size > 0 and rii_subscription > 0").select(
        "ipo_year", board(F.col("security_type")).alias("board"), "gain", stake.alias("stake"), chance.alias("chance"))
    totals = rows.groupBy("ipo_year", "board").agg(
        F.count("*").alias("n"), F.avg("gain").alias("mean_gain"), F.avg("chance").alias("mean_chance"), F.sum("stake").alias("total_stake"),
        F.sum(F.col("stake") * F.col("gain") / 100 * F.col("chance")).alias("expected_profit"))
    return totals.withColumn("return_on_stake", 100 * F.col("expected_profit") / F.col("total_stake"))


def market_climate(issues: DataFrame, days: int = CLIMATE_DAYS) -> DataFrame:
    """For each issue, the equity listings of the ``days`` days before it opened.

    Counts them, with their mean gain and hit rate, for all boards and for the
    issue's own. Listings are added up by day; each day then counts for the
    ``days`` days after it, so the work grows with the calendar and not with
    pairs of issues. An issue that was itself listed before it opened doesn't
    count for itself.
    """
    own = issues.withColumns({"board": board(F.col("security_type")), "day": F.col("ipo_start_date")})
    listed = own.filter("board is not null and day_gain is not null and listing_date is not null")
    day = listed.groupBy("listing_date", "board").agg(
        F.count("*").alias("n"), F.sum("day_gain").alias("gains"), F.count(F.when(F.col("day_gain") > 0, 1)).alias("hits"))
    known = day.withColumn("day", F.explode(F.sequence(F.date_add("listing_date", 1), F.date_add("listing_date", days))))

    def totals(prefix: str, *keys: str) -> DataFrame:
        return known.groupBy("day", *keys).agg(*[F.sum(name).alias(f"{prefix}_{name}") for name in ("n", "gains", "hits")])

    itself = F.col("board").isNotNull() & F.col("day_gain").isNotNull() & F.datediff("ipo_start_date", "listing_date").between(1, days)
    joined = own.join(totals("all"), "day", "left").join(totals("board", "board"), ["day", "board"], "left")

    def rest(name: str, own_value) -> F.Column:
        return F.coalesce(name, F.lit(0)) - F.when(itself, own_value).otherwise(0)

    figures = []
    for prefix, n_name, mean_name, rate_name in (("all", "n_earlier", "mean_earlier_gain", "earlier_hit_rate"),
                                                 ("board", "n_board", "mean_board_gain", "board_hit_rate")):
        n = rest(f"{prefix}_n", F.lit(1)).cast("long")
        hits = rest(f"{prefix}_hits", F.when(F.col("day_gain") > 0, 1).otherwise(0))
        figures += [n.alias(n_name), F.when(n > 0, rest(f"{prefix}_gains", F.col("day_gain")) / n).alias(mean_name),
                    F.when(n > 0, 100.0 * hits / n).alias(rate_name)]
    return joined.select("row_id", "symbol", "ipo_start_date", *figures, "day_gain")
