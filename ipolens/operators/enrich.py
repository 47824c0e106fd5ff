"""Listing returns: pending issues, price windows, candidate payloads, closes and gains.

Every price payload holds one symbol's daily history for one requested window.
Its window bars, day close and fifth-bar close are computed inside the row
with array functions, so no step collects bars across rows. Choosing the
payload that decides an issue's returns is a handful of ``min_by``/``max_by``
aggregates per (symbol, window), which combine map-side: a symbol that is
re-polled thousands of times still sends one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.categories import request_series
from ..functions.dates import request_date
from .wide import ENRICHED_COLUMNS, RETURN_COLUMNS, with_return_columns

# Calendar days after the listing date covered by a price request.
WINDOW_DAYS = 15
# The bar whose close is the first-week close (or the last bar if fewer).
WEEK_BAR = 5
# Parts that the payloads of one price window are dealt into before a join.
KEY_PARTS = 32


def pending_enrichment(wide: DataFrame) -> DataFrame:
    """Rows that need listing returns: a listing date and an issue price but no day gain."""
    return with_return_columns(wide).filter(
        F.col("listing_date").isNotNull() & F.col("issue_price").isNotNull() & F.col("day_gain").isNull()
    )


def with_price_window(df: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Add the preferred ``series`` and the price window from the listing date,
    as dates and as the ``dd-MM-yyyy`` text that price requests carry."""
    end = F.date_add("listing_date", days)
    return df.withColumns({
        "series": request_series(F.col("security_type")),
        "window_start": F.col("listing_date"),
        "window_end": end,
        "from_text": request_date(F.col("listing_date")),
        "to_text": request_date(end),
    })


def price_windows(pending: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Symbol, preferred series and price window of each pending row."""
    return with_price_window(pending, days).select(
        "symbol", "ipo_start_date", "series", "window_start", "window_end", "from_text", "to_text"
    )


def window_bars(bars: Column, from_date: Column, days: int = WINDOW_DAYS) -> Column:
    """The bars of a payload inside its window, ordered by trade date, then position.

    The window starts at the payload's ``from_date`` (``dd-MM-yyyy``) and ends
    ``days`` later, both included; bars without a date never belong.
    """
    start = F.try_to_date(from_date, "dd-MM-yyyy")
    end = F.date_add(start, days)
    inside = F.filter(bars, lambda b: (b["trade_date"] >= start) & (b["trade_date"] <= end))
    return F.array_sort(inside)


def payload_closes(price_docs: DataFrame, days: int = WINDOW_DAYS, nth: int = WEEK_BAR) -> DataFrame:
    """Per valid price payload: ``n_bars`` in its window, the first bar's close
    and the ``nth`` bar's close (or the last bar's when there are fewer).

    A NULL close keeps its position, so the day close may be NULL.
    """
    wb = F.col("_wb")
    n = F.size(wb)
    return (
        price_docs.withColumn("_wb", window_bars(F.col("bars"), F.col("from_date"), days))
        .select(
            F.col("fetch_id").cast("long").alias("fetch_id"), "symbol", "series", "from_date",
            n.cast("int").alias("n_bars"),
            F.when(n > 0, F.element_at(wb, 1)["close"]).alias("day_close"),
            F.when(n > 0, F.element_at(wb, F.least(n, F.lit(nth)))["close"]).alias("week_close"),
        )
    )


def _earliest(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).when(a["fetch_id"] <= b["fetch_id"], a).otherwise(b)


def _latest(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).when(a["fetch_id"] >= b["fetch_id"], a).otherwise(b)


def empty_sm_answers(closes: DataFrame) -> DataFrame:
    """Per (symbol, from_date): the first valid SM payload without window bars."""
    return (
        closes.filter((F.col("series") == "SM") & (F.col("n_bars") == 0))
        .groupBy("symbol", "from_date")
        .agg(F.min("fetch_id").alias("first_empty_sm"))
    )


def window_choices(closes: DataFrame, earlier_empty: DataFrame | None = None) -> DataFrame:
    """Per (symbol, from_date): the first candidate with a day close and the
    last candidate, for each way a row may use the payloads.

    Candidates are payloads with at least one window bar. An SME issue may use
    EQ payloads only when they were fetched after an SM answer without window
    bars; ``eqx_*`` holds those. Each choice is a struct of fetch_id, series,
    day_close, week_close and n_bars. ``earlier_empty`` adds empty SM answers
    seen before (as from :func:`empty_sm_answers`), for incremental runs.
    """
    empty_sm = empty_sm_answers(closes)
    if earlier_empty is not None:
        empty_sm = empty_sm.unionByName(earlier_empty).groupBy("symbol", "from_date").agg(
            F.min("first_empty_sm").alias("first_empty_sm"))
    key = ["symbol", "from_date"]
    cands = closes.filter(F.col("n_bars") > 0)
    payload = F.struct("fetch_id", "series", "day_close", "week_close", "n_bars")
    good = F.col("day_close").isNotNull()
    eq, sm = F.col("series") == "EQ", F.col("series") == "SM"

    def first(cond):
        return F.min_by(F.when(cond, payload), F.when(cond, F.col("fetch_id")))

    def last(cond):
        return F.max_by(F.when(cond, payload), F.when(cond, F.col("fetch_id")))

    plain = cands.groupBy(*key).agg(
        first(eq & good).alias("eq_good"), last(eq).alias("eq_last"),
        first(sm & good).alias("sm_good"), last(sm).alias("sm_last"))
    # Only windows with an empty SM answer need its time; the payloads of a
    # re-polled one are dealt out by their id, each part chooses, then the parts do.
    dealt = empty_sm.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    parts = (
        cands.filter(eq).withColumn("part", F.pmod("fetch_id", F.lit(KEY_PARTS)).cast("int"))
        .join(dealt, [*key, "part"]).filter(F.col("fetch_id") > F.col("first_empty_sm"))
        .groupBy(*key, "part").agg(first(good).alias("good"), last(F.lit(True)).alias("last"))
    )
    after_empty = parts.groupBy(*key).agg(
        F.min_by("good", F.col("good.fetch_id")).alias("eqx_good"),
        F.max_by("last", F.col("last.fetch_id")).alias("eqx_last"))
    return plain.join(after_empty, key, "left")


PAYLOAD = "struct<fetch_id:bigint,series:string,day_close:double,week_close:double,n_bars:int>"
# Per (symbol, from_date), what has been chosen from the payloads seen so far.
CHOICES = {"first_empty_sm": "bigint"} | {
    f"{kind}_{which}": PAYLOAD for kind in ("eq", "sm", "eqx") for which in ("good", "last")}


def updated_choices(closes: DataFrame, before: DataFrame) -> DataFrame:
    """The choices of every window that ``closes`` has payloads for, given those ``before``.

    Payloads must arrive in the order of their ids: then the first one with a
    day close stays the first, and whether an EQ payload follows an empty SM
    answer is known when it arrives.
    """
    key = ["symbol", "from_date"]
    old = before.join(closes.select(*key).distinct(), key, "left_semi")
    empty = old.select(*key, "first_empty_sm").filter("first_empty_sm is not null")
    new = window_choices(closes, empty)
    both = (new.join(empty_sm_answers(closes), key, "full").select(*key, *[F.col(c).cast(t).alias(c) for c, t in CHOICES.items()])
            .unionByName(old.select(*key, *CHOICES)))
    earliest = {c: F.min_by(c, F.col(f"{c}.fetch_id")) for c in CHOICES if c.endswith("good")}
    latest = {c: F.max_by(c, F.col(f"{c}.fetch_id")) for c in CHOICES if c.endswith("last")}
    return both.groupBy(*key).agg(*[choice.alias(c) for c, choice in (
        {"first_empty_sm": F.min("first_empty_sm")} | earliest | latest).items()])


def chosen_payload(series: Column, issue_price: Column) -> Column:
    """The deciding payload of a row joined to its :func:`window_choices`.

    In fetch order, the first usable candidate that yields a day gain decides,
    else the last usable one. EQ rows use EQ candidates; SM rows use SM
    candidates and the ``eqx`` EQ ones. A zero issue price yields no gain.
    """
    is_sm = series == "SM"
    first_good = F.when(is_sm, _earliest(F.col("sm_good"), F.col("eqx_good"))).otherwise(F.col("eq_good"))
    last = F.when(is_sm, _latest(F.col("sm_last"), F.col("eqx_last"))).otherwise(F.col("eq_last"))
    return F.when((issue_price != 0) & first_good.isNotNull(), first_good).otherwise(last)


def gain(close: Column, issue_price: Column) -> Column:
    """``(close - issue_price) / issue_price * 100``; NULL for a NULL close or a zero price."""
    return F.when(issue_price != 0, (close - issue_price) / issue_price * F.lit(100.0))


def decide_listing(wide: DataFrame, choices: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows of ``wide`` with ``pending`` and the deciding payload ``chosen``.

    One left join on (symbol, window start text) brings each row its window's
    candidate choices; rows that are not pending get no choice.
    """
    rows = with_price_window(with_return_columns(wide), days).withColumn(
        "pending",
        F.col("listing_date").isNotNull() & F.col("issue_price").isNotNull() & F.col("day_gain").isNull(),
    )
    c = choices.withColumnRenamed("symbol", "_c_symbol").withColumnRenamed("from_date", "_c_from")
    joined = rows.join(
        c, (rows["symbol"] == c["_c_symbol"]) & (rows["from_text"] == c["_c_from"]) & rows["pending"], "left"
    )
    return joined.withColumn(
        "chosen", F.when(F.col("pending"), chosen_payload(F.col("series"), F.col("issue_price")))
    )


def apply_gains(decided: DataFrame) -> DataFrame:
    """Upsert the chosen closes and gains into the wide table.

    Finished rows (with a day gain) and rows without a usable candidate keep
    their values; others take the deciding payload's closes and gains.
    """
    ch = F.col("chosen")
    update = F.col("pending") & ch.isNotNull()
    new = {
        "day_close": ch["day_close"],
        "week_close": ch["week_close"],
        "day_gain": gain(ch["day_close"], F.col("issue_price")),
        "week_gain": gain(ch["week_close"], F.col("issue_price")),
    }
    out = decided.withColumns({c: F.when(update, new[c]).otherwise(F.col(c)) for c, _ in RETURN_COLUMNS})
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in ENRICHED_COLUMNS])


def enrich_listing_gains(wide: DataFrame, closes: DataFrame, days: int = WINDOW_DAYS,
                         earlier_empty: DataFrame | None = None) -> DataFrame:
    """The wide table with listing-day and first-week closes and gains filled in."""
    return apply_gains(decide_listing(wide, window_choices(closes, earlier_empty), days))


def prefer_series(decided: DataFrame) -> DataFrame:
    """Per pending row with a usable candidate: the deciding payload and its series."""
    return decided.filter(F.col("pending") & F.col("chosen").isNotNull()).select(
        "symbol", "ipo_start_date", F.col("chosen.fetch_id").alias("fetch_id"),
        F.col("chosen.series").alias("series_used"),
    )


def listing_closes(decided: DataFrame) -> DataFrame:
    """Day close, fifth-bar close and bar count of each deciding payload."""
    return decided.filter(F.col("pending") & F.col("chosen").isNotNull()).select(
        "symbol", "ipo_start_date", F.col("chosen.day_close").alias("day_close"),
        F.col("chosen.week_close").alias("week_close"), F.col("chosen.n_bars").cast("int").alias("n_bars"),
    )


def listing_gains(decided: DataFrame) -> DataFrame:
    """Listing-day and first-week gains in percent of each decided row."""
    ch = F.col("chosen")
    return decided.filter(F.col("pending") & ch.isNotNull()).select(
        "symbol", "ipo_start_date",
        gain(ch["day_close"], F.col("issue_price")).alias("day_gain"),
        gain(ch["week_close"], F.col("issue_price")).alias("week_gain"),
    )


def listing_bars(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """Each pending row's window joined to the bars of payloads requested for it.

    A bar belongs when its payload's symbol and from_date match the row's
    symbol and window start text and its trade date lies in the window.
    """
    b = bars.withColumnRenamed("symbol", "_b_symbol").withColumnRenamed("series", "bar_series")
    cond = (
        (windows["symbol"] == b["_b_symbol"]) & (windows["from_text"] == b["from_date"])
        & b["trade_date"].between(windows["window_start"], windows["window_end"])
    )
    return windows.join(b, cond, "inner").select(
        "symbol", "ipo_start_date", "fetch_id", "seq", F.col("bar_series").alias("series"),
        "trade_date", "close",
    )
