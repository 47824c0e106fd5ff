"""Summaries of listing performance: the data behind every chart and the report.

Inputs are *listed* rows (equity issues with a listing-day gain, column
``gain``) or *equity* rows, as built by :mod:`ipolens.plans.pipeline`. Group
keys are few (years, months, boards, buckets), so aggregates combine map-side;
medians use the distributed exact quantiles of :mod:`.ordered`, which never
hold a whole group in one task. One-row statistics reach other rows as scalar
subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.categories import board, price_bucket_label, price_bucket_order
from ..functions.numbers import clip
from ..functions.text import registrar_name
from .ordered import median_over, quantiles, top_k

# The seven columns of the correlation matrix, in order.
CORRELATION_COLUMNS = ("issue_price", "qib_subscription", "nii_subscription", "rii_subscription",
                       "total_subscription", "day_gain", "week_gain")


def hit_rate(gain: Column | None = None) -> Column:
    """100 times the share of rows with a gain above zero (zero is not a hit)."""
    if gain is None:
        gain = F.col("gain")
    return F.avg(F.when(gain > 0, 1.0).otherwise(0.0)) * 100.0


def _with_medians(stats: DataFrame, rows: DataFrame, keys: list[str], value: str = "gain",
                  name: str = "median_gain") -> DataFrame:
    med = median_over(rows, value, keys).withColumnRenamed("median", name)
    return stats.join(med, keys, "left")


def overview(listed: DataFrame) -> DataFrame:
    """Count, mean, median, max and min gain and the shares of positive and
    negative listings, each double rounded half to even to two decimals."""
    med = median_over(listed, "gain")
    stats = listed.agg(
        F.count(F.lit(1)).alias("n"), F.avg("gain").alias("mean_gain"),
        F.max("gain").alias("max_gain"), F.min("gain").alias("min_gain"),
        hit_rate().alias("pct_positive"),
        (F.avg(F.when(F.col("gain") < 0, 1.0).otherwise(0.0)) * 100.0).alias("pct_negative"),
    )
    def r(c):
        return F.bround(c, 2)

    median = F.when(F.col("n") > 0, med.select("median").scalar())
    return stats.select(
        F.col("n").cast("long").alias("n"), r(F.col("mean_gain")).alias("mean_gain"),
        r(median).alias("median_gain"), r(F.col("max_gain")).alias("max_gain"),
        r(F.col("min_gain")).alias("min_gain"), r(F.col("pct_positive")).alias("pct_positive"),
        r(F.col("pct_negative")).alias("pct_negative"),
    )


def extremes(listed: DataFrame) -> DataFrame:
    """Best and worst listing by gain; ties go to the smaller (ipo_start_date, symbol)."""
    rec = F.struct("symbol", "company_name", "ipo_year", "gain")
    g = listed.filter(F.col("gain").isNotNull())
    both = g.agg(
        F.min_by(rec, F.struct((-F.col("gain")).alias("g"), "ipo_start_date", "symbol")).alias("best"),
        F.min_by(rec, F.struct("gain", "ipo_start_date", "symbol")).alias("worst"),
    )
    rows = F.explode(F.array(
        F.struct(F.lit("best").alias("kind"), F.col("best").alias("r")),
        F.struct(F.lit("worst").alias("kind"), F.col("worst").alias("r")),
    )).alias("x")
    return both.select(rows).filter(F.col("x.r").isNotNull()).select(
        "x.kind", "x.r.symbol", "x.r.company_name", F.col("x.r.ipo_year").cast("int").alias("ipo_year"),
        F.col("x.r.gain").alias("gain"),
    )


def volume_by_year(equity: DataFrame) -> DataFrame:
    """Equity IPOs per start year, with or without a gain."""
    return (equity.filter(F.col("ipo_year").isNotNull()).groupBy("ipo_year")
            .agg(F.count(F.lit(1)).alias("n")))


def _binned(values: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram of column ``v`` spanning its min and max.

    The span and the median are one-row statistics, fetched first and used as
    literals; the counting pass is a map-side-combined aggregate on the bin.
    """
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, n long, median double"
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], schema)
    med = median_over(values, "v").first()["median"]
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    lo_c, w_c = F.lit(lo), F.lit(w)

    def lower_of(i):
        return lo_c + i * w_c

    # The first guess is corrected against the bin edges as defined, so
    # floating-point rounding never moves a value across an edge.
    g = F.col("g")
    fixed = (F.when(F.col("v") < lower_of(g), g - 1)
             .when(F.col("v") >= lower_of(g + 1), g + 1)
             .otherwise(g))
    counts = (
        values.filter(F.col("v").isNotNull())
        .withColumn("g", F.floor((F.col("v") - lo_c) / w_c).cast("int"))
        .withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin", lower_of(F.col("bin")).alias("lower"), lower_of(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.lit(med).cast("double").alias("median"),
    )


def gain_histogram_clipped(listed: DataFrame, bins: int = 60, lower: float = -100.0,
                           upper: float = 300.0) -> DataFrame:
    """Histogram of gains clipped into ``[lower, upper]``, with their median."""
    return _binned(listed.select(clip(F.col("gain"), lower, upper).alias("v")), bins)


def gain_histogram_window(listed: DataFrame, bins: int = 40, lower: float = -50.0,
                          upper: float = 150.0) -> DataFrame:
    """Histogram of the gains within ``[lower, upper]`` (others dropped), with their median."""
    kept = listed.filter(F.col("gain").between(lower, upper))
    return _binned(kept.select(F.col("gain").alias("v")), bins)


def _box_fences(kept: DataFrame) -> DataFrame:
    q = quantiles(kept, ["ipo_year"], "gain", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "lo_fence": F.col("q1") - 1.5 * F.col("iqr"),
        "hi_fence": F.col("q3") + 1.5 * F.col("iqr"),
    })


def _box_rows(listed: DataFrame, lower: float, upper: float) -> DataFrame:
    return listed.filter(F.col("gain").between(lower, upper) & F.col("ipo_year").isNotNull())


def gain_box_stats(listed: DataFrame, lower: float = -100.0, upper: float = 200.0) -> DataFrame:
    """Per year, on gains within ``[lower, upper]``: quartiles, IQR, whiskers
    (furthest gains within 1.5 IQR of the quartiles) and the outlier count."""
    kept = _box_rows(listed, lower, upper)
    fences = _box_fences(kept)
    g = F.col("gain")
    inside = g.between(F.col("lo_fence"), F.col("hi_fence"))
    per_year = kept.join(fences, "ipo_year").groupBy("ipo_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(g >= F.col("lo_fence"), g)).alias("lower_whisker"),
        F.max(F.when(g <= F.col("hi_fence"), g)).alias("upper_whisker"),
        F.count(F.when(~inside, 1)).alias("n_outliers"),
    )
    return per_year.join(fences, "ipo_year").select(
        F.col("ipo_year").cast("int").alias("ipo_year"), F.col("n").cast("long").alias("n"), "q1", "median",
        "q3", "iqr", "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def gain_box_outliers(listed: DataFrame, lower: float = -100.0, upper: float = 200.0) -> DataFrame:
    """The rows of each year's box plot that lie outside its fences."""
    kept = _box_rows(listed, lower, upper)
    fences = _box_fences(kept)
    g = F.col("gain")
    return kept.join(fences, "ipo_year").filter((g < F.col("lo_fence")) | (g > F.col("hi_fence"))).select(
        "symbol", "ipo_start_date", F.col("ipo_year").cast("int").alias("ipo_year"), "gain",
    )


def gain_by_year(listed: DataFrame) -> DataFrame:
    """Mean and median gain and count per start year."""
    rows = listed.filter(F.col("ipo_year").isNotNull())
    stats = rows.groupBy("ipo_year").agg(F.avg("gain").alias("mean_gain"), F.count(F.lit(1)).alias("n"))
    return _with_medians(stats, rows, ["ipo_year"]).select(
        F.col("ipo_year").cast("int").alias("ipo_year"), "mean_gain", "median_gain", F.col("n").cast("long"))


def hit_rate_by_year(listed: DataFrame) -> DataFrame:
    """Hit rate and count per start year."""
    return listed.filter(F.col("ipo_year").isNotNull()).groupBy("ipo_year").agg(
        hit_rate().alias("hit_rate"), F.count(F.lit(1)).alias("n")
    ).select(F.col("ipo_year").cast("int"), "hit_rate", F.col("n").cast("long"))


def by_security_type(listed: DataFrame) -> DataFrame:
    """Count and mean gain per security type."""
    return listed.groupBy("security_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("gain").alias("mean_gain"))


def subscription_by_year(listed: DataFrame, cap: float = 100.0) -> DataFrame:
    """Median QIB, NII and retail multiples per year over rows with a positive
    total subscription, each capped at ``cap`` after the median."""
    rows = listed.filter((F.col("total_subscription") > 0) & F.col("ipo_year").isNotNull())
    long = rows.select("ipo_year", F.explode(F.array(
        F.struct(F.lit("qib").alias("m"), F.col("qib_subscription").alias("x")),
        F.struct(F.lit("nii").alias("m"), F.col("nii_subscription").alias("x")),
        F.struct(F.lit("rii").alias("m"), F.col("rii_subscription").alias("x")),
    )).alias("s")).select("ipo_year", "s.m", "s.x")
    med = median_over(long, "x", ["ipo_year", "m"])
    years = rows.select("ipo_year").distinct()
    wide = med.groupBy("ipo_year").agg(*[F.max(F.when(F.col("m") == m, F.col("median"))).alias(m)
                                         for m in ("qib", "nii", "rii")])
    return years.join(wide, "ipo_year", "left").select(
        F.col("ipo_year").cast("int").alias("ipo_year"),
        *[clip(F.col(m), None, cap).alias(m) for m in ("qib", "nii", "rii")],
    )


def by_price_bucket(listed: DataFrame) -> DataFrame:
    """Count, mean and median gain per right-closed issue-price bucket."""
    rows = listed.filter(F.col("issue_price") > 0).withColumn("bucket_order", price_bucket_order(F.col("issue_price")))
    stats = rows.groupBy("bucket_order").agg(F.count(F.lit(1)).alias("n"), F.avg("gain").alias("mean_gain"))
    return _with_medians(stats, rows, ["bucket_order"]).select(
        F.col("bucket_order").cast("int").alias("bucket_order"),
        price_bucket_label(F.col("bucket_order")).alias("bucket"),
        F.col("n").cast("long"), "mean_gain", "median_gain",
    )


def correlation_matrix(listed: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where
    all are present, in one aggregate; NULL for a constant column or fewer
    than two rows."""
    rows = listed.select(*cols).dropna()
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(a).alias(f"sd_{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"cv_{i}_{j}"))
    stats = rows.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when(F.col(f"sd_{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                den = F.col(f"sd_{lo}") * F.col(f"sd_{hi}")
                r = F.when(den > 0, F.col(f"cv_{lo}_{hi}") / den)
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return stats.select(F.explode(F.array(*cells)).alias("c")).select("c.col_a", "c.col_b", "c.r")


def monthly_seasonality(listed: DataFrame) -> DataFrame:
    """Count and median gain per calendar month of the start date; always 12
    rows, an empty month having 0 for both."""
    rows = listed.withColumn("month", F.month("ipo_start_date")).filter(F.col("month").isNotNull())
    stats = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    stats = _with_medians(stats, rows, ["month"])
    months = listed.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(stats, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("median_gain", F.lit(0.0)).alias("median_gain"),
    )


def _league(rows: DataFrame, key: str) -> DataFrame:
    stats = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("gain").alias("mean_gain"), hit_rate().alias("hit_rate"))
    return _with_medians(stats, rows, [key])


def board_comparison(listed: DataFrame) -> DataFrame:
    """Count, mean and median gain and hit rate for Mainboard and SME."""
    rows = listed.withColumn("board", board(F.col("security_type"))).filter(F.col("board").isNotNull())
    return _league(rows, "board").select("board", F.col("n").cast("long"), "mean_gain", "median_gain",
                                          "hit_rate")


def registrar_league(listed: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` registrars that handled most listed IPOs, with mean and median
    gain and hit rate; ties by name in code-point order."""
    rows = listed.withColumn("registrar_name", registrar_name(F.col("registrar"))).filter(
        F.col("registrar_name").isNotNull())
    league = _league(rows, "registrar_name")
    # Strings compare as UTF-8 bytes, which orders them by code point.
    top = top_k(league, [F.col("n").desc(), F.col("registrar_name").asc()], k)
    return top.select("rank", "registrar_name", F.col("n").cast("long"), "mean_gain", "median_gain", "hit_rate")


def yearly_summary(listed: DataFrame) -> DataFrame:
    """Per start year: count, mean and median gain, hit rate, best and worst."""
    rows = listed.filter(F.col("ipo_year").isNotNull())
    stats = rows.groupBy("ipo_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("gain").alias("mean_gain"), hit_rate().alias("hit_rate"),
        F.max("gain").alias("best"), F.min("gain").alias("worst"))
    return _with_medians(stats, rows, ["ipo_year"]).select(
        F.col("ipo_year").cast("int").alias("ipo_year"), F.col("n").cast("long"), "mean_gain", "median_gain",
        "hit_rate", "best", "worst")


def _pct(x: Column, digits: int) -> Column:
    return F.when(x.isNotNull(), F.format_string(f"%.{digits}f%%", F.bround(x, digits)))


def _label(r: Column) -> Column:
    return F.when(r.isNotNull(), F.format_string(
        "%s (%d) → %s%%", r["company_name"], r["ipo_year"], F.format_string("%+.1f", F.bround(r["gain"], 1))))


def summary_report(equity: DataFrame) -> DataFrame:
    """The 12-field report from equity rows (``listed`` marks those with a gain)."""
    listed = equity.filter(F.col("listed")).withColumn("gain", F.col("day_gain"))
    med = median_over(listed, "gain").select("median").scalar()
    ex = extremes(listed)
    best = ex.filter(F.col("kind") == "best").select(F.struct("company_name", "ipo_year", "gain")).scalar()
    worst = ex.filter(F.col("kind") == "worst").select(F.struct("company_name", "ipo_year", "gain")).scalar()
    g = F.when(F.col("listed"), F.col("day_gain"))
    is_main = F.col("security_type") == "EQ"
    stats = equity.agg(
        F.count(F.lit(1)).alias("total_ipos"),
        F.count(g).alias("listed_ipos"),
        F.min("ipo_year").alias("y0"), F.max("ipo_year").alias("y1"),
        F.avg(g).alias("mean"),
        F.avg(F.when(g.isNotNull(), F.when(g > 0, 1.0).otherwise(0.0))).alias("hit"),
        F.count(F.when(is_main, g)).alias("mainboard_ipos"),
        F.count(F.when(~is_main, g)).alias("sme_ipos"),
        F.avg(F.when(is_main, g)).alias("main_mean"),
        F.avg(F.when(~is_main, g)).alias("sme_mean"),
    )
    any_listed = F.col("listed_ipos") > 0
    return stats.select(
        F.col("total_ipos").cast("long"), F.col("listed_ipos").cast("long"),
        F.when(F.col("y0").isNotNull(), F.format_string("%d - %d", "y0", "y1")).alias("years_covered"),
        _pct(F.col("mean"), 2).alias("mean_gain"),
        F.when(any_listed, _pct(med, 2)).alias("median_gain"),
        _pct(F.col("hit") * 100.0, 1).alias("hit_rate"),
        F.when(any_listed, _label(best)).alias("best_ipo"),
        F.when(any_listed, _label(worst)).alias("worst_ipo"),
        F.col("mainboard_ipos").cast("long"), F.col("sme_ipos").cast("long"),
        _pct(F.col("main_mean"), 2).alias("mainboard_avg_gain"),
        _pct(F.col("sme_mean"), 2).alias("sme_avg_gain"),
    )


def subscription_vs_gain(listed: DataFrame, cap: float = 200.0, lower: float = -100.0,
                         upper: float = 300.0) -> DataFrame:
    """Points of total subscription (capped) against gain (clipped)."""
    return listed.filter(F.col("total_subscription") > 0).select(
        "symbol", "ipo_start_date", clip(F.col("total_subscription"), None, cap).alias("x"),
        clip(F.col("gain"), lower, upper).alias("y"), F.col("ipo_year").cast("int"))


def retail_subscription_vs_gain(listed: DataFrame, cap: float = 100.0, lower: float = -100.0,
                                upper: float = 300.0) -> DataFrame:
    """Points of retail subscription (capped) against gain (clipped)."""
    return listed.filter((F.col("total_subscription") > 0) & (F.col("rii_subscription") > 0)).select(
        "symbol", "ipo_start_date", clip(F.col("rii_subscription"), None, cap).alias("x"),
        clip(F.col("gain"), lower, upper).alias("y"), F.col("ipo_year").cast("int"))


def day_vs_week(listed: DataFrame, lower: float = -100.0, upper: float = 200.0) -> DataFrame:
    """Points of day gain against week gain, both clipped."""
    return listed.filter(F.col("week_gain").isNotNull()).select(
        "symbol", "ipo_start_date", clip(F.col("day_gain"), lower, upper).alias("day"),
        clip(F.col("week_gain"), lower, upper).alias("week"))


def _ranked_label(top: DataFrame) -> DataFrame:
    return top.select("rank", "symbol", "ipo_start_date",
                      F.format_string("%s (%d)", "symbol", "ipo_year").alias("label"), "gain")


def top_gainers(listed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest gains; ties by the smaller (ipo_start_date, symbol)."""
    return _ranked_label(top_k(listed, [F.col("gain").desc(), F.col("ipo_start_date"), F.col("symbol")], k))


def top_losers(listed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` smallest gains; ties by the smaller (ipo_start_date, symbol)."""
    return _ranked_label(top_k(listed, [F.col("gain").asc(), F.col("ipo_start_date"), F.col("symbol")], k))


def approx_quantiles_by_year(listed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median per year from a mergeable sketch.

    ``percentile_approx`` returns actual gains with a rank error of at most
    ``n / accuracy``, in bounded memory per group however large the year.
    """
    q = F.percentile_approx("gain", [0.25, 0.5, 0.75], accuracy)
    return listed.filter(F.col("ipo_year").isNotNull()).groupBy("ipo_year").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(F.col("ipo_year").cast("int"), F.col("n").cast("long"),
             F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def equity_flags(equity: DataFrame) -> DataFrame:
    """The listed_ipos view: equity rows and whether they are listed."""
    return equity.select("symbol", "ipo_start_date", F.col("ipo_year").cast("int"), "security_type",
                         "listing_date", "day_gain", "listed")


def first_rows_with_gain(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows with a day gain in the wide table's order."""
    rows = enriched.filter(F.col("day_gain").isNotNull())
    order = [F.asc_nulls_last("ipo_year"), F.asc_nulls_last("ipo_start_date"), F.asc_nulls_last("symbol")]
    return top_k(rows, order, n).select(F.col("rank").alias("pos"), "symbol", "ipo_start_date", "day_gain")
