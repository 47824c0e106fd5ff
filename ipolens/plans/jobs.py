"""Jobs that build and write the IPO tables.

Each landed table is scanned and parsed once into a compact staging table
(status, the body only when rejected, the extracted arrays); every later step
reads staging or an earlier written table, so a lost executor only recomputes
from written data and no JSON body is parsed twice. ``out`` is the run's
folder; the ``(spark, root)`` wrappers at the end write under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.json import OK
from ..operators import analytics as A
from ..operators import backlog
from ..operators import bids as B
from ..operators import enrich as E
from ..operators import issues as I
from ..operators import market
from ..operators import names
from ..operators import revisions
from ..operators import wide as W
from ..operators.ordered import cumulative_mean, rolling_mean
from ..operators.prices import price_history
from ..operators.returns import returns_from_prices
from ..sources import files as FS
from ..sources import payloads as P
from . import pipeline as PL


def _rejects(staged: DataFrame, source: str, id_col: str) -> DataFrame:
    return staged.filter(F.col("status") != OK).select(
        F.lit(source).alias("source"), F.col(id_col).cast("long").alias("payload_id"), "status",
        "fetched_at", "body")


def ingest_issue_list_job(lists: DataFrame, out: str) -> DataFrame:
    """Validate list pages, write rejects and the deduplicated issues table."""
    staged = FS.write_table(P.staged_lists(lists), f"{out}/staging/list_payloads")
    FS.write_table(_rejects(staged, "list_payloads", "payload_id"), f"{out}/rejects/list_payloads")
    return FS.write_table(I.latest_issues(P.records_of(staged)), f"{out}/issues")


def ingest_issue_details_job(issues: DataFrame, details: DataFrame, out: str) -> DataFrame:
    """Attach detail payloads; write issues with attributes, their bids and failed issues."""
    v = P.validated(details.select("fetch_id", "symbol", "series", "fetched_at", "body"))
    staged = FS.write_table(I.staged_details(v), f"{out}/staging/detail_payloads")
    FS.write_table(_rejects(staged, "detail_payloads", "fetch_id"), f"{out}/rejects/detail_payloads")
    attached = FS.write_table(I.attach_details(issues, I.detail_summaries(staged)), f"{out}/staging/attached")
    FS.write_table(I.failed_issues(attached), f"{out}/failed_issues")
    with_details = FS.write_table(I.with_details(attached), f"{out}/issue_details")
    FS.write_table(I.issue_bids(with_details), f"{out}/bids")
    return with_details


def build_ipo_table_job(details: DataFrame, out: str) -> DataFrame:
    """Write the wide table (Parquet and CSV) and its two reports."""
    wide = FS.write_table(PL.wide_from_details(details), f"{out}/wide")
    FS.write_ipo_csv(wide, f"{out}/wide_csv")
    FS.write_table(W.column_completeness(wide), f"{out}/reports/column_completeness")
    FS.write_table(B.bid_category_counts(B.categorize_bids(I.used_bids(details))),
                   f"{out}/reports/bid_category_counts")
    return wide


def build_price_history_job(prices: DataFrame, out: str) -> DataFrame:
    """Write rejected price payloads and the daily price table."""
    staged = FS.write_table(P.staged_prices(prices, P.PRICE_FIGURES), f"{out}/staging/price_payloads")
    FS.write_table(_rejects(staged, "price_payloads", "fetch_id"), f"{out}/rejects/price_payloads")
    return FS.write_table(price_history(staged), f"{out}/prices")


def _latest_snapshot(spark: SparkSession, out: str):
    try:
        runs = spark.read.parquet(f"{out}/snapshots").select("run").distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not runs:
        return None
    last = max(r["run"] for r in runs)
    return last, spark.read.parquet(f"{out}/snapshots").filter(F.col("run") == last).drop("run")


def with_previous_returns(wide: DataFrame, previous: DataFrame | None) -> DataFrame:
    """The wide rows with the return columns of an earlier snapshot, so rows
    finished before stay unchanged."""
    if previous is None:
        return W.with_return_columns(wide)
    prev = previous.select("symbol", "ipo_start_date", *[c for c, _ in W.RETURN_COLUMNS])
    base = wide.drop(*[c for c, _ in W.RETURN_COLUMNS if c in wide.columns])
    return base.join(prev, ["symbol", "ipo_start_date"], "left")


def enrich_listing_gains_job(wide: DataFrame, prices: DataFrame, out: str) -> DataFrame:
    """Compute returns for pending rows and write a new snapshot of the wide table."""
    spark = wide.sparkSession
    staged = FS.write_table(P.staged_prices(prices.select("fetch_id", "symbol", "series", "from_date", "to_date",
                                                          "fetched_at", "body")),
                            f"{out}/staging/price_payloads")
    FS.write_table(_rejects(staged, "price_payloads", "fetch_id"), f"{out}/rejects/price_payloads")
    docs = staged.filter((F.col("status") == OK) & (F.col("doc_kind") == "object"))
    closes = E.payload_closes(docs)
    found = _latest_snapshot(spark, out)
    run = 0 if found is None else found[0] + 1
    base = with_previous_returns(wide, None if found is None else found[1])
    enriched = E.enrich_listing_gains(base, closes)
    enriched.write.mode("overwrite").parquet(f"{out}/snapshots/run={run}")
    return spark.read.parquet(f"{out}/snapshots/run={run}")


def build_ipo_dataset_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """From the landed payloads to the enriched wide table, writing every
    staging table, rejects, reports and a snapshot; a rerun into the same
    ``out`` upserts and leaves finished rows unchanged."""
    issues = ingest_issue_list_job(PL.list_payloads(spark, root), out)
    details = ingest_issue_details_job(issues, PL.detail_payloads(spark, root), out)
    wide = build_ipo_table_job(details, out)
    return enrich_listing_gains_job(wide, PL.price_payloads(spark, root), out)


def chart_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """Every chart's data table from the enriched wide table."""
    equity = PL.equity_rows(enriched)
    listed = PL.listed_rows(enriched)
    order = [F.col("listing_date"), F.col("ipo_start_date"), F.col("symbol")]
    series = listed.select("symbol", "ipo_start_date", "listing_date", "gain")
    return {
        "ipo_volume_by_year": A.volume_by_year(equity),
        "gain_histogram_clipped": A.gain_histogram_clipped(listed),
        "gain_histogram_window": A.gain_histogram_window(listed),
        "gain_box_stats": A.gain_box_stats(listed),
        "gain_box_outliers": A.gain_box_outliers(listed),
        "gain_by_year": A.gain_by_year(listed),
        "hit_rate_by_year": A.hit_rate_by_year(listed),
        "subscription_vs_gain_points": A.subscription_vs_gain(listed),
        "retail_subscription_vs_gain_points": A.retail_subscription_vs_gain(listed),
        "day_vs_week_points": A.day_vs_week(listed),
        "top_gainers": A.top_gainers(listed),
        "top_losers": A.top_losers(listed),
        "gain_by_security_type": A.by_security_type(listed),
        "subscription_by_year": A.subscription_by_year(listed),
        "gain_by_price_bucket": A.by_price_bucket(listed),
        "correlation_matrix": A.correlation_matrix(listed),
        "monthly_seasonality": A.monthly_seasonality(listed),
        "board_comparison": A.board_comparison(listed),
        "cumulative_mean_gain": cumulative_mean(series, "gain", order).drop("gain"),
        "rolling_mean_gain": rolling_mean(series, "gain", order).drop("gain"),
        "registrar_league": A.registrar_league(listed),
        "yearly_summary": A.yearly_summary(listed),
    }


def analysis_report_job(enriched: DataFrame, out: str) -> DataFrame:
    """Write every chart table and the JSON summary report; return the report."""
    base = FS.write_table(enriched, f"{out}/analysis_input")
    for name, table in chart_tables(base).items():
        table.write.mode("overwrite").parquet(f"{out}/charts/{name}")
    report = A.summary_report(PL.equity_rows(base))
    FS.write_report(report, f"{out}/summary_report")
    return base.sparkSession.read.schema(report.schema).json(f"{out}/summary_report")


# (spark, root) wrappers ----------------------------------------------------------

def ingest_issue_list(spark: SparkSession, root: str) -> DataFrame:
    return ingest_issue_list_job(PL.list_payloads(spark, root), FS.workspace(spark, "ingest-list"))


def ingest_issue_details(spark: SparkSession, root: str) -> DataFrame:
    out = FS.workspace(spark, "ingest-details")
    issues = ingest_issue_list_job(PL.list_payloads(spark, root), out)
    return ingest_issue_details_job(issues, PL.detail_payloads(spark, root), out).drop("bids")


def build_ipo_table(spark: SparkSession, root: str) -> DataFrame:
    out = FS.workspace(spark, "wide")
    issues = ingest_issue_list_job(PL.list_payloads(spark, root), out)
    details = ingest_issue_details_job(issues, PL.detail_payloads(spark, root), out)
    return build_ipo_table_job(details, out)


def build_ipo_dataset(spark: SparkSession, root: str) -> DataFrame:
    return build_ipo_dataset_job(spark, root, FS.workspace(spark, "dataset"))


def enrich_listing_gains(spark: SparkSession, root: str) -> DataFrame:
    return build_ipo_dataset(spark, root)


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    out = FS.workspace(spark, "analysis")
    enriched = build_ipo_dataset_job(spark, root, out)
    return analysis_report_job(enriched, out)


def read_ipo_csv(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table written as the published CSV and read back."""
    out = FS.workspace(spark, "csv")
    enriched = build_ipo_dataset_job(spark, root, out)
    FS.write_ipo_csv(enriched, f"{out}/enriched_csv")
    return FS.read_ipo_csv(spark, f"{out}/enriched_csv")


def scrape_performance_pages_job(pages: DataFrame, out: str) -> DataFrame:
    """Extract the result rows of every page and write the performance table
    (nothing when it is empty)."""
    from ..sources.html import extract_result_rows

    rows = extract_result_rows(pages)
    if FS.write_staging(rows, f"{out}/performance"):
        return pages.sparkSession.read.parquet(f"{out}/performance")
    return rows.limit(0)


def scrape_performance_pages(spark: SparkSession, root: str) -> DataFrame:
    return scrape_performance_pages_job(PL.result_pages(spark, root), FS.workspace(spark, "performance"))


def build_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily price table of all landed price payloads."""
    return build_price_history_job(PL.price_payloads(spark, root), FS.workspace(spark, "prices"))


def enriched_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every chart table and the report of the stored enriched table, and its figures by group."""
    out = FS.workspace(spark, "snapshot")
    analysis_report_job(PL.stored_ipos(spark, root), out)
    listed = PL.listed_rows(spark.read.parquet(f"{out}/analysis_input"))
    return FS.write_table(market.group_figures(listed), f"{out}/group_figures")


def issue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The history of every issue in the landed list pages."""
    history = revisions.issue_revisions(PL.issue_records(spark, root))
    return FS.write_table(history, f"{FS.workspace(spark, 'revisions')}/issue_revisions")


def match_performance_names(spark: SparkSession, root: str) -> DataFrame:
    """Issues paired with the results site's companies of similar names."""
    pages = scrape_performance_pages(spark, root)
    return names.match_names(PL.wide(spark, root), pages)


def fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Build the IPO dataset and write what the next fetching run should ask for."""
    out = FS.workspace(spark, "backlog")
    enriched = build_ipo_dataset_job(spark, root, out)
    staged = [spark.read.parquet(f"{out}/staging/{name}") for name in ("list_payloads", "detail_payloads", "price_payloads")]
    return FS.write_table(backlog.fetch_backlog(*staged, spark.read.parquet(f"{out}/failed_issues"), enriched), f"{out}/backlog")


def returns_from_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Returns of all pending issues from the merged price table, beside those of their own payloads."""
    out = FS.workspace(spark, "merged-returns")
    enriched = build_ipo_dataset_job(spark, root, out)
    prices = build_price_history_job(PL.price_payloads(spark, root), f"{out}/history")
    pending = E.pending_enrichment(spark.read.parquet(f"{out}/wide"))
    recorded = enriched.select("symbol", "ipo_start_date", F.col("day_gain").alias("recorded_day_gain"))
    return returns_from_prices(pending, prices).join(recorded, ["symbol", "ipo_start_date"], "left")
