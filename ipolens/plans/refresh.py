"""Keep a stored IPO table up to date as payloads land.

Each run parses only payloads that no earlier run has parsed and stores them in
compact form. The table then follows from everything stored: new issues appear,
changed ones are updated and missing gains are filled in. Gains that are there
already stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import OK
from ..operators import enrich as E
from ..operators import issues as I
from ..operators import wide as W
from ..sources import files as FS
from ..sources import payloads as P
from ..sources import runs as R
from . import pipeline as PL


def staged_details(details: DataFrame) -> DataFrame:
    return I.staged_details(P.validated(details.select("fetch_id", "symbol", "series", "fetched_at", "body")))


def staged_prices(prices: DataFrame) -> DataFrame:
    return P.staged_prices(prices.select("fetch_id", "symbol", "series", "from_date", "to_date", "fetched_at", "body"))


# How each landed table is parsed, and the column that tells its payloads apart.
STAGING = {
    "list_payloads": (P.staged_lists, "payload_id"),
    "detail_payloads": (staged_details, "fetch_id"),
    "price_payloads": (staged_prices, "fetch_id"),
}


def with_finished_returns(wide: DataFrame, table: DataFrame | None) -> DataFrame:
    """The wide rows with the closes and gains of those that ``table`` holds a day gain for."""
    if table is None:
        return W.with_return_columns(wide)
    finished = table.filter("day_gain is not null").select("symbol", "ipo_start_date", *[name for name, _ in W.RETURN_COLUMNS])
    return wide.join(finished, ["symbol", "ipo_start_date"], "left")


def refresh_ipo_table(lists: DataFrame, details: DataFrame, prices: DataFrame, out: str) -> DataFrame:
    """Bring the table stored in the folder ``out`` up to date and return it.

    The first run builds it. A row with a day gain is finished: its closes and
    gains never change again, even if its price or listing date does. All other
    rows take theirs from all payloads landed so far. A run that was stopped can
    be started again, and one without new payloads changes nothing. One run at a
    time may write to ``out``.
    """
    spark = lists.sparkSession
    before = R.finished_runs(spark, out)
    run = before[-1] + 1 if before else 0
    folder = R.run_folder(out, run)
    staged = {}
    for (name, (parse, key)), landed in zip(STAGING.items(), (lists, details, prices)):
        known = R.table_of_runs(spark, out, name, before)
        new = landed if known is None else landed.join(known.select(key), key, "left_anti")
        FS.write_table(parse(new), f"{folder}/{name}")
        staged[name] = R.table_of_runs(spark, out, name, [*before, run])

    issues = I.latest_issues(P.records_of(staged["list_payloads"]))
    attached = I.attach_details(issues, I.detail_summaries(staged["detail_payloads"]))
    wide = PL.wide_from_details(FS.write_table(I.with_details(attached), f"{folder}/issue_details"))
    answers = staged["price_payloads"].filter((F.col("status") == OK) & (F.col("doc_kind") == "object"))
    rows = with_finished_returns(wide, R.table_of_runs(spark, out, "ipos", before[-1:]))
    table = FS.write_table(E.enrich_listing_gains(rows, E.payload_closes(answers)), f"{folder}/ipos")
    R.finish_run(spark, out, run)
    return table
