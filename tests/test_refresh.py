"""A stored table that is refreshed, also after being stopped, equals one built at once."""

import datetime
import pytest
from landed import data_dir
from pyspark.sql import functions as F

from ipolens.plans import pipeline as PL
from ipolens.plans import refresh
from ipolens.sources import files as FS
from ipolens.sources import runs

RETURNS = ["day_close", "week_close", "day_gain", "week_gain"]


def landed(spark, until=None):
    root = data_dir("odd")
    tables = [read(spark, root) for read in (PL.list_payloads, PL.detail_payloads, PL.price_payloads)]
    return [table.filter(F.col("fetched_at") < F.lit(until)) if until else table for table in tables]


def rows_of(table):
    return {(r.symbol, r.ipo_start_date): r.asDict() for r in table.collect()}


@pytest.fixture(scope="module")
def middle(spark):
    """A time before which about half of the price payloads were fetched."""
    return landed(spark)[2].select(F.median(F.col("fetched_at").cast("double")).cast("timestamp")).first()[0]


@pytest.fixture(scope="module")
def refreshed(spark, middle):
    """The table after one run, after a second one over all payloads, and its folder."""
    out = FS.workspace(spark, "test-refresh")
    first = rows_of(refresh.refresh_ipo_table(*landed(spark, middle), out))
    return first, rows_of(refresh.refresh_ipo_table(*landed(spark), out)), out


def test_a_run_can_be_stopped_at_every_step(spark, refreshed, middle, monkeypatch):
    """Cut off each of the six tables that a run writes, one after the other, before it may end."""
    out = FS.workspace(spark, "test-stopped")
    write, written = FS.write_table, []

    def cut_off(df, path):
        written.append(path)
        if len(written) <= step:
            return write(df, path)
        write(df.limit(0), path)
        raise InterruptedError(path)

    for payloads, expected in ((landed(spark, middle), refreshed[0]), (landed(spark), refreshed[1])):
        for step in range(6):
            written.clear()
            with monkeypatch.context() as patch:
                patch.setattr(FS, "write_table", cut_off)
                patch.setattr(runs, "write_table", cut_off)
                with pytest.raises(InterruptedError):
                    refresh.refresh_ipo_table(*payloads, out)
        assert rows_of(refresh.refresh_ipo_table(*payloads, out)) == expected


def test_without_payloads_the_table_is_empty(spark):
    out = FS.workspace(spark, "test-empty")
    never = datetime.datetime(2000, 1, 1)
    assert refresh.refresh_ipo_table(*landed(spark, never), out).collect() == []
    assert len(refresh.refresh_ipo_table(*landed(spark), out).columns) == 34
