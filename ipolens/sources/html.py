"""Rows of HTML result tables, extracted on the executors.

Pages are parsed with the standard library's ``html.parser`` inside
``mapInPandas``: Spark's ``xpath`` needs well-formed XML and fails on the
unclosed ``<br>`` these pages carry. Each task parses its own pages; nothing
is collected.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SCHEMA = "page_id long, row int, company string, listing_gain_text string, current_gain_text string, year int"


class _TableRows(HTMLParser):
    """Collects the ``<tr>`` rows of the n-th ``<table>`` (0-based) of a page;
    each row is a list of ``<td>`` cells, each cell a list of text fragments."""

    def __init__(self, index: int):
        super().__init__(convert_charrefs=True)
        self.index = index
        self.tables_seen = 0
        self.depth = 0
        self.rows: list[list[list[str]] | None] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.depth:
                self.depth += 1
            else:
                if self.tables_seen == self.index:
                    self.depth = 1
                self.tables_seen += 1
            return
        if not self.depth:
            return
        if tag == "tr":
            self.rows.append([])
            self.cell = None
        elif tag in ("td", "th") and self.rows:
            if tag == "td":
                self.cell = []
                self.rows[-1].append(self.cell)
            else:
                self.cell = None

    def handle_endtag(self, tag):
        if not self.depth:
            return
        if tag == "table":
            self.depth -= 1
        elif tag in ("td", "th", "tr"):
            self.cell = None

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data)


def table_rows(html: str | None, index: int = 1, n_cells: int = 3) -> list[tuple[int, list[str]]]:
    """(1-based row number, cell texts) of the rows with exactly ``n_cells``
    ``<td>`` cells in the ``index``-th table, skipping its first row. Cell
    text is every fragment stripped and joined with no separator."""
    if not html:
        return []
    p = _TableRows(index)
    p.feed(html)
    p.close()
    if p.tables_seen <= index:
        return []
    out = []
    for i, row in enumerate(p.rows[1:], start=2):
        if len(row) == n_cells:
            out.append((i, ["".join(f.strip() for f in cell) for cell in row]))
    return out


def _extract(batches):
    for pdf in batches:
        rows = []
        for page_id, year, html in zip(pdf["page_id"], pdf["year"], pdf["html"]):
            for n, cells in table_rows(html):
                rows.append((page_id, n, cells[0], cells[1], cells[2], year))
        yield pd.DataFrame(rows, columns=["page_id", "row", "company", "listing_gain_text",
                                          "current_gain_text", "year"])


def extract_result_rows(pages: DataFrame) -> DataFrame:
    """Company and gain rows of the results table of every page (repeats kept)."""
    return pages.select(F.col("page_id").cast("long"), F.col("year").cast("int"), "html").mapInPandas(
        _extract, TABLE_SCHEMA)
