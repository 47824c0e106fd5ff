"""Date parsing of landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Accepted layouts, tried in order after outer white space is removed:
# day-abbreviated month-year, day-full month-year, ISO date with a time, ISO date.
DATE_FORMATS = ("d-MMM-yyyy", "d-MMMM-yyyy", "yyyy-M-d H:m:s", "yyyy-M-d")


def parse_date(col: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First layout of ``formats`` that matches the whole stripped text.

    Month names match in any letter case; impossible dates such as
    ``31-Feb-2024`` and any other text give NULL.
    """
    text = strip_ws(col)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def request_date(col: Column) -> Column:
    """Format a date the way price requests carry it: ``dd-MM-yyyy``."""
    return F.date_format(col, "dd-MM-yyyy")
