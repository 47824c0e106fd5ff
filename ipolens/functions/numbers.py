"""Numeric parsing of landed text: prices, bands, lot sizes and multiples.

Every parser is a built-in expression, so it runs inside whole-stage codegen.
Casts are guarded by a pattern first, because Spark's string-to-double cast
also accepts text such as ``1d``, ``NaN`` or ``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import null_sentinel, strip_ws

# A number inside free text: a run of ASCII digits, optionally a dot and more digits.
NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# A whole value that is a plain decimal number with an optional sign.
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"


def _no_commas(col: Column) -> Column:
    return F.replace(col, F.lit(","), F.lit(""))


def first_number(col: Column) -> Column:
    """First number of the text after commas are removed (``Rs.1,390`` -> 1390)."""
    return F.regexp_substr(_no_commas(null_sentinel(col)), F.lit(NUMBER)).try_cast("double")


def last_number(col: Column) -> Column:
    """Last number of the text after commas are removed."""
    found = F.regexp_extract_all(_no_commas(null_sentinel(col)), F.lit(f"({NUMBER})"), 1)
    return F.try_element_at(found, F.lit(-1)).try_cast("double")


def first_digits(col: Column) -> Column:
    """First run of digits after commas are removed, as a long (lot sizes)."""
    return F.regexp_substr(_no_commas(null_sentinel(col)), F.lit("[0-9]+")).try_cast("long")


def plain_decimal(col: Column, strip: bool = True) -> Column:
    """Commas removed (and outer white space ignored when ``strip``), the value
    as a double when the rest is a plain decimal number with an optional sign,
    else NULL: ``-``, ``1d`` and ``1.2.3`` give NULL."""
    text = _no_commas(col)
    if strip:
        text = strip_ws(text)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def digits_or_dots(col: Column) -> Column:
    """Issue-size reading: the first run of digits or dots after commas are
    removed, as a double when it is a valid number. Units are ignored, and the
    dot of ``Rs.`` starts a run, so ``Rs.500 crore`` gives 0.5."""
    run = F.regexp_substr(_no_commas(col), F.lit("[0-9.]+"))
    return F.when(run.rlike(r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"), run.try_cast("double"))


def clip(col: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Cap values into ``[lower, upper]``; NULL stays NULL."""
    out = col
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(float(lower))).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(float(upper))).otherwise(out)
    return out.cast("double")
