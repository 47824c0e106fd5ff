"""String column helpers: whitespace stripping, sentinel nulls and name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes by default: ASCII white space,
# the four information separators, NEL, NBSP and the Unicode space separators.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Cells that mean "no value" in landed text, compared exactly (no trimming).
NULL_TOKENS = ("-", "", "nan")


def strip_ws(col: Column) -> Column:
    """Remove outer white space the way Python's ``str.strip()`` does.

    Spark's ``trim`` only removes spaces unless it is told the characters.
    """
    return F.btrim(col, F.lit(PY_WHITESPACE))


def null_sentinel(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_quotes(col: Column) -> Column:
    """Remove every leading and trailing double quote."""
    return F.btrim(col, F.lit('"'))


def registrar_name(col: Column) -> Column:
    """Strip outer white space, then cut before the first comma.

    The kept part is not stripped again, so a space before the comma stays.
    """
    return F.regexp_replace(strip_ws(col), "(?s),.*$", "")


def name_key(col: Column) -> Column:
    """Company-name matching key: lower case, letters and digits only, without
    a trailing ``limited`` or ``ltd``."""
    alnum = F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}]", "")
    return F.regexp_replace(alnum, "(limited|ltd)$", "")
