"""Column expressions shared by the operators: text, numbers, dates, JSON and categories."""

from .categories import (
    EQUITY_TYPES,
    MAIN_BID_CATEGORIES,
    PRICE_BUCKET_LABELS,
    bid_category,
    board,
    is_sme,
    price_bucket_label,
    price_bucket_order,
    request_series,
)
from .dates import DATE_FORMATS, parse_date, request_date
from .numbers import clip, digits_or_dots, first_digits, first_number, last_number, plain_decimal
from .text import name_key, null_sentinel, registrar_name, strip_quotes, strip_ws

__all__ = [
    "DATE_FORMATS", "EQUITY_TYPES", "MAIN_BID_CATEGORIES", "PRICE_BUCKET_LABELS",
    "bid_category", "board", "clip", "digits_or_dots", "first_digits", "first_number",
    "is_sme", "last_number", "name_key", "null_sentinel", "parse_date",
    "plain_decimal", "price_bucket_label", "price_bucket_order", "registrar_name",
    "request_date", "request_series", "strip_quotes", "strip_ws",
]
