"""Reusable column expressions (built-in Spark functions only)."""

from orderlens.functions.columns import (
    cleaned_code,
    cleaned_method,
    cleaned_product,
    declined_legitimate,
    exact_seconds_between,
    in_calendar_year,
    is_uuid,
    nfc,
    normalized_key,
    order_total,
    product_key,
    seconds_between,
    utc_clock,
    utc_date,
    utc_instant,
    utc_month,
    without_accents,
)

__all__ = [
    "cleaned_code",
    "cleaned_method",
    "cleaned_product",
    "declined_legitimate",
    "exact_seconds_between",
    "in_calendar_year",
    "is_uuid",
    "nfc",
    "normalized_key",
    "order_total",
    "product_key",
    "seconds_between",
    "utc_clock",
    "utc_date",
    "utc_instant",
    "utc_month",
    "without_accents",
]
