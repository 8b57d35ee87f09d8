"""Column expressions shared by the reports."""

from adtrail.functions.dates import day_label, days_between, midnight, to_day
from adtrail.functions.ratios import rounded_ratio, safe_ratio
from adtrail.functions.rules import (
    ORGANIC_MEDIUM,
    PAID_MEDIA,
    WON_REASON_REALISED,
    WON_REASON_SALE,
    WON_STATUS,
    has_payment,
    is_organic,
    is_paid,
    won_realised,
    won_sale,
)

__all__ = [
    "ORGANIC_MEDIUM",
    "PAID_MEDIA",
    "WON_REASON_REALISED",
    "WON_REASON_SALE",
    "WON_STATUS",
    "day_label",
    "days_between",
    "has_payment",
    "is_organic",
    "is_paid",
    "midnight",
    "rounded_ratio",
    "safe_ratio",
    "to_day",
    "won_realised",
    "won_sale",
]
