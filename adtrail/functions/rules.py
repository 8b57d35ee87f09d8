"""Business rules: which traffic is paid and which leads count as purchases.

All tests are exact and case-sensitive, as in the dashboard statements:
``CPC`` or ``'cpc '`` is not a paid medium, and a won reason written in lower
case or with padding spaces does not count.  Comparisons follow SQL
three-valued logic, so a NULL operand yields NULL rather than False.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic media that count as paid clicks, exactly as tagged in the visit data.
PAID_MEDIA = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# The medium of unpaid search traffic.
ORGANIC_MEDIUM = "organic"

# CRM stage id of a won deal.
WON_STATUS = 142

# Closing reasons of a won deal.  The daily campaign report accepts the first
# ("successfully realised"), campaign economics the second ("successful sale").
WON_REASON_REALISED = "Успешно реализовано"
WON_REASON_SALE = "Успешная продажа"


def is_paid(medium: Column | str = "medium", media: tuple[str, ...] = PAID_MEDIA) -> Column:
    """True when ``medium`` is exactly one of ``media``; NULL medium is NULL."""
    col = F.col(medium) if isinstance(medium, str) else medium
    return col.isin(*media)


def is_organic(medium: Column | str = "medium") -> Column:
    """True when ``medium`` is exactly ``organic``."""
    col = F.col(medium) if isinstance(medium, str) else medium
    return col == F.lit(ORGANIC_MEDIUM)


def _won(reason: str, reason_col: str, status_col: str, status: int) -> Column:
    return (F.col(reason_col) == F.lit(reason)) | (F.col(status_col) == F.lit(status))


def won_realised(
    reason_col: str = "closing_reason",
    status_col: str = "status_id",
    status: int = WON_STATUS,
    reason: str = WON_REASON_REALISED,
) -> Column:
    """Purchase rule of the daily reports: reason 'Успешно реализовано' or status 142."""
    return _won(reason, reason_col, status_col, status)


def won_sale(
    reason_col: str = "closing_reason",
    status_col: str = "status_id",
    status: int = WON_STATUS,
    reason: str = WON_REASON_SALE,
) -> Column:
    """Purchase rule of campaign economics: reason 'Успешная продажа' or status 142."""
    return _won(reason, reason_col, status_col, status)


def has_payment(amount: str = "amount") -> Column:
    """1 when the lead paid something (amount > 0), else 0; NULL amount is 0."""
    return F.when(F.col(amount) > 0, F.lit(1)).otherwise(F.lit(0))
