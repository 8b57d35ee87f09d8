"""A hand-made set of input rows covering the attribution edge cases.

All rows are made up for the tests.  Visitors v1..v8 exercise: a later paid
visit beating an earlier one, a lead at the visit's exact instant, a lead
between two paid visits, two eligible leads, upper-case tags, tied visits,
stale leads, spend without visitors, and spend booked on both platforms with
equal and with different totals.
"""

from __future__ import annotations

import datetime as dt

from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


SESSIONS = [
    ("v1", ts("2024-02-01 10:00:00"), None, "vk", "cpc", "a", "x"),
    ("v1", ts("2024-02-02 10:00:00"), None, "yandex", "cpc", "b", "x"),
    ("v1", ts("2024-02-03 09:00:00"), None, "google", "organic", None, None),
    ("v2", ts("2024-02-01 12:00:00"), None, "vk", "cpc", "a", "x"),
    ("v3", ts("2024-02-01 08:00:00"), None, "vk", "cpc", "a", "x"),
    ("v3", ts("2024-02-03 08:00:00"), None, "vk", "cpc", "a", "x"),
    ("v4", ts("2024-02-01 23:50:00"), None, "VK", "cpc", "a", "x"),
    ("v5", ts("2024-02-02 11:00:00"), None, "telegram", "tg", None, None),
    ("v6", ts("2024-02-03 15:00:00"), None, "google", "organic", None, None),
    ("v7", ts("2024-02-02 09:00:00"), None, "vk", "CPC", "a", "x"),
    ("v8", ts("2024-02-02 14:00:00"), None, "yandex", "cpm", "b", "x"),
    ("v8", ts("2024-02-02 14:00:00"), None, "yandex", "cpc", "b", "x"),
]

WON_SALE = "Успешная продажа"
WON_REALISED = "Успешно реализовано"

LEADS = [
    ("L1", "v1", ts("2024-02-05 10:00:00"), 1000, WON_SALE, 142),
    ("L2", "v2", ts("2024-02-01 12:00:00"), 500, WON_REALISED, 143),
    ("L3", "v3", ts("2024-02-02 08:00:00"), 700, WON_SALE, 142),
    ("L4", "v4", ts("2024-02-02 00:10:00"), 0, None, 143),
    ("L5", "v4", ts("2024-02-04 00:00:00"), 900, WON_SALE, 142),
    ("L6", "v6", ts("2024-02-04 00:00:00"), None, None, 141),
    ("L7", "v8", ts("2024-02-01 09:00:00"), 300, None, 143),
    ("L8", "v8", ts("2024-02-02 20:00:00"), None, None, 141),
]

VK_ADS = [
    (day("2024-02-01"), "A", "vk", "cpc", "a", "x", 100),
    (day("2024-02-03"), "A", "vk", "cpc", "a", "x", 40),
    (day("2024-02-04"), "C", "vk", "cpc", "c", "x", 60),
]

YA_ADS = [
    (day("2024-02-01"), "A", "vk", "cpc", "a", "x", 100),
    (day("2024-02-03"), "A", "vk", "cpc", "a", "x", 10),
    (day("2024-02-02"), "B", "yandex", "cpc", "b", "x", 200),
    (day("2024-02-02"), "T", "telegram", "tg", None, None, 30),
]


def frames(spark):
    """The four inputs as DataFrames with their declared schemas."""
    return (
        spark.createDataFrame(SESSIONS, SESSIONS_SCHEMA),
        spark.createDataFrame(LEADS, LEADS_SCHEMA),
        [spark.createDataFrame(VK_ADS, ADS_SCHEMA), spark.createDataFrame(YA_ADS, ADS_SCHEMA)],
    )
