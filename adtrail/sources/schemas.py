"""Declared schemas of the four input tables.

Every column is nullable and no key is assumed unique.  Timestamps carry no
time zone (``TIMESTAMP_NTZ``), so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

ADS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_date", T.DateType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "vk_ads": ADS_SCHEMA,
    "ya_ads": ADS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """An input's columns or types differ from its declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has exactly the declared
    column names and types (order and nullability may differ)."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
