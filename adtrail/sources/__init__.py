"""Declared schemas, validated table readers and the raw-export load jobs."""

from adtrail.sources.schemas import (
    ADS_SCHEMA,
    LEADS_SCHEMA,
    SESSIONS_SCHEMA,
    SchemaMismatch,
)
from adtrail.sources.tables import Inputs, load_inputs, read_table

__all__ = [
    "ADS_SCHEMA",
    "LEADS_SCHEMA",
    "SESSIONS_SCHEMA",
    "SchemaMismatch",
    "Inputs",
    "load_inputs",
    "read_table",
]
