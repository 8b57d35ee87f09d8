"""Calendar helpers for zone-free timestamps.

They use casts only, never pattern formatting or ``date_trunc``: a cast of a
``TIMESTAMP_NTZ`` value never consults the session time zone, so labels and
day boundaries are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp (or a date unchanged)."""
    return _col(ts).cast("date")


def day_label(ts: Column | str) -> Column:
    """ISO day label ``yyyy-MM-dd`` of a timestamp or date; NULL stays NULL."""
    return _col(ts).cast("date").cast("string")


def midnight(ts: Column | str) -> Column:
    """Start of the calendar day of ``ts`` as a zone-free timestamp."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: 23:50 to 00:10 the next day is 1."""
    return F.datediff(to_day(end), to_day(start))


def hour_bucket(ts: Column | str) -> Column:
    """Zone-free number of the calendar hour of ``ts`` (hours since 1970),
    increasing with ``ts``; NULL stays NULL."""
    c = _col(ts)
    return F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * F.lit(24) + F.hour(c)


def microseconds(ts: Column | str) -> Column:
    """Microseconds since 1970 of a zone-free timestamp; NULL stays NULL."""
    c = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), c) + F.minute(c) * 60
    return hour_bucket(c) * (3600 * 1_000_000) + (seconds * 1_000_000).cast("long")
