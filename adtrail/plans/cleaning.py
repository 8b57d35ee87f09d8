"""Clean visits: one spelling per tag, one row per hit, unusable rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAGS = ("source", "medium", "campaign", "content")
VISIT_COLUMNS = ("visitor_id", "visit_date", "landing_page", *TAGS)


def clean_tag(tag: Column) -> Column:
    """``tag`` in lower case without spaces around it; an empty tag is a missing one."""
    return F.nullif(F.lower(F.trim(tag)), F.lit(""))


def clean_visits(sessions: DataFrame) -> DataFrame:
    """The usable visits with clean tags, and ``copies``: how many rows each one stands for.

    Rows that are equal once their tags are clean are one hit that was
    recorded repeatedly.  Counting starts before the shuffle, so the repeats
    of a busy crawler do not travel.
    """
    usable = sessions.where("visitor_id is not null and visit_date is not null")
    cleaned = usable.select("visitor_id", "visit_date", "landing_page", *(clean_tag(F.col(tag)).alias(tag) for tag in TAGS))
    return cleaned.groupBy(*VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def unusable_visits(sessions: DataFrame) -> DataFrame:
    """The visits that nothing can be credited to, unchanged, with the ``reason``."""
    missing = [F.when(F.col(name).isNull(), F.lit(f"no {name}")) for name in ("visitor_id", "visit_date")]
    return sessions.where("visitor_id is null or visit_date is null").withColumn("reason", F.concat_ws(", ", *missing))
