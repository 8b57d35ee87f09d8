"""Paid visits and their order per visitor.

A visitor is a ``visitor_id``; all NULL ids together form one visitor, as SQL
grouping and window partitioning treat them.  "Latest" orders by
``visit_date`` descending with a NULL date counted as the newest (NULLs
sort first in the descending order), then by the tags ascending with NULLs
last, so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import hour_bucket
from adtrail.functions.rules import PAID_MEDIA, is_paid

VISIT_TAGS = ("source", "medium", "campaign")
UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def paid_visits(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Visits whose medium is exactly one of ``media`` (pushed to the scan)."""
    return sessions.where(is_paid("medium", media))


def with_utm_names(visits: DataFrame, content: bool = False) -> DataFrame:
    """Rename the visit tags to their reporting names ``utm_*``."""
    cols = [
        F.col("visitor_id"),
        F.col("visit_date"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ]
    if content:
        cols.append(F.col("content").alias("utm_content"))
    return visits.select(*cols)


def paid_sessions(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Every paid visit row with its tags renamed; repeated rows stay."""
    return with_utm_names(paid_visits(sessions, media), content=True)


def latest_first(content: bool = False) -> list[Column]:
    """Sort order that puts a visitor's latest visit first."""
    keys = [F.col("visit_date").desc_nulls_first()]
    keys += [F.col(c).asc_nulls_last() for c in VISIT_TAGS]
    if content:
        keys.append(F.col("content").asc_nulls_last())
    return keys


def earliest_first(content: bool = False) -> list[Column]:
    """Sort order that puts a visitor's earliest dated visit first."""
    keys = [F.col("visit_date").asc_nulls_last()]
    keys += [F.col(c).asc_nulls_last() for c in VISIT_TAGS]
    if content:
        keys.append(F.col("content").asc_nulls_last())
    return keys


def rank_visits(visits: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Number each visitor's rows 1, 2, ... in ``order``."""
    w = Window.partitionBy("visitor_id").orderBy(*order)
    return visits.withColumn(name, F.row_number().over(w))


def first_per_visitor(visits: DataFrame, order: list[Column]) -> DataFrame:
    """Keep the first row of each visitor in ``order``.

    ``row_number() == 1`` lets Catalyst insert a partial window group limit
    before the shuffle, so a visitor with millions of rows (a crawler cookie)
    is cut to one row per input partition on the map side.
    """
    ranked = rank_visits(visits, order, "_rank")
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def last_paid_visits(
    sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA, content: bool = False
) -> DataFrame:
    """One row per visitor: their latest paid visit (visitor_id, visit_date,
    source, medium, campaign and optionally content)."""
    cols = ["visitor_id", "visit_date", *VISIT_TAGS] + (["content"] if content else [])
    return first_per_visitor(paid_visits(sessions, media).select(*cols), latest_first(content))


def first_paid_visits(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """One row per visitor: their earliest paid visit with a known date."""
    dated = paid_visits(sessions, media).where(F.col("visit_date").isNotNull())
    return first_per_visitor(dated.select("visitor_id", "visit_date", *VISIT_TAGS), earliest_first())


def latest_paid_dates(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per visitor with a paid visit: the date of the latest paid visit, NULL
    when one of them is undated (an undated visit counts as the newest).

    It equals the visit_date of ``last_paid_visits`` but is a plain hash
    aggregate of two columns, merged partially on the map side.
    """
    paid = paid_visits(sessions, media)
    agg = paid.groupBy("visitor_id").agg(
        F.max("visit_date").alias("_max"),
        F.max(F.col("visit_date").isNull().cast("int")).alias("_undated"),
    )
    return agg.select("visitor_id", F.when(F.col("_undated") == 0, F.col("_max")).alias("visit_date"))


def rank_visits_spread(visits: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Number each visitor's rows 1, 2, ... in ``order``, which must start
    with ``visit_date`` descending, NULLs first.

    Rows are numbered inside (visitor, hour of visit) groups, so the rows of
    one visitor with a huge share of all visits are spread over as many
    tasks as that visitor has hours.  Each group's offset is the number of
    the visitor's rows in newer hours, from one count row per visitor and
    hour.
    """
    hour = hour_bucket("visit_date")
    bucketed = visits.withColumn("_hour", hour)
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("visitor_id", "_hour").orderBy(*order))
    )
    counts = bucketed.groupBy("visitor_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    newer_first = Window.partitionBy("visitor_id").orderBy(F.col("_hour").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        F.col("visitor_id").alias("_vid"),
        F.col("_hour").alias("_h"),
        F.coalesce(F.sum("_n").over(newer_first), F.lit(0)).alias("_offset"),
    )
    joined = local.join(
        offsets,
        local["visitor_id"].eqNullSafe(offsets["_vid"]) & local["_hour"].eqNullSafe(offsets["_h"]),
        "inner",
    )
    return joined.select(
        *visits.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(name)
    )


#: Groups into which visitors are dealt by a hash to find the busy ones.
VISITOR_GROUPS = 65_536
#: Most visits of a group of visitors that may meet in one task.
MOST_TOGETHER = 10_000


def _visitor_group() -> Column:
    return F.pmod(F.xxhash64("visitor_id"), F.lit(VISITOR_GROUPS))


def busy_groups(visits: DataFrame) -> DataFrame:
    """The groups of visitors with a busy one, such as a crawler cookie.

    Rows are counted per group and not per visitor, so only small counts are
    shuffled.  Ordinary visitors in a busy group are treated as busy too.
    """
    counts = visits.groupBy(_visitor_group().alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > MOST_TOGETHER).select("_group")


def of_busy(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``rows`` whose visitor is in one of the busy ``groups``; these need to spread over several tasks."""
    return rows.withColumn("_group", _visitor_group()).join(F.broadcast(groups), "_group", "left_semi").drop("_group")


def of_ordinary(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The other ``rows``: all of a visitor's can meet in one task, so one shuffle by visitor serves every step."""
    return rows.withColumn("_group", _visitor_group()).join(F.broadcast(groups), "_group", "left_anti").drop("_group")


def join_per_visitor(visits: DataFrame, visitors: DataFrame, how: str = "inner", splits: int = 16) -> DataFrame:
    """Join ``visits`` to ``visitors``, which has one row per ``visitor_id``.

    A visitor's visits are split by a hash of their time and the visitor's
    row is repeated per split, so the visits of a crawler cookie spread over
    ``splits`` tasks instead of one.
    """
    keyed = visits.withColumn("_split", F.pmod(F.xxhash64("visit_date"), F.lit(splits)).cast("int"))
    repeated = visitors.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    return keyed.join(repeated, ["visitor_id", "_split"], how).drop("_split")
