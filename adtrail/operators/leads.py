"""Attach one lead to each visitor's chosen visit.

The visit side has one row per visitor.  It is joined to the visitor's leads
and grouped back to one row with the first of them.  Ranking the visits, the
join and the grouping all share one partitioning by visitor, so the visits are
read and shuffled once.  All leads of one visitor meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
LEAD_ORDER = ("created_at", "lead_id", "amount", "closing_reason", "status_id")

# Time rules relating a lead to the chosen visit.
AFTER = "after"  # created_at > visit_date
AT_OR_AFTER = "at_or_after"  # created_at >= visit_date
NON_STALE = "non_stale"  # any lead; leads older than the visit rank last


def attach_lead(visits: DataFrame, leads: DataFrame, rule: str = AFTER) -> DataFrame:
    """Add the lead columns of each visitor's chosen lead to ``visits``.

    ``visits`` holds one row per visitor with ``visitor_id`` and
    ``visit_date``.  With ``AFTER`` or ``AT_OR_AFTER`` the chosen lead is the
    earliest qualifying one (then the lowest ``lead_id``); a visitor without
    one keeps NULL lead columns.  With ``NON_STALE`` every lead of the visitor
    qualifies, leads created before the visit rank after all others, and an
    extra boolean column ``stale`` tells whether the chosen lead is such a
    lead.
    """
    lead = leads.select(F.col("visitor_id").alias("_lead_of"), *LEAD_COLUMNS)
    qualifies = visits["visitor_id"] == lead["_lead_of"]
    if rule == AFTER:
        qualifies &= lead["created_at"] > visits["visit_date"]
    elif rule == AT_OR_AFTER:
        qualifies &= lead["created_at"] >= visits["visit_date"]
    elif rule != NON_STALE:
        raise ValueError(f"unknown lead rule {rule!r}")

    # Earliest lead first, then the lowest lead number; the other columns
    # only make the choice deterministic when a lead number repeats.
    order, added = [F.col(c) for c in LEAD_ORDER], []
    if rule == NON_STALE:
        stale = F.coalesce(F.col("created_at") < F.col("visit_date"), F.lit(False))
        order = [stale.alias("stale"), F.col("created_at").isNull().alias("_no_date"), *order]
        added = [F.coalesce("_lead.stale", F.lit(False)).alias("stale")]
    first = F.min(F.when(F.col("_lead_of").isNotNull(), F.struct(*order)))
    chosen = visits.join(lead, qualifies, "left").groupBy(*visits.columns).agg(first.alias("_lead"))
    return chosen.select(*visits.columns, *(F.col(f"_lead.{c}").alias(c) for c in LEAD_COLUMNS), *added)
