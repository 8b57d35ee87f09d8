"""Last-paid-click attribution and the reports built directly on it.

A visitor is credited to their latest paid visit, whether or not a lead
follows it; this is not an as-of join, so a lead between two paid visits is
lost.  Three time rules relate the lead to that visit: strictly after
(``last_paid_click``), at or after (``attribution_inclusive``, the basis of
the daily reports) and any time but not before (``attribution_non_stale``,
the basis of campaign economics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import microseconds, midnight
from adtrail.functions.rules import PAID_MEDIA, is_paid
from adtrail.operators.leads import AFTER, AT_OR_AFTER, LEAD_COLUMNS, NON_STALE, attach_lead
from adtrail.operators.ordering import top_n
from adtrail.operators.visits import (
    VISIT_TAGS,
    earliest_first,
    first_paid_visits,
    join_per_visitor,
    last_paid_visits,
    latest_first,
    latest_paid_dates,
    paid_sessions,
    paid_visits,
    rank_visits_spread,
)

ATTRIBUTION_COLUMNS = (
    "visitor_id",
    "visit_date",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    *LEAD_COLUMNS,
)


def _report_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *LEAD_COLUMNS,
    )


def last_paid_click(
    sessions: DataFrame, leads: DataFrame, inclusive: bool = False, media: tuple[str, ...] = PAID_MEDIA
) -> DataFrame:
    """One row per visitor with a paid visit: the latest paid visit and the
    earliest lead created strictly after it (at or after it when
    ``inclusive``), else NULL lead columns."""
    visits = last_paid_visits(sessions, media)
    rule = AT_OR_AFTER if inclusive else AFTER
    return _report_columns(attach_lead(visits, leads, rule))


def attribution_inclusive(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Last-paid-click attribution where a lead at the visit's instant counts."""
    return last_paid_click(sessions, leads, inclusive=True, media=media)


def attribution_non_stale(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """The latest paid visit with the visitor's earliest lead not older than
    it (a lead without date counts as not older, but ranks after dated
    ones).  A visitor whose leads are all older than the visit is dropped;
    one without leads stays with NULL lead columns.  ``visit_day`` is the
    midnight of the visit and a missing amount is 0."""
    visits = last_paid_visits(sessions, media)
    chosen = attach_lead(visits, leads, NON_STALE).where(~F.col("stale"))
    return chosen.select(
        "visitor_id",
        midnight("visit_date").alias("visit_day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        "lead_id",
        "created_at",
        F.coalesce(F.col("amount"), F.lit(0).cast("bigint")).alias("amount"),
        "closing_reason",
        "status_id",
    )


def first_paid_click(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """First-touch attribution: the earliest dated paid visit of each visitor
    and the earliest lead at or after it."""
    visits = first_paid_visits(sessions, media)
    return _report_columns(attach_lead(visits, leads, AT_OR_AFTER))


def last_paid_visit(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Each visitor's latest paid visit (ties broken by all four tags) and
    their number of paid visit rows.

    Both come from one aggregate, merged before the shuffle: the latest visit
    is the smallest sort key, with the time negated and missing tags last.
    """
    tags = (*VISIT_TAGS, "content")
    key = [F.col("visit_date").isNotNull().alias("dated"), (-microseconds("visit_date")).alias("age")]
    for tag in tags:
        key += [F.col(tag).isNull().alias(f"no_{tag}"), F.col(tag)]
    latest = paid_visits(sessions, media).groupBy("visitor_id").agg(
        F.min(F.struct(*key, "visit_date")).alias("visit"), F.count(F.lit(1)).alias("paid_visits")
    )
    return latest.select("visitor_id", "visit.visit_date", *(F.col(f"visit.{tag}").alias(f"utm_{tag}") for tag in tags), "paid_visits")


def paid_visit_rank(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Every paid visit row numbered per visitor from newest to oldest."""
    paid = paid_visits(sessions, media).select("visitor_id", "visit_date", "source", "medium", "campaign", "content")
    ranked = rank_visits_spread(paid, latest_first(content=True), "rn")
    return ranked.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.col("content").alias("utm_content"),
        "rn",
    )


def attribution_rule_diff(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Visitors whose chosen lead differs between the strict and the
    inclusive time rule (only leads at the visit's exact instant differ).

    Both choices come out of one join and one aggregation: the inclusive
    lead is the minimum over leads at or after the visit, the strict one the
    minimum over those strictly after it.
    """
    visits = latest_paid_dates(sessions, media)
    v = visits.select(F.col("visitor_id").alias("_vid"), F.col("visit_date").alias("_vdate"))
    lead = leads.select("visitor_id", "lead_id", "created_at")
    pairs = v.join(lead, (v["_vid"] == lead["visitor_id"]) & (lead["created_at"] >= v["_vdate"]), "inner")
    key = F.struct("created_at", "lead_id")
    best = pairs.groupBy("_vid").agg(
        F.min(key).alias("_incl"),
        F.min(F.when(F.col("created_at") > F.col("_vdate"), key)).alias("_strict"),
    )
    diff = best.where(~F.col("_strict.lead_id").eqNullSafe(F.col("_incl.lead_id")))
    joined = visits.join(diff, visits["visitor_id"] == diff["_vid"], "inner")
    return joined.select(
        "visitor_id",
        "visit_date",
        F.col("_strict.lead_id").alias("strict_lead_id"),
        F.col("_incl.lead_id").alias("inclusive_lead_id"),
    )


def stale_lead_visitors(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Paid visitors that campaign economics drops: they have leads, and all
    of them were created before the visitor's latest paid visit."""
    visits = latest_paid_dates(sessions, media)
    per_visitor = leads.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.max("created_at").alias("last_lead_at"),
        # A lead without date is never older than the visit.
        F.max(F.col("created_at").isNull().cast("int")).alias("_undated"),
    )
    joined = visits.join(per_visitor, "visitor_id", "inner")
    stale = (F.col("_undated") == 0) & (F.col("last_lead_at") < F.col("visit_date"))
    return joined.where(stale).select(
        "visitor_id", F.col("visit_date").alias("last_visit"), "leads", "last_lead_at"
    )


def top_attributed_leads(sessions: DataFrame, leads: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` attributed visitors with the largest lead amounts."""
    attributed = last_paid_click(sessions, leads)
    order = [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("visitor_id").asc_nulls_last(),
    ]
    head = top_n(attributed, order, n)
    return head.select(
        F.col("position").cast("int"),
        "visitor_id",
        "visit_date",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "lead_id",
        "amount",
    )


def unattributed_leads(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Distinct leads not credited by the inclusive attribution, with the
    reason: ``no_paid_visit``, ``before_last_visit`` or ``other_lead_chosen``."""
    visits = last_paid_visits(sessions, media)
    chosen = attach_lead(visits, leads, AT_OR_AFTER).select(
        F.col("visitor_id").alias("_vid"),
        F.col("visit_date").alias("_last_visit"),
        F.col("lead_id").alias("_chosen"),
        F.lit(True).alias("_has_paid"),
    )
    distinct_leads = leads.select("lead_id", "visitor_id", "created_at").distinct()
    joined = distinct_leads.join(chosen, distinct_leads["visitor_id"] == chosen["_vid"], "left")
    credited = F.coalesce(F.col("lead_id") == F.col("_chosen"), F.lit(False))
    reason = (
        F.when(F.col("_has_paid").isNull(), F.lit("no_paid_visit"))
        .when(
            F.col("created_at").isNull()
            | F.col("_last_visit").isNull()
            | (F.col("created_at") < F.col("_last_visit")),
            F.lit("before_last_visit"),
        )
        .otherwise(F.lit("other_lead_chosen"))
    )
    return joined.where(~credited).select("lead_id", "visitor_id", "created_at", reason.alias("reason"))


def visits_before_lead(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """For each visitor with an attributed lead, their visits of any channel
    up to the lead: total, paid, and distinct sources."""
    attributed = attribution_inclusive(sessions, leads, media).where(F.col("lead_id").isNotNull())
    visits = sessions.select("visitor_id", "visit_date", "source", "medium")
    joined = join_per_visitor(visits, attributed.select("visitor_id", "lead_id", "created_at")).where("visit_date <= created_at")
    counted = joined.groupBy("visitor_id", "lead_id").agg(
        F.count("visit_date").alias("visits"),
        F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid_visits"),
        F.count_distinct("source").alias("channels"),
    )
    return counted.select("visitor_id", "lead_id", "visits", "paid_visits", "channels")


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per exact campaign tags: visitors, leads and revenue credited by
    last-touch attribution (latest paid visit) and by first-touch
    attribution (earliest dated paid visit), both with the lead at or after
    the visit; missing amounts count 0, and a side without rows counts 0.

    It shows which campaigns open journeys and which close them.
    """
    from adtrail.operators.funnel import stack_and_total

    def credited(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
            F.count("visitor_id").alias(f"{prefix}_visitors"),
            F.count("lead_id").alias(f"{prefix}_leads"),
            F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias(f"{prefix}_revenue"),
        )

    last = credited(attribution_inclusive(sessions, leads, media), "last_touch")
    first = credited(first_paid_click(sessions, leads, media), "first_touch")
    measures = [f"{p}_{m}" for p in ("last_touch", "first_touch") for m in ("visitors", "leads", "revenue")]
    return stack_and_total([last, first], ["utm_source", "utm_medium", "utm_campaign"], measures)


def linear_touch_attribution(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per exact campaign tags: paid touches and the leads and revenue they
    are credited with when each attributed lead is split evenly over its
    visitor's paid visits.

    The attributed lead is the one of ``attribution_inclusive`` (lead at or
    after the latest paid visit).  The visitor's touches are their dated
    paid visits up to the lead's creation, the latest paid visit among them;
    each touch receives ``1 / touches`` of the lead and of its amount
    (missing amounts count 0).  Columns: utm_source, utm_medium,
    utm_campaign, touches, credited_leads, credited_revenue.

    Touches are first counted per visitor and campaign, merged on the map
    side, so a visitor with very many visits reaches the per-visitor total
    as one row per campaign it touched; the total is a window over those
    rows.  The attribution itself is computed once.
    """
    won = (
        attribution_inclusive(sessions, leads, media)
        .where(F.col("lead_id").isNotNull())
        .select(
            "visitor_id",
            F.col("created_at").alias("_until"),
            F.coalesce(F.col("amount"), F.lit(0)).cast("double").alias("_amount"),
        )
    )
    visits = paid_visits(sessions, media).select("visitor_id", "visit_date", *VISIT_TAGS)
    touches = join_per_visitor(visits, won).where("visit_date <= _until")
    per_campaign = touches.groupBy("visitor_id", *VISIT_TAGS).agg(
        F.count(F.lit(1)).alias("_c"), F.max("_amount").alias("_amount")
    )
    share = F.col("_c") / F.sum("_c").over(Window.partitionBy("visitor_id"))
    weighted = per_campaign.select(*VISIT_TAGS, "_c", "_amount", share.alias("_share"))
    return weighted.groupBy(
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign")
    ).agg(
        F.sum("_c").alias("touches"),
        F.sum("_share").alias("credited_leads"),
        F.sum(F.col("_share") * F.col("_amount")).alias("credited_revenue"),
    )


__all__ = [
    "ATTRIBUTION_COLUMNS",
    "attribution_inclusive",
    "attribution_model_comparison",
    "attribution_non_stale",
    "attribution_rule_diff",
    "earliest_first",
    "first_paid_click",
    "last_paid_click",
    "last_paid_visit",
    "linear_touch_attribution",
    "paid_sessions",
    "paid_visit_rank",
    "stale_lead_visitors",
    "top_attributed_leads",
    "unattributed_leads",
    "visits_before_lead",
]
