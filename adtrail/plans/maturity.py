"""How a day's attributed figures settle as later visits and leads arrive.

A visitor counts on the day of their last paid visit, so a day's figures
depend on when one looks: a newer paid visit takes the visitor away, and a
lead that comes later is credited after the fact.  Attribution is not run
again for every age.  Each visitor adds and removes figures at the few ages
where their attribution changes, and running sums over those changes give the
figures at every age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.functions.rules import PAID_MEDIA, won_realised
from adtrail.operators.leads import LEAD_ORDER
from adtrail.operators.ordering import attach_row
from adtrail.operators.visits import paid_visits

#: Oldest age, in days after the visit day, that the report shows.
MOST_DAYS = 30
FIGURES = ("visitors_count", "leads_count", "purchases_count", "revenue")


def credited_days(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """One row per visitor and day with a paid visit: ``visit_date`` (the day), ``until`` and ``lead``.

    The visitor is credited to the day until the day ``until`` of their next
    paid visit (NULL: for good).  ``lead`` is the first lead at or after the
    day's last paid visit, if it comes before ``until``.  Leads are reduced to
    one per visitor and day before they meet the visits, so a visitor has no
    more rows in a task than the calendar has days.
    """
    visits = (
        paid_visits(sessions, media)
        .where("visitor_id is not null and visit_date is not null")
        .groupBy("visitor_id", to_day("visit_date").alias("day"))
        .agg(F.max("visit_date").alias("visit_at"))
    )
    dated = leads.where("visitor_id is not null and created_at is not null").withColumn("day", to_day("created_at"))
    # A lead on the day of a paid visit counts only at or after that day's last one.
    following = dated.join(visits, ["visitor_id", "day"], "left").where("visit_at is null or created_at >= visit_at")
    first_leads = following.groupBy("visitor_id", "day").agg(F.min(F.struct(*LEAD_ORDER)).alias("lead"))

    days = visits.select("visitor_id", "day", F.lit(True).alias("visited")).unionByName(first_leads, allowMissingColumns=True)
    so_far = Window.partitionBy("visitor_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("visited"), F.col("day"))).over(so_far)
    credited = days.withColumn("visit_date", latest).where("visit_date is not null").groupBy("visitor_id", "visit_date").agg(F.min("lead").alias("lead"))
    return credited.withColumn("until", F.lead("visit_date").over(Window.partitionBy("visitor_id").orderBy("visit_date")))


def changes(credited: DataFrame) -> DataFrame:
    """What each visitor adds to a day's figures at an age, and takes back when they leave the day."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    won = F.when(won_realised("lead.closing_reason", "lead.status_id"), one).otherwise(zero)
    of_lead = [F.when(F.col("lead").isNotNull(), one).otherwise(zero), won, F.coalesce("lead.amount", zero)]
    event = lambda day, figures: F.struct(F.datediff(day, "visit_date").alias("age_days"), *(value.alias(name) for name, value in zip(FIGURES, figures, strict=True)))
    arrives = event(F.col("visit_date"), [one, zero, zero, zero])
    converts = F.when(F.col("lead").isNotNull(), event(to_day("lead.created_at"), [zero, *of_lead]))
    leaves = F.when(F.col("until").isNotNull(), event(F.col("until"), [-value for value in (one, *of_lead)]))
    events = credited.select("visit_date", F.explode(F.array(arrives, converts, leaves)).alias("event")).where("event is not null")
    return events.groupBy("visit_date", "event.age_days").agg(*(F.sum(f"event.{name}").alias(name) for name in FIGURES))


def report_maturity(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA, most_days: int = MOST_DAYS) -> DataFrame:
    """Per visit day and age in days: the visitors, leads, purchases and revenue the day had at that age.

    Ages run from 0 to ``most_days`` or to the last day with any visit or
    lead.  Undated rows and visitors without an id do not count.
    """
    changed = changes(credited_days(sessions, leads, media))
    last = sessions.select("visit_date").unionByName(leads.select(F.col("created_at").alias("visit_date"))).agg(to_day(F.max("visit_date")).alias("_last"))
    ages = F.explode(F.sequence(F.lit(0), F.least(F.lit(most_days), F.datediff("_last", "visit_date"))))
    grid = attach_row(changed.select("visit_date").distinct(), last).select("visit_date", ages.alias("age_days"))
    filled = grid.join(changed, ["visit_date", "age_days"], "left")
    so_far = Window.partitionBy("visit_date").orderBy("age_days")
    return filled.select("visit_date", "age_days", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in FIGURES))
