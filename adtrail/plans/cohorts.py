"""Whether visitors come back, by the week and channel of their first visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.functions.rules import won_sale
from adtrail.operators.funnel import stack_and_total
from adtrail.plans.journeys import journey_channel


def week_of(moment: str) -> Column:
    """The Monday of the week."""
    return F.trunc(to_day(moment), "week")


def visitor_cohorts(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per cohort and week with any visit or lead of it: active visitors, and buyers and revenue so far.

    Visits are reduced to one row per visitor and week before they meet the
    visitor's cohort.  Leads before a visitor's first visit do not count, and
    repeated rows count once.
    """
    visits = sessions.where("visitor_id is not null and visit_date is not null").select("visitor_id", "visit_date", journey_channel().alias("channel"))
    first = visits.groupBy("visitor_id").agg(F.min(F.struct("visit_date", "channel")).alias("first"))
    cohorts = first.select("visitor_id", F.col("first.visit_date").alias("since"), F.col("first.channel").alias("channel"), week_of("first.visit_date").alias("cohort_week"))
    cohort = ["cohort_week", "channel"]

    active = visits.select("visitor_id", week_of("visit_date").alias("week")).distinct().join(cohorts, "visitor_id")
    own = leads.distinct().join(cohorts, "visitor_id").where("created_at >= since").withColumn("week", week_of("created_at"))
    first_sales = own.where(won_sale()).groupBy("visitor_id", *cohort).agg(F.min("week").alias("week"))
    weeks = stack_and_total(
        [
            active.groupBy(*cohort, "week").agg(F.count(F.lit(1)).alias("active_visitors")),
            own.groupBy(*cohort, "week").agg(F.sum("amount").alias("revenue_to_date")),
            first_sales.groupBy(*cohort, "week").agg(F.count(F.lit(1)).alias("buyers_to_date")),
        ],
        [*cohort, "week"], ["active_visitors", "buyers_to_date", "revenue_to_date"],
    )
    to_date = Window.partitionBy(*cohort).orderBy("week")
    return weeks.select(
        *cohort,
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        F.first("active_visitors").over(to_date).alias("cohort_size"),  # all of them visit in the first week
        "active_visitors",
        *(F.sum(name).over(to_date).alias(name) for name in ("buyers_to_date", "revenue_to_date")),
    )
