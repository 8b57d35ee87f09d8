"""How long attributed leads take, and what happened per lead date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.dates import days_between, to_day
from adtrail.functions.rules import won_realised
from adtrail.operators.funnel import UTM
from adtrail.plans.attribution import attribution_inclusive


def attributed_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Inclusive attribution restricted to visitors that got a lead."""
    return attribution_inclusive(sessions, leads).where(F.col("lead_id").isNotNull())


def leads_by_close_date(attributed: DataFrame) -> DataFrame:
    """Attributed leads (won or not) per calendar date of creation."""
    return attributed.groupBy(to_day("created_at").alias("date_close")).agg(
        F.count(F.lit(1)).alias("leads_count")
    )


def days_to_close(attributed: DataFrame) -> DataFrame:
    """Histogram of calendar days from the last paid visit to the attributed lead."""
    return attributed.groupBy(
        days_between("created_at", "visit_date").alias("days_close")
    ).agg(F.count(F.lit(1)).alias("leads_count"))


def days_per_campaign(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Attributed leads with a dated visit and their days to close."""
    dated = attributed_leads(sessions, leads).where(F.col("visit_date").isNotNull())
    return dated.select(*UTM, days_between("created_at", "visit_date").alias("days"))


def days_to_close_by_campaign(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads and the minimum, maximum and mean days to close per campaign."""
    return days_per_campaign(sessions, leads).groupBy(*UTM).agg(
        F.count(F.lit(1)).alias("leads"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").alias("avg_days"),
    )


def revenue_by_lead_date(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Attributed leads, purchases and revenue per lead creation date."""
    return attributed_leads(sessions, leads).groupBy(to_day("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(won_realised(), F.lit(1))).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
