"""Why the daily campaign report differs from the CRM's and the ad platforms' totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.funnel import UTM
from adtrail.operators.visits import latest_paid_dates
from adtrail.plans.spend import total_ad_spend


def lead_amounts(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row: the amounts of all leads, of repeated rows, and of distinct leads by how they relate to the latest paid visit."""
    counted = leads.groupBy(*leads.columns).agg(F.count(F.lit(1)).alias("copies"))
    visits = latest_paid_dates(sessions).withColumnRenamed("visit_date", "latest").withColumn("clicked", F.lit(True))
    related = counted.join(visits, "visitor_id", "left")
    follows = F.coalesce(F.col("created_at") >= F.col("latest"), F.lit(False))
    amount = F.col("amount")
    return related.agg(
        F.sum(amount * F.col("copies")).alias("crm"),
        F.sum(amount * (F.col("copies") - 1)).alias("repeated"),
        F.sum(F.when(F.col("clicked").isNull(), amount)).alias("not_clicked"),
        F.sum(F.when(F.col("clicked") & ~follows, amount)).alias("before_visit"),
        F.sum(F.when(F.col("clicked") & follows, amount)).alias("after_visit"),
    )


def report_reconciliation(
    sessions: DataFrame, leads: DataFrame, ads: list[DataFrame], funnel: DataFrame, daily: DataFrame, merged_spend: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """The steps from each outside total to the daily report's own, one per row; deductions are negative.

    ``funnel``, ``merged_spend``, ``unmatched`` and ``daily`` are the parts of
    the daily report.  Revenue gets lost with leads that no paid visit earned
    and repeats where a funnel row meets several spend totals.  Cost gets lost
    where platforms report equal totals or no visitor matches, and repeats
    where a spend total meets several funnel rows.
    """
    repeats = daily.groupBy("visit_date", *UTM).agg(F.max("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    parts = [
        lead_amounts(sessions, leads),
        total_ad_spend(ads).withColumnRenamed("consumption", "platforms"),
        funnel.agg(F.sum("revenue").alias("chosen")),
        repeats.agg(F.sum(F.col("revenue") * (F.col("rows") - 1)).alias("revenue_again")),
        merged_spend.agg(F.sum("total_cost").alias("merged")),
        unmatched.agg(F.sum("total_cost").alias("unmatched")),
        daily.agg(F.sum("revenue").alias("income"), F.sum("total_cost").alias("cost")),
    ]
    # Every part has one row, so the maximum of a column is its one value.
    stacked = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    figures = stacked.agg(*(F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias(name) for name in stacked.columns))
    of = F.col
    sides = {
        "revenue": {
            "crm_total": of("crm"), "repeated_leads": -of("repeated"), "no_paid_visit": -of("not_clicked"), "before_last_visit": -of("before_visit"),
            "other_lead_chosen": of("chosen") - of("after_visit"), "repeated_by_spend": of("revenue_again"), "report_total": of("income"),
        },
        "cost": {
            "platform_total": of("platforms"), "merged": of("merged") - of("platforms"), "unmatched": -of("unmatched"),
            "repeated": of("cost") - (of("merged") - of("unmatched")), "report_total": of("cost"),
        },
    }
    lines = [
        F.struct(F.lit(side).alias("side"), F.lit(position).alias("position"), F.lit(item).alias("item"), amount.alias("amount"))
        for side, items in sides.items() for position, (item, amount) in enumerate(items.items(), 1)
    ]
    return figures.select(F.inline(F.array(*lines)))
