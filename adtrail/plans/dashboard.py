"""Scalar figures of the marketing dashboard.

Each figure is a one-row frame.  ``dashboard_kpis`` gathers them all in one
row by stacking the one-row frames (NULL-padded ``UNION ALL``) and taking
the one non-NULL value per column, which needs no cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.ratios import rounded_ratio
from adtrail.functions.rules import has_payment
from adtrail.plans.campaigns import cost_per_visitor_of
from adtrail.plans.spend import total_ad_spend


def funnel_conversion_of(funnel: DataFrame) -> DataFrame:
    """Percent of attributed visitors who left a lead and of leads that
    became purchases, over daily funnel rows, rounded half up to cents from
    the exact quotient; NULL on a zero divisor."""
    sums = funnel.agg(
        F.sum("visitors_count").alias("_v"),
        F.sum("leads_count").alias("_l"),
        F.sum("purchases_count").alias("_p"),
    )
    return sums.select(
        rounded_ratio(F.col("_l") * F.lit(100), F.col("_v"), 2).alias("conversion_leads"),
        rounded_ratio(F.col("_p") * F.lit(100), F.col("_l"), 2).alias("conversion_paid"),
    )


def cost_per_visitor(daily: DataFrame) -> DataFrame:
    """Cost per attributed visitor over the daily campaign table."""
    return cost_per_visitor_of(daily).select("cpu")


def attributed_income(daily: DataFrame) -> DataFrame:
    """Attributed revenue over the daily campaign table, NULL as 0."""
    return cost_per_visitor_of(daily).select("income")


def attributed_profit(daily: DataFrame) -> DataFrame:
    """Attributed revenue minus the cost matched to it."""
    return cost_per_visitor_of(daily).select("profit")


def lead_count(leads: DataFrame) -> DataFrame:
    """Every lead row, attributed or not; NULL on an empty table."""
    return leads.agg(F.sum(F.lit(1)).cast("bigint").alias("leads_count"))


def purchase_count(leads: DataFrame) -> DataFrame:
    """Leads that paid something (amount > 0); NULL on an empty table."""
    return leads.agg(F.sum(has_payment()).cast("bigint").alias("purchases_count"))


def total_revenue(leads: DataFrame) -> DataFrame:
    """Sum of all lead amounts, attributed or not."""
    return leads.agg(F.sum("amount").cast("bigint").alias("revenue"))


def lead_totals(leads: DataFrame) -> DataFrame:
    """lead_count, purchase_count and total_revenue in one pass."""
    return leads.agg(
        F.sum(F.lit(1)).cast("bigint").alias("leads_count"),
        F.sum(has_payment()).cast("bigint").alias("purchases_count"),
        F.sum("amount").cast("bigint").alias("revenue"),
    )


def visit_figures(sessions: DataFrame) -> DataFrame:
    """channel_count and the visit totals from one pass over the visits.

    Visits are counted per source and visitor first, so the distinct counts
    work on those few rows.
    """
    pairs = sessions.groupBy("source", "visitor_id").agg(F.count("visitor_id").alias("_visits"))
    return pairs.agg(
        F.count_distinct("source").alias("channel_count"),
        F.coalesce(F.sum("_visits"), F.lit(0)).alias("count_all"),
        F.count_distinct("visitor_id").alias("count_distinct"),
    )


KPI_COLUMNS = (
    "channel_count",
    "count_all",
    "count_distinct",
    "leads_count",
    "purchases_count",
    "revenue",
    "consumption",
    "conversion_leads",
    "conversion_paid",
    "cpu",
    "income",
    "profit",
)


def dashboard_kpis(
    sessions: DataFrame, leads: DataFrame, ads: list[DataFrame], funnel: DataFrame, daily: DataFrame
) -> DataFrame:
    """Every scalar dashboard figure in one row.

    ``funnel`` is the daily funnel before spend and ``daily`` the daily
    campaign table; pass stored copies so all figures come from one read.
    """
    parts = [
        visit_figures(sessions),
        lead_totals(leads),
        total_ad_spend(ads),
        funnel_conversion_of(funnel),
        cost_per_visitor_of(daily),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in KPI_COLUMNS])


def chart_points(chart: str, series: DataFrame, along: str, measures: list[str]) -> DataFrame:
    """One row per point of ``series`` and measure, the points numbered by ascending ``along``, NULL last.

    A chart has one point per calendar day or number of days, which bounds the
    rows that are numbered together.
    """
    position = F.row_number().over(Window.partitionBy(F.lit(chart)).orderBy(F.col(along).asc_nulls_last()))
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in measures))
    numbered = series.select(position.alias("position"), F.col(along).cast("string").alias("label"), values.alias("points"))
    return numbered.select(F.lit(chart).alias("chart"), "position", "label", F.inline("points"))


def dashboard_charts(organic: DataFrame, close_dates: DataFrame, close_days: DataFrame, daily: DataFrame) -> DataFrame:
    """The points of every dashboard chart in display order, in one table.

    ``daily`` is the daily campaign table, which the return figures come from;
    the other frames are the reports drawn as series.
    """
    figures = cost_per_visitor_of(daily).withColumn("nothing", F.lit(None).cast("string"))
    return reduce(DataFrame.unionByName, [
        chart_points("organic_vs_spend", organic, "visit_date", ["total_cost", "count_organic"]),
        chart_points("leads_by_close_date", close_dates, "date_close", ["leads_count"]),
        chart_points("days_to_close", close_days, "days_close", ["leads_count"]),
        chart_points("return", figures, "nothing", ["cpu", "income", "profit"]),
    ])
