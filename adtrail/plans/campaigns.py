"""Campaign performance reports: daily, whole-period and per creative.

``campaign_daily`` reproduces the dashboard's source dataset including its
quirks: spend is merged across platforms as a set, so equal totals collapse
and different totals repeat the funnel row, and the join ignores case while
the grouping does not.  ``campaign_daily_full`` and ``campaign_economics``
keep every unit of spend instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import day_label, to_day
from adtrail.functions.ratios import rounded_ratio, safe_ratio
from adtrail.operators.funnel import UTM, campaign_funnel, daily_funnel, stack_and_total
from adtrail.operators.leads import AT_OR_AFTER, attach_lead
from adtrail.operators.ordering import top_n, with_position
from adtrail.operators.spend import all_spend, daily_spend_union
from adtrail.operators.visits import last_paid_visits
from adtrail.plans.attribution import attribution_inclusive, attribution_non_stale

CAMPAIGN_DAILY_COLUMNS = (
    "visit_date",
    "visitors_count",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
)


def funnel_of(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Daily funnel of the inclusive attribution, before spend is joined."""
    return daily_funnel(attribution_inclusive(sessions, leads))


def join_daily_spend(funnel: DataFrame, spend_union: DataFrame) -> DataFrame:
    """Left-join each funnel row to every spend total of its day whose tags
    equal its tags ignoring case; a NULL tag matches nothing."""
    s = spend_union.select(
        F.col("campaign_date").alias("_day"),
        F.lower("utm_source").alias("_src"),
        F.lower("utm_medium").alias("_med"),
        F.lower("utm_campaign").alias("_camp"),
        "total_cost",
    )
    cond = (
        (F.lower(funnel["utm_source"]) == s["_src"])
        & (F.lower(funnel["utm_medium"]) == s["_med"])
        & (F.lower(funnel["utm_campaign"]) == s["_camp"])
        & (funnel["visit_date"] == s["_day"])
    )
    return funnel.join(s, cond, "left").select(*CAMPAIGN_DAILY_COLUMNS)


def campaign_daily(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Daily performance per campaign: the attributed funnel per visit day
    and exact tags, repeated once per matching merged spend total."""
    return join_daily_spend(funnel_of(sessions, leads), daily_spend_union(ads))


def daily_stack(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> list[DataFrame]:
    """Funnel and spend per day label and exact tags, ready to be stacked."""
    funnel = funnel_of(sessions, leads)
    spend = all_spend(ads).groupBy(day_label("campaign_date").alias("visit_date"), *UTM).agg(
        F.sum("daily_spent").alias("total_cost")
    )
    return [funnel, spend]


def campaign_daily_full(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """One row per day and exact tags found in the funnel or the spend, with
    every unit of spend kept (its total equals all ad spend) and 0 where a
    side is missing."""
    full = stack_and_total(
        daily_stack(sessions, leads, ads),
        ["visit_date", *UTM],
        ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"],
    )
    return full.select(
        "visit_date", *UTM, "visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"
    )


def cost_per_lead_daily(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Per day over all campaigns: visitors, leads, cost, revenue, and the
    unrounded cost per lead and per visitor (NULL on a zero divisor)."""
    days = stack_and_total(
        daily_stack(sessions, leads, ads),
        ["visit_date"],
        ["visitors_count", "leads_count", "total_cost", "revenue"],
    )
    return days.select(
        "visit_date",
        "visitors_count",
        "leads_count",
        "total_cost",
        "revenue",
        safe_ratio("total_cost", "leads_count").alias("cpl"),
        safe_ratio("total_cost", "visitors_count").alias("cpu"),
    )


def revenue_response_fit(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Least-squares line of daily revenue on daily cost per traffic source,
    over the rows of ``campaign_daily_full``."""
    points = campaign_daily_full(sessions, leads, ads).select(
        "utm_source", F.col("total_cost").cast("double").alias("x"), F.col("revenue").cast("double").alias("y")
    )
    # Population moments per source; every division below is guarded, so a
    # source with one point or a constant cost gets NULL instead of an error.
    fit = points.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    r2 = (F.col("_cxy") * F.col("_cxy")) / (F.col("_vx") * F.col("_vy"))
    return fit.select(
        "utm_source",
        "n",
        F.when(defined, slope).alias("slope"),
        F.when(defined, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(defined & (F.col("_vy") > 0), r2).alias("r2"),
    )


def cost_per_visitor_of(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Dashboard metrics over daily campaign rows, optionally grouped by
    ``by``: cpu (0 when there are no visitors, rounded half up to cents),
    income (revenue with NULL as 0) and profit (income minus matched cost)."""
    grouped = daily.groupBy(*by) if by else daily.groupBy()
    sums = grouped.agg(
        F.sum("visitors_count").alias("_v"),
        F.sum("total_cost").alias("_c"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).alias("income"),
    )
    cpu = F.when(F.col("_v") == 0, F.lit(0.0)).otherwise(rounded_ratio("_c", "_v", 2))
    return sums.select(
        *(by or []),
        cpu.alias("cpu"),
        F.col("income").cast("bigint").alias("income"),
        (F.col("income") - F.col("_c")).cast("bigint").alias("profit"),
    )


def campaign_metrics_by_source(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """cpu, income and profit per exact utm_source over ``campaign_daily``."""
    return cost_per_visitor_of(campaign_daily(sessions, leads, ads), ["utm_source"])


def report_order() -> list:
    """Order of the daily campaign report: revenue first, NULL revenue last."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("total_cost").asc_nulls_last(),
    ]


def top_campaign_days(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame], n: int = 15) -> DataFrame:
    """The ``n`` day-and-campaign rows of ``campaign_daily`` with the highest
    attributed revenue, in report order, with their position."""
    head = top_n(campaign_daily(sessions, leads, ads), report_order(), n)
    return head.select(F.col("position").cast("int"), *CAMPAIGN_DAILY_COLUMNS)


def unmatched_spend(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Merged daily spend totals that match no funnel row (same day, tags
    equal ignoring case, NULL matching nothing), so the daily report omits them."""
    return unmatched_by(daily_spend_union(ads), funnel_of(sessions, leads))


def unmatched_by(spend: DataFrame, funnel: DataFrame) -> DataFrame:
    """The merged ``spend`` totals that match no row of ``funnel``."""
    funnel = funnel.select(
        F.col("visit_date").alias("_day"),
        F.lower("utm_source").alias("_src"),
        F.lower("utm_medium").alias("_med"),
        F.lower("utm_campaign").alias("_camp"),
    )
    cond = (
        (F.lower(spend["utm_source"]) == funnel["_src"])
        & (F.lower(spend["utm_medium"]) == funnel["_med"])
        & (F.lower(spend["utm_campaign"]) == funnel["_camp"])
        & (spend["campaign_date"] == funnel["_day"])
    )
    return spend.join(funnel, cond, "left_anti")


ECONOMICS_COLUMNS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "visitors_count",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
)


def economics_totals(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Whole-period funnel (non-stale attribution) and spend per exact tags;
    tags with spend only appear with zero counts."""
    funnel = campaign_funnel(attribution_non_stale(sessions, leads))
    spend = all_spend(ads).groupBy(*UTM).agg(F.sum("daily_spent").alias("total_cost"))
    totals = stack_and_total(
        [funnel, spend],
        list(UTM),
        ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"],
    )
    return totals.select(*ECONOMICS_COLUMNS)


def with_unit_costs(totals: DataFrame) -> DataFrame:
    """Add cpu, cpl, cppu (cost per visitor, lead, purchase) and roi in
    percent as unrounded doubles, NULL on a zero divisor."""
    return totals.select(
        *totals.columns,
        safe_ratio("total_cost", "visitors_count").alias("cpu"),
        safe_ratio("total_cost", "leads_count").alias("cpl"),
        safe_ratio("total_cost", "purchases_count").alias("cppu"),
        safe_ratio((F.col("revenue") - F.col("total_cost")) * F.lit(100), "total_cost").alias("roi"),
    )


def campaign_economics(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Whole-period cost, funnel, unit costs and ROI per campaign tags."""
    return with_unit_costs(economics_totals(sessions, leads, ads))


def roi_by_source(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Campaign economics summed per traffic source, with cpl and roi."""
    per_source = economics_totals(sessions, leads, ads).groupBy("utm_source").agg(
        *[
            F.sum(c).cast("bigint").alias(c)
            for c in ("visitors_count", "total_cost", "leads_count", "purchases_count", "revenue")
        ]
    )
    return per_source.select(
        *per_source.columns,
        safe_ratio("total_cost", "leads_count").alias("cpl"),
        safe_ratio((F.col("revenue") - F.col("total_cost")) * F.lit(100), "total_cost").alias("roi"),
    )


def roi_ranking(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Campaigns from worst to best ROI (undefined ROI last) with position."""
    econ = campaign_economics(sessions, leads, ads)
    order = [
        F.col("roi").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]
    ranked = with_position(econ.select(*UTM, "total_cost", "revenue", "roi"), order)
    return ranked.select(F.col("position").cast("int"), *UTM, "total_cost", "revenue", "roi")


def content_performance(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Attributed visitors, leads and revenue per campaign and creative of
    the last paid visit, next to the spend of the ads with those four tags."""
    visits = last_paid_visits(sessions, content=True)
    attributed = attach_lead(visits, leads, AT_OR_AFTER)
    keys = ["utm_source", "utm_medium", "utm_campaign", "utm_content"]
    funnel = attributed.groupBy(
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.col("content").alias("utm_content"),
    ).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.sum("amount").alias("revenue"),
    )
    spend = all_spend(ads).groupBy(*keys).agg(F.sum("daily_spent").alias("total_cost"))
    totals = stack_and_total([funnel, spend], keys, ["visitors_count", "leads_count", "revenue", "total_cost"])
    return totals.select(*keys, "visitors_count", "leads_count", "revenue", "total_cost")


def campaign_payback(sessions: DataFrame, leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """When each campaign's attributed revenue first covered its spend, and its deepest loss before or after.

    One row per exact tags (NULL is a value) with any spend.  Revenue counts on
    the day the attributed lead was created, spend on its own day.  A payback
    stays one even if later spend turns the balance negative again.  The
    balance runs over one row per campaign and day.
    """
    revenue = attribution_inclusive(sessions, leads).where("lead_id is not null").groupBy(*UTM, to_day("created_at").alias("day")).agg(F.sum("amount").alias("revenue"))
    spend = all_spend(ads).groupBy(*UTM, F.col("campaign_date").alias("day")).agg(
        F.sum("daily_spent").alias("total_cost"), F.max((F.col("daily_spent") > 0).cast("int")).alias("spent")
    )
    days = stack_and_total([revenue, spend], [*UTM, "day"], ["revenue", "total_cost", "spent"])
    to_date = Window.partitionBy(*UTM).orderBy("day")
    running = days.select(
        "*",
        F.sum(F.col("revenue") - F.col("total_cost")).over(to_date).alias("balance"),
        F.max("spent").over(to_date).alias("started"),
    )
    totals = running.groupBy(*UTM).agg(
        F.min(F.when(F.col("spent") > 0, F.col("day"))).alias("first_spend_date"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue").alias("revenue"),
        F.min(F.when((F.col("started") > 0) & (F.col("balance") >= 0), F.col("day"))).alias("payback_date"),
        F.greatest(-F.min("balance"), F.lit(0)).alias("max_deficit"),
    )
    return totals.where("first_spend_date is not null").select(
        *UTM, "first_spend_date", "total_cost", "revenue", "payback_date",
        F.datediff("payback_date", "first_spend_date").alias("payback_days"), "max_deficit",
    )
