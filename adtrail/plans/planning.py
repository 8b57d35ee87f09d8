"""Spend planning: a forecast of next week's spend and a budget reallocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.ordering import attach_row
from adtrail.operators.spend import SPEND_TAGS, all_spend
from adtrail.plans.campaigns import economics_totals


def daily_spend_forecast(ads: list[DataFrame], horizon: int = 7) -> DataFrame:
    """Forecast each campaign's daily spend for the ``horizon`` days after
    the last spend day in the data.

    Per exact campaign tags the daily totals of both platforms (a day
    without spend counts 0 between the campaign's first and last day) are
    fitted with a least-squares trend over the day index plus the mean
    residual of each weekday; forecasts are floored at 0.  A campaign
    without spend on the last ``horizon`` days of the data has ended and is
    forecast to spend nothing on any day.
    """
    rows = all_spend(ads).where(F.col("campaign_date").isNotNull())
    daily = rows.groupBy(*SPEND_TAGS, "campaign_date").agg(F.sum("daily_spent").alias("spend"))
    spans = daily.groupBy(*SPEND_TAGS).agg(F.min("campaign_date").alias("_first"), F.max("campaign_date").alias("_last"))
    end = rows.agg(F.max("campaign_date").alias("_end"))
    # Every day of each campaign's active span, with 0 where nothing was spent.
    days = spans.select(*SPEND_TAGS, "_first", F.explode(F.sequence("_first", "_last")).alias("campaign_date"))
    spent = daily.select(*[F.col(c).alias(f"_s_{c}") for c in (*SPEND_TAGS, "campaign_date")], "spend")
    keys = [days[c].eqNullSafe(spent[f"_s_{c}"]) for c in SPEND_TAGS] + [
        days["campaign_date"] == spent["_s_campaign_date"]
    ]
    series = days.join(spent, keys, "left").select(
        *SPEND_TAGS,
        "campaign_date",
        F.datediff(F.col("campaign_date"), F.col("_first")).cast("double").alias("t"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("double").alias("y"),
        F.dayofweek(F.col("campaign_date")).alias("weekday"),
    )
    fit = series.groupBy(*SPEND_TAGS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("_mt"),
        F.avg("y").alias("_my"),
        F.covar_pop("t", "y").alias("_cty"),
        F.var_pop("t").alias("_vt"),
        F.max("campaign_date").alias("_last"),
        F.min("campaign_date").alias("_first"),
    )
    slope = F.when(F.col("_vt") > 0, F.col("_cty") / F.col("_vt")).otherwise(F.lit(0.0))
    fit = fit.select(*SPEND_TAGS, "_first", "_last", slope.alias("slope"), (F.col("_my") - slope * F.col("_mt")).alias("intercept"))
    fitted = fit.select(*[F.col(c).alias(f"_f_{c}") for c in SPEND_TAGS], "slope", "intercept")
    resid = series.join(fitted, [series[c].eqNullSafe(fitted[f"_f_{c}"]) for c in SPEND_TAGS], "inner").select(
        *SPEND_TAGS,
        "weekday",
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"),
    )
    season = resid.groupBy(*SPEND_TAGS, "weekday").agg(F.avg("r").alias("weekday_effect"))
    ahead = attach_row(fit, end).select(
        *SPEND_TAGS, "_first", (F.col("_last") > F.date_sub("_end", horizon)).alias("_active"), "slope", "intercept",
        F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("forecast_date"),
    )
    seasonal = season.select(*[F.col(c).alias(f"_w_{c}") for c in SPEND_TAGS], "weekday", "weekday_effect")
    joined = ahead.join(
        seasonal,
        [ahead[c].eqNullSafe(seasonal[f"_w_{c}"]) for c in SPEND_TAGS]
        + [F.dayofweek(ahead["forecast_date"]) == seasonal["weekday"]],
        "left",
    )
    t = F.datediff(F.col("forecast_date"), F.col("_first")).cast("double")
    trend = F.col("intercept") + F.col("slope") * t + F.coalesce(F.col("weekday_effect"), F.lit(0.0))
    value = F.when(F.col("_active"), F.greatest(trend, F.lit(0.0))).otherwise(F.lit(0.0))
    return joined.select(*SPEND_TAGS, "forecast_date", value.alias("forecast_spend"))


def campaign_budget_reallocation(
    spark: SparkSession,
    sessions: DataFrame,
    leads: DataFrame,
    ads: list[DataFrame],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Move the whole-period budget between campaigns toward those with a
    better cost per purchase until the allocation settles.

    Each campaign with spend is assumed to have diminishing returns: with
    allocation x instead of its actual spend s it would win p sqrt(x / s)
    purchases, p being its actual purchases.
    Every round scales each allocation by the square root of its marginal
    return over the budget-weighted mean marginal return, then rescales to
    the fixed total; it stops when no allocation moves by more than
    ``tolerance`` of the budget.  The distance to the settled allocation
    shrinks by about a quarter each round, so it always stops.  The rounds run as Spark jobs over the
    campaign table; lineage is cut with reliable checkpoints.
    """
    econ = economics_totals(sessions, leads, ads).where(F.col("total_cost") > 0)
    state = econ.select(
        *SPEND_TAGS,
        F.col("total_cost").cast("double").alias("spend"),
        F.col("purchases_count").cast("double").alias("purchases"),
        F.col("total_cost").cast("double").alias("x"),
    ).checkpoint()
    budget = state.agg(F.sum("spend")).first()[0] or 0.0
    rounds = 0
    while budget > 0:
        rounds += 1
        marginal = F.when(F.col("x") > 0, F.col("purchases") / F.sqrt(F.col("spend") * F.col("x"))).otherwise(F.lit(0.0))
        step = state.withColumn("_m", marginal)
        # Scaling x by sqrt(m / mean m) and rescaling to the budget shares
        # the budget in proportion to x * sqrt(m): the mean cancels, so one
        # pass of totals serves the whole round.  With no positive return
        # anywhere the allocations are only rescaled.
        totals = step.agg(
            F.sum(F.col("_m") * F.col("x")).alias("_mx"),
            F.sum(F.col("x") * F.sqrt(F.col("_m"))).alias("_root"),
            F.sum("x").alias("_sx"),
        )
        new = F.when(F.col("_mx") > 0, F.col("x") * F.sqrt(F.col("_m")) * F.lit(budget) / F.col("_root")).otherwise(
            F.col("x") * F.lit(budget) / F.col("_sx")
        )
        nxt = attach_row(step, totals).select(*SPEND_TAGS, "spend", "purchases", "x", new.alias("_new")).checkpoint()
        shift = nxt.agg(F.max(F.abs(F.col("_new") - F.col("x")))).first()[0] or 0.0
        state = nxt.select(*SPEND_TAGS, "spend", "purchases", F.col("_new").alias("x"))
        if shift <= tolerance * budget:
            break
    return state.select(
        *SPEND_TAGS,
        F.col("spend").cast("bigint").alias("current_spend"),
        F.col("purchases").cast("bigint").alias("purchases"),
        F.when(F.col("purchases") > 0, F.col("spend") / F.col("purchases")).alias("cost_per_purchase"),
        F.col("x").alias("allocated_budget"),
        (F.col("x") - F.col("spend")).alias("change"),
        F.lit(rounds).alias("rounds"),
    )
