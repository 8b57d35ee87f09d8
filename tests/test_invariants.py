"""Relations that must hold between reports on any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtrail.plans import attribution, campaigns, spend, timing, traffic
from adtrail.sources.tables import load_inputs


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return load_inputs(spark, odd_dir)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_one_row_per_paid_visitor(inputs):
    lpc = attribution.last_paid_click(inputs.sessions, inputs.leads)
    paid = inputs.sessions.where(F.col("medium").isin("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"))
    assert lpc.count() == paid.select("visitor_id").distinct().count()
    assert lpc.select("visitor_id").distinct().count() == lpc.count()


def test_lead_totals_agree(inputs):
    s, l_ = inputs.sessions, inputs.leads
    attributed = timing.attributed_leads(s, l_)
    by_date = _total(timing.leads_by_close_date(attributed), "leads_count")
    by_days = _total(timing.days_to_close(attributed), "leads_count")
    funnel = _total(campaigns.funnel_of(s, l_), "leads_count")
    revenue_dates = _total(timing.revenue_by_lead_date(s, l_), "leads")
    assert by_date == by_days == funnel == revenue_dates


def test_costs_add_up(inputs):
    all_spend = spend.total_ad_spend(inputs.ads).first()[0]
    assert _total(campaigns.campaign_economics(inputs.sessions, inputs.leads, inputs.ads), "total_cost") == all_spend
    assert _total(campaigns.campaign_daily_full(inputs.sessions, inputs.leads, inputs.ads), "total_cost") == all_spend
    assert _total(spend.spend_by_campaign(inputs.ads), "total_cost") == all_spend


def test_visit_totals_agree(inputs):
    per_source = _total(traffic.visits_by_source(inputs.sessions), "count_all")
    assert per_source == traffic.visit_totals(inputs.sessions).first()["count_all"]


def test_repartitioning_changes_nothing(inputs):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    base = campaigns.campaign_daily(inputs.sessions, inputs.leads, inputs.ads)
    shuffled = campaigns.campaign_daily(
        inputs.sessions.repartition(7, "source"), inputs.leads.repartition(3), [a.repartition(5) for a in inputs.ads]
    )
    assert rows(base) == rows(shuffled)


@pytest.mark.parametrize("splits", [1, 3, 16])
@pytest.mark.parametrize("broadcast", [True, False])
def test_organic_pairing_is_the_same_for_any_split_and_join(spark, inputs, splits, broadcast):
    # Each pair must come out exactly once, whether the join is broadcast or
    # sort-merged and however many splits a day has.
    sessions, ads = inputs.sessions, inputs.ads
    per_day = traffic.organic_vs_spend(sessions, ads, day_splits=splits).groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("total_cost").alias("cost"), F.sum("count_organic").alias("organic")
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous if broadcast else "-1")
    try:
        got = sorted(tuple(r) for r in per_day.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The same figures from the per-timestamp sides, without the pairing.
    organic = (
        sessions.where(F.col("medium") == "organic")
        .groupBy("visit_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.to_date("visit_date").alias("d"))
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("visits"))
    )
    spend_rows = ads[0].unionByName(ads[1]).select("utm_source", "utm_medium", "utm_campaign", "utm_content", "daily_spent")
    tags = (
        (sessions["source"] == spend_rows["utm_source"])
        & (sessions["medium"] == spend_rows["utm_medium"])
        & (sessions["campaign"] == spend_rows["utm_campaign"])
        & (sessions["content"] == spend_rows["utm_content"])
    )
    costed = (
        sessions.join(spend_rows, tags)
        .groupBy("visit_date")
        .agg(F.sum("daily_spent").alias("cost"))
        .groupBy(F.to_date("visit_date").alias("visit_date"))
        .agg(F.count(F.lit(1)).alias("cost_groups"), F.sum("cost").alias("cost_sum"))
    )
    want = sorted(
        tuple(r)
        for r in organic.join(costed, organic["d"] == costed["visit_date"]).select(
            "visit_date",
            (F.col("groups") * F.col("cost_groups")).alias("pairs"),
            (F.col("groups") * F.col("cost_sum")).alias("cost"),
            (F.col("visits") * F.col("cost_groups")).alias("organic"),
        )
        .collect()
    )
    assert got == want
    assert got



def test_linear_credit_adds_up_to_the_attributed_leads(inputs):
    s, l_ = inputs.sessions, inputs.leads
    linear = attribution.linear_touch_attribution(s, l_)
    last = attribution.attribution_inclusive(s, l_).where(F.col("lead_id").isNotNull())
    got = linear.agg(F.sum("credited_leads"), F.sum("credited_revenue"), F.sum("touches")).first()
    want = last.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.col("amount"), F.lit(0)))).first()
    assert got[0] == pytest.approx(want[0], rel=1e-9)
    assert got[1] == pytest.approx(want[1] or 0, rel=1e-9)
    # Every credited visitor has at least its latest paid visit as a touch.
    assert got[2] >= want[0]
