"""Reports over the hand-made edge rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from adtrail.plans import attribution, campaigns, dashboard, spend, timing, traffic
from tests.edge_tables import frames


@pytest.fixture(scope="module")
def inputs(spark):
    return frames(spark)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_last_paid_click(inputs):
    sessions, leads, _ = inputs
    got = rows(attribution.last_paid_click(sessions, leads), ["visitor_id", "visit_date", "utm_medium", "lead_id", "amount"])
    want = [
        ("v1", dt.datetime(2024, 2, 2, 10), "cpc", "L1", 1000),
        ("v2", dt.datetime(2024, 2, 1, 12), "cpc", None, None),  # lead at the visit's instant is not after it
        ("v3", dt.datetime(2024, 2, 3, 8), "cpc", None, None),  # the lead fell between two paid visits
        ("v4", dt.datetime(2024, 2, 1, 23, 50), "cpc", "L4", 0),
        ("v5", dt.datetime(2024, 2, 2, 11), "tg", None, None),
        ("v8", dt.datetime(2024, 2, 2, 14), "cpc", "L8", None),  # tie broken by medium, stale lead skipped
    ]
    assert got == sorted(want, key=repr)


def test_inclusive_rule_counts_same_instant(inputs):
    sessions, leads, _ = inputs
    got = {r["visitor_id"]: r["lead_id"] for r in attribution.attribution_inclusive(sessions, leads).collect()}
    assert got["v2"] == "L2"
    diff = rows(attribution.attribution_rule_diff(sessions, leads), ["visitor_id", "strict_lead_id", "inclusive_lead_id"])
    assert diff == [("v2", None, "L2")]


def test_campaign_daily(inputs):
    sessions, leads, ads = inputs
    got = rows(campaigns.campaign_daily(sessions, leads, ads))
    want = [
        ("2024-02-02", 2, "yandex", "cpc", "b", 200, 2, 1, 1000),
        ("2024-02-01", 1, "vk", "cpc", "a", 100, 1, 1, 500),  # equal totals on both platforms collapse
        ("2024-02-01", 1, "VK", "cpc", "a", 100, 1, 0, 0),  # case-insensitive join, case-sensitive groups
        ("2024-02-02", 1, "telegram", "tg", None, None, 0, 0, None),  # a NULL tag matches no spend
        ("2024-02-03", 1, "vk", "cpc", "a", 10, 0, 0, None),  # different totals repeat the row
        ("2024-02-03", 1, "vk", "cpc", "a", 40, 0, 0, None),
    ]
    assert got == sorted(want, key=repr)


def test_campaign_economics(inputs):
    sessions, leads, ads = inputs
    got = rows(campaigns.campaign_economics(sessions, leads, ads))
    want = [
        ("telegram", "tg", None, 1, 30, 0, 0, 0, 30.0, None, None, -100.0),
        ("vk", "cpc", "c", 0, 60, 0, 0, 0, None, None, None, -100.0),
        ("vk", "cpc", "a", 1, 250, 1, 0, 500, 250.0, 250.0, None, 100.0),  # v3 is dropped: its lead is stale
        ("yandex", "cpc", "b", 2, 200, 2, 1, 1000, 100.0, 100.0, 200.0, 400.0),
        ("VK", "cpc", "a", 1, 0, 1, 0, 0, 0.0, 0.0, None, None),
    ]
    assert got == sorted(want, key=repr)
    assert rows(attribution.stale_lead_visitors(sessions, leads), ["visitor_id", "leads"]) == [("v3", 1)]


def test_timing_reports(inputs):
    sessions, leads, _ = inputs
    assert rows(timing.leads_by_close_date(timing.attributed_leads(sessions, leads))) == [
        (dt.date(2024, 2, 1), 1),
        (dt.date(2024, 2, 2), 2),
        (dt.date(2024, 2, 5), 1),
    ]
    # 23:50 to 00:10 the next day counts as one calendar day.
    assert rows(timing.days_to_close(timing.attributed_leads(sessions, leads))) == [(0, 2), (1, 1), (3, 1)]


def test_organic_reports(inputs):
    sessions, _, ads = inputs
    assert rows(traffic.organic_vs_spend(sessions, ads)) == [
        (dt.date(2024, 2, 3), 250, 1),
        (dt.date(2024, 2, 3), 250, 1),
    ]
    assert rows(traffic.organic_vs_spend_daily(sessions, ads)) == [(dt.date(2024, 2, 3), 50, 2)]


def test_dashboard_figures(inputs):
    sessions, leads, ads = inputs
    funnel = campaigns.funnel_of(sessions, leads)
    daily = campaigns.campaign_daily(sessions, leads, ads)
    assert rows(dashboard.funnel_conversion_of(funnel)) == [(66.67, 50.0)]
    assert rows(dashboard.cost_per_visitor(daily)) == [(64.29,)]
    assert rows(dashboard.attributed_income(daily)) == [(1500,)]
    assert rows(dashboard.attributed_profit(daily)) == [(1050,)]
    assert rows(traffic.channel_count(sessions)) == [(5,)]
    assert rows(traffic.visits_by_source(sessions)) == sorted(
        [("VK", 1, 1), ("google", 2, 2), ("telegram", 1, 1), ("vk", 5, 4), ("yandex", 3, 2)], key=repr
    )
    assert rows(traffic.visit_totals(sessions)) == [(12, 8)]
    assert rows(dashboard.lead_count(leads)) == [(8,)]
    assert rows(dashboard.purchase_count(leads)) == [(5,)]
    assert rows(dashboard.total_revenue(leads)) == [(3400,)]
    assert rows(spend.total_ad_spend(ads)) == [(540,)]
    kpis = dashboard.dashboard_kpis(sessions, leads, ads, funnel, daily).collect()[0].asDict()
    assert kpis == {
        "channel_count": 5, "count_all": 12, "count_distinct": 8, "leads_count": 8,
        "purchases_count": 5, "revenue": 3400, "consumption": 540, "conversion_leads": 66.67,
        "conversion_paid": 50.0, "cpu": 64.29, "income": 1500, "profit": 1050,
    }


def test_empty_inputs(inputs):
    sessions, leads, ads = inputs
    none = [s.limit(0) for s in (sessions, leads)]
    no_ads = [a.limit(0) for a in ads]
    assert rows(attribution.last_paid_click(*none)) == []
    assert rows(campaigns.campaign_economics(*none, no_ads)) == []
    assert rows(traffic.channel_count(none[0])) == [(0,)]
    assert rows(traffic.visit_totals(none[0])) == [(0, 0)]
    assert rows(dashboard.lead_count(none[1])) == [(None,)]
    assert rows(dashboard.funnel_conversion_of(campaigns.funnel_of(*none))) == [(None, None)]
    assert rows(dashboard.cost_per_visitor(campaigns.campaign_daily(*none, no_ads))) == [(None,)]
    assert rows(spend.total_ad_spend(no_ads)) == [(None,)]


def test_rounding_is_exact(spark):
    from pyspark.sql import functions as F
    from adtrail.functions.ratios import rounded_ratio

    df = spark.createDataFrame([(2300, 160), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    # 23 / 160 x 100 = 14.375 exactly, which doubles round down to 14.37.
    assert got == [14.38, 0.33, 0.67, 0.0, None]


def test_null_visitor_ids_form_one_visitor(spark):
    from adtrail.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA

    # Made-up rows: two paid visits without a visitor id and one dated NULL.
    sessions = spark.createDataFrame(
        [
            (None, dt.datetime(2024, 2, 1), None, "vk", "cpc", "a", "x"),
            (None, dt.datetime(2024, 2, 2), None, "vk", "cpc", "a", "x"),
            ("w", dt.datetime(2024, 2, 2), None, "vk", "cpc", "a", "x"),
            ("w", None, None, "vk", "cpm", "a", "x"),
        ],
        SESSIONS_SCHEMA,
    )
    leads = spark.createDataFrame([("1", "w", dt.datetime(2024, 2, 3), 5, None, 142)], LEADS_SCHEMA)
    got = rows(attribution.last_paid_click(sessions, leads), ["visitor_id", "visit_date", "lead_id"])
    # A NULL visit date counts as the latest, and no lead can follow it.
    assert got == sorted([(None, dt.datetime(2024, 2, 2), None), ("w", None, None)], key=repr)
    funnel = rows(campaigns.funnel_of(sessions, leads), ["visit_date", "visitors_count"])
    assert funnel == sorted([("2024-02-02", 0), (None, 1)], key=repr)
