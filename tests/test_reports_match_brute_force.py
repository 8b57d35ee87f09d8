"""Reports on the samples against their row-by-row versions in plain Python."""

from __future__ import annotations

import pytest

from adtrail import jobs
from tests import brute_force
from tests.compare import diff_rows

EXPECTED = {
    "attributed_income": lambda v, le, ads: [brute_force.return_figures(brute_force.campaign_daily(v, le, ads))[1:2]],
    "attributed_profit": lambda v, le, ads: [brute_force.return_figures(brute_force.campaign_daily(v, le, ads))[2:]],
    "campaign_daily": brute_force.campaign_daily,
    "campaign_daily_refresh": brute_force.campaign_daily,
    "campaign_metrics_by_source": lambda v, le, ads: brute_force.metrics_by_source(brute_force.campaign_daily(v, le, ads)),
    "campaign_payback": brute_force.campaign_payback,
    "channel_journeys": lambda v, le, ads: brute_force.channel_journeys(v, le),
    "clean_visits": lambda v, le, ads: brute_force.clean_visits(v),
    "conversion_paths": lambda v, le, ads: brute_force.conversion_paths(v, le),
    "cost_per_visitor": lambda v, le, ads: [brute_force.return_figures(brute_force.campaign_daily(v, le, ads))[:1]],
    "creative_test": lambda v, le, ads: brute_force.creative_test(v, le),
    "dashboard_charts": brute_force.charts,
    "dashboard_kpis": lambda v, le, ads: [brute_force.kpis(v, le, ads)],
    "invalid_clicks": lambda v, le, ads: brute_force.invalid_clicks(v, ads),
    "landing_page_performance": lambda v, le, ads: brute_force.landing_page_performance(v, le),
    "organic_spend_correlation": lambda v, le, ads: brute_force.organic_spend_correlation(v, ads),
    "report_maturity": lambda v, le, ads: brute_force.report_maturity(v, le),
    "report_reconciliation": brute_force.report_reconciliation,
    "retargeting_audiences": lambda v, le, ads: brute_force.retargeting_audiences(v, le),
    "stream_campaign_daily": brute_force.campaign_daily,
    "unmatched_spend": brute_force.unmatched_spend,
    "visitor_cohorts": lambda v, le, ads: brute_force.visitor_cohorts(v, le),
}


@pytest.fixture(scope="module")
def small(small_dir):
    return brute_force.read(small_dir)


@pytest.fixture(scope="module")
def odd(odd_dir):
    return brute_force.read(odd_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_small_sample(spark, small_dir, small, name):
    got = [tuple(row) for row in getattr(jobs, name)(spark, small_dir).collect()]
    assert not diff_rows(got, EXPECTED[name](*small), rel=1e-7)


@pytest.mark.parametrize("name", EXPECTED)
def test_odd_sample(spark, odd_dir, odd, name):
    got = [tuple(row) for row in getattr(jobs, name)(spark, odd_dir).collect()]
    assert not diff_rows(got, EXPECTED[name](*odd), rel=1e-7)
