"""Physical plan properties the reports must keep at any scale."""

from __future__ import annotations

import pytest

from adtrail import jobs
from adtrail.plans import sql as refsql

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

# Reports that store their result return a scan of the stored table; their
# plans are checked through the report functions instead.
STORED = {"last_paid_click", "attribution_inclusive", "campaign_daily", "campaign_economics",
          "dashboard_kpis", "input_quality_report"}


#: Reports without a SQL statement whose plans are checked all the same.
WITHOUT_SQL = ["attributed_profit", "campaign_metrics_by_source", "campaign_payback", "conversion_paths", "landing_page_performance",
               "organic_spend_correlation", "report_maturity", "top_campaign_days", "unmatched_spend"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in refsql.names() if n not in STORED] + WITHOUT_SQL)
def test_no_product_or_python(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"


def test_paid_filter_reaches_the_scan(spark, small_dir):
    from adtrail.plans.attribution import last_paid_click
    from adtrail.sources.tables import load_inputs

    i = load_inputs(spark, small_dir)
    plan = plan_text(last_paid_click(i.sessions, i.leads))
    assert "PushedFilters: [In(medium" in plan
    # Only the needed columns are read: the landing page never is.
    assert "landing_page" not in plan


def test_latest_visit_is_trimmed_before_the_shuffle(spark, small_dir):
    from adtrail.operators.visits import last_paid_visits
    from adtrail.sources.tables import load_inputs

    i = load_inputs(spark, small_dir)
    plan = last_paid_visits(i.sessions)._jdf.queryExecution().sparkPlan().toString()
    # A partial window group limit before the exchange cuts a visitor with
    # very many visits down to one row per input partition.
    assert "WindowGroupLimit" in plan


def test_stored_reports_plans(spark, small_dir):
    from adtrail.plans import attribution, campaigns, dashboard, quality
    from adtrail.sources.tables import load_inputs

    i = load_inputs(spark, small_dir)
    funnel = campaigns.funnel_of(i.sessions, i.leads)
    daily = campaigns.campaign_daily(i.sessions, i.leads, i.ads)
    frames = [
        attribution.last_paid_click(i.sessions, i.leads),
        attribution.attribution_inclusive(i.sessions, i.leads),
        daily,
        campaigns.campaign_economics(i.sessions, i.leads, i.ads),
        dashboard.dashboard_kpis(i.sessions, i.leads, i.ads, funnel, daily),
        quality.input_quality_report(i.sessions, i.leads, i.vk_ads, i.ya_ads),
    ]
    for df in frames:
        plan = plan_text(df)
        for word in FORBIDDEN:
            assert word not in plan


def test_attribution_reads_the_visits_once(spark, small_dir):
    from adtrail.plans.attribution import attribution_non_stale, last_paid_click
    from adtrail.sources.tables import load_inputs

    i = load_inputs(spark, small_dir)
    for attributed in (last_paid_click(i.sessions, i.leads), attribution_non_stale(i.sessions, i.leads)):
        plan = attributed._jdf.queryExecution().executedPlan().toString()
        assert plan.count("/sessions.parquet") == 1
        assert plan.count("Exchange hashpartitioning") <= 2  # the visits and the leads


def test_figures_of_visits_read_them_once(spark, small_dir):
    from adtrail.plans.dashboard import visit_figures
    from adtrail.sources.tables import load_inputs

    assert plan_text(visit_figures(load_inputs(spark, small_dir).sessions)).count("/sessions.parquet") == 1
