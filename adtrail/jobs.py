"""One entry point per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding ``sessions``, ``leads``, ``vk_ads`` and
``ya_ads`` as Parquet (``<table>.parquet``).  Every job validates its inputs
against the declared schemas and returns a lazy DataFrame, except the jobs
whose purpose is to store a table: they write it below the session's
checkpoint folder and return the stored copy, read back.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators.visits import last_paid_visits
from adtrail.plans import attribution as attr
from adtrail.plans import campaigns as camp
from adtrail.plans import cleaning
from adtrail.plans import dashboard as dash
from adtrail.plans import maturity
from adtrail.plans import quality as qual
from adtrail.plans import spend as spend_plans
from adtrail.plans import timing as tim
from adtrail.plans import traffic as traf
from adtrail.plans import estimates as est
from adtrail.sources import export as csv_io
from adtrail.sources import loads
from adtrail.sources.tables import load_inputs, table_path
from adtrail.tables import name_dataset, small_tasks, store_table
from adtrail.workspace import run_folder

log = logging.getLogger(__name__)


def last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-paid-click attribution (lead strictly after the visit), stored."""
    i = load_inputs(spark, data_dir, "sessions", "leads", every_file=True)
    return store_table(spark, attr.last_paid_click(i.sessions, i.leads), "last_paid_click")


def attribution_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution counting a lead at the visit's instant, stored for reuse."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return store_table(spark, attr.attribution_inclusive(i.sessions, i.leads), "attribution_inclusive")


def attribution_non_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest paid visit with the visitor's earliest lead not older than it (a lead without date
    counts as not older, but ranks after dated ones).
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.attribution_non_stale(i.sessions, i.leads)


def first_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch attribution: the earliest dated paid visit of each visitor and the earliest lead at
    or after it.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.first_paid_click(i.sessions, i.leads)


def last_paid_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's latest paid visit (ties broken by all four tags) and their number of paid visit rows."""
    i = load_inputs(spark, data_dir, "sessions")
    return attr.last_paid_visit(i.sessions)


def paid_visit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paid visit row numbered per visitor from newest to oldest."""
    i = load_inputs(spark, data_dir, "sessions")
    return attr.paid_visit_rank(i.sessions)


def paid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paid visit row with its tags renamed; repeated rows stay."""
    i = load_inputs(spark, data_dir, "sessions")
    return attr.paid_sessions(i.sessions)


def attribution_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose chosen lead differs between the strict and the inclusive time rule (only leads at
    the visit's exact instant differ).
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.attribution_rule_diff(i.sessions, i.leads)


def stale_lead_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid visitors that campaign economics drops: they have leads, and all of them were created
    before the visitor's latest paid visit.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.stale_lead_visitors(i.sessions, i.leads)


def top_attributed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` attributed visitors with the largest lead amounts."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.top_attributed_leads(i.sessions, i.leads)


def unattributed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads not credited by the inclusive attribution, with the reason: ``no_paid_visit``,
    ``before_last_visit`` or ``other_lead_chosen``.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.unattributed_leads(i.sessions, i.leads)


def visits_before_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visitor with an attributed lead, their visits of any channel up to the lead: total,
    paid, and distinct sources.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.visits_before_lead(i.sessions, i.leads)


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel of the inclusive attribution, before spend is joined."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return camp.funnel_of(i.sessions, i.leads).select(
        "visit_date", "utm_source", "utm_medium", "utm_campaign",
        "visitors_count", "leads_count", "purchases_count", "revenue",
    )


def campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily campaign table behind the dashboard metrics, stored."""
    i = load_inputs(spark, data_dir)
    return store_table(spark, camp.campaign_daily(i.sessions, i.leads, i.ads), "campaign_daily")


def campaign_daily_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day and exact tags found in the funnel or the spend, with every unit of spend kept
    (its total equals all ad spend) and 0 where a side is missing.
    """
    i = load_inputs(spark, data_dir)
    return camp.campaign_daily_full(i.sessions, i.leads, i.ads)


def campaign_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period economics per campaign, stored."""
    i = load_inputs(spark, data_dir)
    return store_table(spark, camp.campaign_economics(i.sessions, i.leads, i.ads), "campaign_economics")


def cost_per_lead_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day over all campaigns: visitors, leads, cost, revenue, and the unrounded cost per lead and
    per visitor (NULL on a zero divisor).
    """
    i = load_inputs(spark, data_dir)
    return camp.cost_per_lead_daily(i.sessions, i.leads, i.ads)


def revenue_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of daily revenue on daily cost per traffic source, over the rows of
    ``campaign_daily_full``.
    """
    i = load_inputs(spark, data_dir)
    return camp.revenue_response_fit(i.sessions, i.leads, i.ads)


def campaign_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """cpu, income and profit per exact utm_source over ``campaign_daily``."""
    i = load_inputs(spark, data_dir)
    return camp.campaign_metrics_by_source(i.sessions, i.leads, i.ads)


def top_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` day-and-campaign rows of ``campaign_daily`` with the highest attributed revenue, in
    report order, with their position.
    """
    i = load_inputs(spark, data_dir)
    return camp.top_campaign_days(i.sessions, i.leads, i.ads)


def unmatched_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged daily spend totals that match no funnel row (same day, tags equal ignoring case, NULL
    matching nothing), so the daily report omits them.
    """
    i = load_inputs(spark, data_dir)
    return camp.unmatched_spend(i.sessions, i.leads, i.ads)


def roi_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign economics summed per traffic source, with cpl and roi."""
    i = load_inputs(spark, data_dir)
    return camp.roi_by_source(i.sessions, i.leads, i.ads)


def roi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns from worst to best ROI (undefined ROI last) with position."""
    i = load_inputs(spark, data_dir)
    return camp.roi_ranking(i.sessions, i.leads, i.ads)


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed visitors, leads and revenue per campaign and creative of the last paid visit, next to
    the spend of the ads with those four tags.
    """
    i = load_inputs(spark, data_dir)
    return camp.content_performance(i.sessions, i.leads, i.ads)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of attributed visitors who left a lead and of leads that became purchases, over daily
    funnel rows, rounded half up to cents from the exact quotient; NULL on a zero divisor.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return dash.funnel_conversion_of(camp.funnel_of(i.sessions, i.leads))


def cost_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per attributed visitor over the daily campaign table."""
    i = load_inputs(spark, data_dir)
    return dash.cost_per_visitor(camp.campaign_daily(i.sessions, i.leads, i.ads))


def attributed_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue over the daily campaign table, NULL as 0."""
    i = load_inputs(spark, data_dir)
    return dash.attributed_income(camp.campaign_daily(i.sessions, i.leads, i.ads))


def attributed_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue minus the cost matched to it."""
    i = load_inputs(spark, data_dir)
    return dash.attributed_profit(camp.campaign_daily(i.sessions, i.leads, i.ads))


def lead_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead row, attributed or not; NULL on an empty table."""
    return dash.lead_count(load_inputs(spark, data_dir, "leads").leads)


def purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that paid something (amount > 0); NULL on an empty table."""
    return dash.purchase_count(load_inputs(spark, data_dir, "leads").leads)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all lead amounts, attributed or not."""
    return dash.total_revenue(load_inputs(spark, data_dir, "leads").leads)


def total_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All spend of both platforms as one row ``consumption``."""
    return spend_plans.total_ad_spend(load_inputs(spark, data_dir, "ads").ads)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard: store the daily campaign table, the campaign
    economics table and the row of scalar figures.

    The latest paid visits are chosen once and stored.  Both attribution
    rules start from them: the latest of one visit per visitor is that visit."""
    i = load_inputs(spark, data_dir)
    visits = store_table(spark, last_paid_visits(i.sessions), "last_paid_visits")
    # The economics table depends on none of the others, so its write runs
    # beside the funnel, daily and figures chain.
    with ThreadPoolExecutor(max_workers=1) as pool:
        economics = pool.submit(
            store_table, spark, camp.campaign_economics(visits, i.leads, i.ads), "campaign_economics"
        )
        funnel = store_table(spark, camp.funnel_of(visits, i.leads), "daily_funnel")
        daily = store_table(
            spark, camp.join_daily_spend(funnel, spend_plans.daily_spend_union(i.ads)), "campaign_daily"
        )
        kpis = store_table(spark, dash.dashboard_kpis(i.sessions, i.leads, i.ads, funnel, daily), "dashboard_kpis")
        economics.result()
    return kpis


def channel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL sources over all visits (exact text)."""
    return traf.channel_count(load_inputs(spark, data_dir, "sessions").sessions)


def visits_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact source: visits with a visitor id and distinct visitors."""
    return traf.visits_by_source(load_inputs(spark, data_dir, "sessions").sessions)


def visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with a visitor id and distinct visitors over the whole site."""
    return traf.visit_totals(load_inputs(spark, data_dir, "sessions").sessions)


def daily_visits_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar date and exact source: visits, distinct visitors and paid visits (rows with a
    visitor id).
    """
    return traf.daily_visits_by_source(load_inputs(spark, data_dir, "sessions").sessions)


def organic_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic visits and distinct organic visitors per calendar date."""
    return traf.organic_daily_visits(load_inputs(spark, data_dir, "sessions").sessions)


def organic_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's pairing of organic counts with ad cost."""
    i = load_inputs(spark, data_dir, "sessions", "ads")
    return traf.organic_vs_spend(i.sessions, i.ads)


def organic_vs_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic visits per day next to that day's spend over all ads, for dates present on both sides."""
    i = load_inputs(spark, data_dir, "sessions", "ads")
    return traf.organic_vs_spend_daily(i.sessions, i.ads)


def visitor_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor id: visits split into paid, organic and other traffic, with the first and last visit
    time.
    """
    return traf.visitor_channel_mix(load_inputs(spark, data_dir, "sessions").sessions)


def top_visitors_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` visitor ids with the most visits, their paid visits and their share of all visit rows,
    to spot crawlers and shared cookies.
    """
    return traf.top_visitors_by_visits(load_inputs(spark, data_dir, "sessions").sessions)


def leads_by_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed leads (won or not) per calendar date of creation."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return tim.leads_by_close_date(tim.attributed_leads(i.sessions, i.leads))


def days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of calendar days from the last paid visit to the lead."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return tim.days_to_close(tim.attributed_leads(i.sessions, i.leads))


def days_to_close_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and the minimum, maximum and mean days to close per campaign."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return tim.days_to_close_by_campaign(i.sessions, i.leads)


def revenue_by_lead_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed leads, purchases and revenue per lead creation date."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return tim.revenue_by_lead_date(i.sessions, i.leads)


def daily_spend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per platform, day label and exact tags, in one aggregation."""
    return spend_plans.daily_spend_by_platform(load_inputs(spark, data_dir, "ads").ads)


def daily_spend_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-platform daily totals merged as a set (SQL ``UNION``)."""
    return spend_plans.daily_spend_union(load_inputs(spark, data_dir, "ads").ads)


def spend_union_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and exact tags with spend on both platforms, both totals, and whether the set merge of the
    daily report keeps only one of them.
    """
    return spend_plans.spend_union_collisions(load_inputs(spark, data_dir, "ads").ads)


def spend_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period spend per exact tags over both platforms, with the number of distinct days and the
    first and last day.
    """
    return spend_plans.spend_by_campaign(load_inputs(spark, data_dir, "ads").ads)


def visits_with_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit charged with the whole-period spend of the ads carrying its four tags exactly (no
    date condition); unmatched visits are absent.
    """
    i = load_inputs(spark, data_dir, "sessions", "ads")
    return spend_plans.visits_with_ad_spend(i.sessions, i.ads)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known kinds of dirty input rows; the report is stored."""
    i = load_inputs(spark, data_dir)
    report = qual.input_quality_report(i.sessions, i.leads, i.vk_ads, i.ya_ads)
    stored = store_table(spark, report, "input_quality_report")
    # The report has one row per check, so flagging reads a handful of rows.
    for row in stored.where("rows > 0").collect():
        log.warning("input check %s.%s: %d rows", row["table_name"], row["check_name"], row["rows"])
    return stored


def tag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag values that differ only by case or surrounding spaces."""
    i = load_inputs(spark, data_dir, "sessions", "ads")
    return qual.tag_case_variants(i.sessions, i.vk_ads, i.ya_ads)


def lead_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three purchase flags of every lead row."""
    return qual.lead_flags(load_inputs(spark, data_dir, "leads").leads)


def lead_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, paying leads, revenue and first and last creation per exact (status_id, closing_reason)."""
    return qual.lead_status_summary(load_inputs(spark, data_dir, "leads").leads)


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit files into a table partitioned by visit day."""
    return loads.load_sessions(spark, table_path(data_dir, "sessions"), run_folder(spark, "sessions")).table


def load_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM lead export into the leads table."""
    return loads.load_leads(spark, table_path(data_dir, "leads"), run_folder(spark, "leads")).table


def load_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both platforms' spend into one table partitioned by platform."""
    sources = [table_path(data_dir, "vk_ads"), table_path(data_dir, "ya_ads")]
    return loads.load_ad_spend(spark, sources, run_folder(spark, "ad_spend")).table


def export_last_paid_click_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attribution as a CSV extract in amount order and return the
    extract read back as text."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    report = attr.last_paid_click(i.sessions, i.leads)
    order = [
        report["amount"].desc_nulls_last(),
        report["visit_date"].asc_nulls_last(),
        report["utm_source"].asc_nulls_last(),
        report["utm_medium"].asc_nulls_last(),
        report["utm_campaign"].asc_nulls_last(),
    ]
    path = run_folder(spark, "last_paid_click_csv")
    csv_io.write_csv(report, path, order)
    return csv_io.read_csv_text(spark, path, report.columns)


def export_campaign_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily campaign table as a CSV extract in report order and
    return it read back as text with each row's line position."""
    i = load_inputs(spark, data_dir)
    report = camp.campaign_daily(i.sessions, i.leads, i.ads)
    path = run_folder(spark, "campaign_daily_csv")
    csv_io.write_csv(report, path, camp.report_order())
    return csv_io.read_csv_positions(spark, path, report.columns)


def approx_visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact source: visits (exact) and estimated distinct visitors."""
    return est.approx_visitors_by_source(load_inputs(spark, data_dir, "sessions").sessions)


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar date: estimated distinct visitors, all and paid."""
    return est.approx_daily_unique_visitors(load_inputs(spark, data_dir, "sessions").sessions)


def approx_days_to_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: attributed leads and the estimated median and 90th percentile of days from the
    last paid click to the lead.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return est.approx_days_to_close_quantiles(i.sessions, i.leads)


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor ids holding more than ``share`` of all visit rows, with estimated visit counts, from one
    pass with bounded memory per task.
    """
    return est.approx_heavy_visitors(load_inputs(spark, data_dir, "sessions").sessions)


def _stream(spark: SparkSession, data_dir: str, table: str):
    """Stream one input table of ``data_dir`` with its declared schema."""
    from adtrail.sources.schemas import SCHEMAS
    from adtrail.streaming.reports import read_stream

    return read_stream(spark, table_path(data_dir, table), SCHEMAS[table])


def stream_last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution kept current from streaming visits and leads."""
    from adtrail.streaming import reports

    return reports.stream_last_paid_click(
        spark, _stream(spark, data_dir, "sessions"), _stream(spark, data_dir, "leads"),
        run_folder(spark, "stream_last_paid_click"),
    )


def stream_visits_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running visits and exact distinct visitors per source over the visit stream."""
    from adtrail.streaming import reports

    return reports.stream_visits_by_source(
        spark, _stream(spark, data_dir, "sessions"), run_folder(spark, "stream_visits_by_source")
    )


def stream_organic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic visits and distinct organic visitors per day over the visit stream."""
    from adtrail.streaming import reports

    return reports.stream_organic_daily(
        spark, _stream(spark, data_dir, "sessions"), run_folder(spark, "stream_organic_daily")
    )


def stream_daily_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, paying leads and revenue per creation day over the lead stream."""
    from adtrail.streaming import reports

    return reports.stream_daily_leads(spark, _stream(spark, data_dir, "leads"), run_folder(spark, "stream_daily_leads"))


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per platform, day and campaign tags over both spend streams."""
    from adtrail.streaming import reports

    return reports.stream_daily_spend(
        spark, _stream(spark, data_dir, "vk_ads"), _stream(spark, data_dir, "ya_ads"),
        run_folder(spark, "stream_daily_spend"),
    )


def stream_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily campaign table kept current from all four streams."""
    from adtrail.streaming import reports

    return reports.stream_campaign_daily(
        spark,
        _stream(spark, data_dir, "sessions"),
        _stream(spark, data_dir, "leads"),
        _stream(spark, data_dir, "vk_ads"),
        _stream(spark, data_dir, "ya_ads"),
        run_folder(spark, "stream_campaign_daily"),
    )


def lead_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out leads' chance of a sale; the model is saved."""
    from adtrail.plans.models import lead_purchase_model as fit_and_score

    i = load_inputs(spark, data_dir, "sessions", "leads")
    return fit_and_score(spark, i.sessions, i.leads, run_folder(spark, "lead_purchase_model"))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and revenue credited to channels by Markov removal effects."""
    from adtrail.plans.journeys import markov_channel_attribution as markov

    i = load_inputs(spark, data_dir, "sessions", "leads")
    return markov(i.sessions, i.leads)


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue split among journey channels by Shapley values."""
    from adtrail.plans.journeys import shapley_channel_attribution as shapley

    i = load_inputs(spark, data_dir, "sessions", "leads")
    return shapley(i.sessions, i.leads)


def daily_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily spend per campaign from the spend history."""
    from adtrail.plans.planning import daily_spend_forecast as forecast

    return forecast(load_inputs(spark, data_dir, "ads").ads)


def campaign_budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget moved toward campaigns with better cost per purchase."""
    from adtrail.plans.planning import campaign_budget_reallocation as reallocate
    from adtrail.workspace import checkpoint_root

    checkpoint_root(spark)
    i = load_inputs(spark, data_dir)
    return reallocate(spark, i.sessions, i.leads, i.ads)


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and revenue per campaign under last-touch and first-touch attribution."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.attribution_model_comparison(i.sessions, i.leads)


def linear_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and revenue per campaign when each attributed lead is split evenly over its visitor's
    paid visits up to the lead.
    """
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return attr.linear_touch_attribution(i.sessions, i.leads)


#: Name under which queries of the session find the daily campaign table.
DATASET = "dataset"


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the points of every dashboard chart as one stored table.

    The attribution is stored once for all charts.  The daily campaign table
    is stored and named ``dataset``; the return figures are taken from it by
    that name, as dashboard queries of the session can.
    """
    i = load_inputs(spark, data_dir)
    attributed = store_table(spark, attr.attribution_inclusive(i.sessions, i.leads), "attribution_inclusive")
    daily = camp.join_daily_spend(camp.daily_funnel(attributed), spend_plans.daily_spend_union(i.ads))
    name_dataset(store_table(spark, daily, "campaign_daily"), DATASET)
    with_lead = attributed.where("lead_id is not null")
    charts = dash.dashboard_charts(
        traf.organic_vs_spend_daily(i.sessions, i.ads), tim.leads_by_close_date(with_lead), tim.days_to_close(with_lead), spark.table(DATASET)
    )
    return store_table(spark, charts, "dashboard_charts")


def organic_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each campaign's daily spend with organic visits up to a week later."""
    i = load_inputs(spark, data_dir, "sessions", "ads")
    return traf.organic_spend_correlation(i.sessions, i.ads)


def report_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a day's attributed visitors, leads and revenue change until their figures settle."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return maturity.report_maturity(i.sessions, i.leads)


def channel_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's channels in order up to their first sale, stored for the channel reports."""
    from adtrail.plans import journeys

    i = load_inputs(spark, data_dir, "sessions", "leads")
    return store_table(spark, journeys.channel_journeys(journeys.journey_steps(i.sessions, i.leads)), "channel_journeys")


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of channels that lead to sales, with number, revenue and days to the sale."""
    from adtrail.plans import journeys

    i = load_inputs(spark, data_dir, "sessions", "leads")
    return journeys.conversion_paths(journeys.journey_steps(journeys.visits_of_buyers(i.sessions, i.leads), i.leads))


def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each campaign's attributed revenue first covered its spend."""
    i = load_inputs(spark, data_dir)
    return camp.campaign_payback(i.sessions, i.leads, i.ads)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the visits with clean tags and merged repeats; the unusable ones are stored apart, with the reason."""
    sessions = load_inputs(spark, data_dir, "sessions").sessions
    store_table(spark, cleaning.unusable_visits(sessions), "unusable_visits")
    with small_tasks(spark):
        return store_table(spark, cleaning.clean_visits(sessions), "clean_visits")


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every landing page, and the leads and revenue of visitors credited to it."""
    i = load_inputs(spark, data_dir, "sessions", "leads")
    return traf.landing_page_performance(i.sessions, i.leads)


#: Batches in which the incremental tables take in stored data.
BATCHES = 4


def attribution_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build up the incremental last-paid-click table from the stored visits and leads, batch by batch."""
    from adtrail.streaming import incremental

    i = load_inputs(spark, data_dir, "sessions", "leads")
    state = incremental.IncrementalAttribution(spark, run_folder(spark, "attribution_incremental"), keep=2)
    return state.run(incremental.in_batches([i.sessions, i.leads], BATCHES))


def campaign_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build up the incremental daily campaign table from the stored tables, batch by batch."""
    from adtrail.streaming import incremental

    i = load_inputs(spark, data_dir)
    state = incremental.IncrementalCampaignDaily(spark, run_folder(spark, "campaign_daily_refresh"), keep=2)
    return state.run(incremental.in_batches([i.sessions, i.leads, *i.ads], BATCHES))


def invalid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid clicks of automated visitors and the spend they used up, per campaign; the clicks are stored as evidence."""
    from adtrail.plans import clicks

    i = load_inputs(spark, data_dir, "sessions", "ads")
    judged = store_table(spark, clicks.judged_clicks(clicks.clicks(i.sessions)), "judged_clicks")
    store_table(spark, judged.where("invalid").drop("invalid"), "invalid_clicks")
    return clicks.invalid_clicks(judged, i.ads)


def retargeting_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor lists per ad platform, stored by platform and audience."""
    from adtrail.plans import clicks

    i = load_inputs(spark, data_dir, "sessions", "leads")
    judged = store_table(spark, clicks.judged_clicks(clicks.clicks(i.sessions)), "judged_clicks")
    lists = clicks.retargeting_audiences(judged, i.leads)
    return store_table(spark, lists, "retargeting_audiences", partition_by=["platform", "audience"]).select(*lists.columns)


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning visitors, buyers and revenue by the week and channel of the first visit."""
    from adtrail.plans import cohorts

    i = load_inputs(spark, data_dir, "sessions", "leads")
    return cohorts.visitor_cohorts(i.sessions, i.leads)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps from the CRM's and the platforms' totals to those of the daily campaign report."""
    from adtrail.plans import reconciliation

    i = load_inputs(spark, data_dir)
    funnel = store_table(spark, camp.funnel_of(i.sessions, i.leads), "daily_funnel")
    merged = spend_plans.daily_spend_union(i.ads)
    daily, unmatched = camp.join_daily_spend(funnel, merged), camp.unmatched_by(merged, funnel)
    return reconciliation.report_reconciliation(i.sessions, i.leads, i.ads, funnel, daily, merged, unmatched)


def creative_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad creatives that bring more or fewer leads per visitor than the rest of their campaign."""
    from adtrail.plans import creatives

    i = load_inputs(spark, data_dir)
    return creatives.creative_test(camp.content_performance(i.sessions, i.leads, i.ads))
