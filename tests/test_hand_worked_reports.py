"""Reports over few made-up rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from adtrail.operators import visits as visit_operators
from adtrail.operators.spend import daily_spend_union
from adtrail.plans import attribution, campaigns, cleaning, clicks, cohorts, creatives, dashboard, journeys, maturity, models, quality, reconciliation, timing, traffic
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from tests.edge_tables import WON_SALE, day, frames, ts


@pytest.fixture(scope="module")
def inputs(spark):
    return frames(spark)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def visits(spark, *given):
    return spark.createDataFrame(list(given), SESSIONS_SCHEMA)


def test_report_maturity(inputs):
    sessions, leads, _ = inputs
    first, second, third = (dt.date(2024, 2, number) for number in (1, 2, 3))
    want = [
        (first, 0, 4, 1, 1, 500),
        (first, 1, 3, 3, 2, 1200),  # v1 clicks again and leaves; v3 and v4 leave leads
        (first, 2, 2, 2, 1, 500),  # v3 clicks again and takes the lead along
        (first, 3, 2, 2, 1, 500),
        (first, 4, 2, 2, 1, 500),
        (second, 0, 3, 1, 0, 0),
        (second, 1, 3, 1, 0, 0),
        (second, 2, 3, 1, 0, 0),
        (second, 3, 3, 2, 1, 1000),  # v1's lead arrives three days later
        (third, 0, 1, 0, 0, 0),
        (third, 1, 1, 0, 0, 0),
        (third, 2, 1, 0, 0, 0),
    ]
    assert rows(maturity.report_maturity(sessions, leads)) == sorted(want, key=repr)
    assert rows(maturity.report_maturity(sessions, leads, most_days=0)) == sorted([row for row in want if row[1] == 0], key=repr)


def test_journeys_and_paths(inputs):
    sessions, leads, _ = inputs
    steps = journeys.journey_steps(sessions, leads)
    got = [(row["visitor_id"], row["step"], row["channel"], row["converted"], row["revenue"]) for row in journeys.channel_journeys(steps).orderBy("visitor_id", "step").collect()]
    assert got == [
        ("v1", 1, "vk", True, 1000), ("v1", 2, "yandex", True, 1000), ("v1", 3, "google", True, 1000), ("v2", 1, "vk", False, 0),
        ("v3", 1, "vk", True, 700),  # the visit after the sale does not count
        ("v4", 1, "vk", True, 900), ("v5", 1, "telegram", False, 0), ("v6", 1, "google", False, 0), ("v7", 1, "vk", False, 0), ("v8", 1, "yandex", False, 0),
    ]
    assert rows(journeys.conversion_paths(steps)) == [("vk > yandex > google", 1, 1000, 4.0), ("vk", 2, 1600, 2.0)]


def test_runs_go_on_across_hours(spark):
    """One busy cookie: runs that end, start and go on at the full hour, with repeated rows and spellings."""
    at = lambda minute, source: ("bot", ts("2024-02-01 00:00:00") + dt.timedelta(minutes=minute), None, source, "cpc", None, None)
    minutes = [(1, "a"), (59, " A "), (60, "a"), (61, "b"), (130, "b"), (131, "a"), (131, "a"), (300, "c"), (301, None), (600, None), (601, "c")]
    leads = spark.createDataFrame([], LEADS_SCHEMA)
    steps = journeys.journey_steps(visits(spark, *(at(*one) for one in minutes)), leads).orderBy("step").collect()
    first = [(row["step"], row["channel"], int((row["visit_date"] - ts("2024-02-01 00:00:00")).total_seconds() // 60)) for row in steps]
    assert first == [(1, "a", 1), (2, "b", 61), (3, "a", 131), (4, "c", 300), (5, "unknown", 301), (6, "c", 601)]


def test_long_paths_are_joined_in_order(spark, monkeypatch):
    monkeypatch.setattr(journeys, "STEPS_AT_ONCE", 3)
    sources = [f"s{number}" for number in range(25)]
    visited = visits(spark, *(("v", ts("2024-02-01 00:00:00") + dt.timedelta(hours=number), None, source, "cpc", None, None) for number, source in enumerate(sources)))
    leads = spark.createDataFrame([("1", "v", ts("2024-02-09 00:00:00"), None, WON_SALE, None)], LEADS_SCHEMA)
    assert rows(journeys.conversion_paths(journeys.journey_steps(visited, leads))) == [(" > ".join(sources), 1, 0, 8.0)]


def test_paths_need_only_the_visits_of_buyers(inputs):
    sessions, leads, _ = inputs
    bought = journeys.visits_of_buyers(sessions, leads)
    assert {row["visitor_id"] for row in bought.collect()} == {"v1", "v3", "v4"}
    assert rows(journeys.conversion_paths(journeys.journey_steps(bought, leads))) == [("vk > yandex > google", 1, 1000, 4.0), ("vk", 2, 1600, 2.0)]


def test_campaign_payback(spark, inputs):
    sessions, leads, ads = inputs
    assert rows(campaigns.campaign_payback(sessions, leads, ads)) == sorted([
        ("vk", "cpc", "a", day("2024-02-01"), 250, 500, day("2024-02-01"), 0, 0),
        ("vk", "cpc", "c", day("2024-02-04"), 60, 0, None, None, 60),
        ("yandex", "cpc", "b", day("2024-02-02"), 200, 1000, day("2024-02-05"), 3, 200),
        ("telegram", "tg", None, day("2024-02-02"), 30, 0, None, None, 30),
    ], key=repr)
    # Later spend does not undo a payback, and a day without spend does not start one.
    later = spark.createDataFrame([(day("2024-01-20"), "Y", "yandex", "cpc", "b", "x", 0), (day("2024-02-09"), "Y", "yandex", "cpc", "b", "x", 5000)], ADS_SCHEMA)
    [row] = [row for row in campaigns.campaign_payback(sessions, leads, [*ads, later]).collect() if row["utm_source"] == "yandex"]
    assert (row["first_spend_date"], row["payback_date"], row["max_deficit"]) == (day("2024-02-02"), day("2024-02-05"), 4200)


def test_clean_visits(spark):
    moment = ts("2024-02-01 10:00:00")
    raw = visits(
        spark, ("v", moment, "/a?x", " VK", "CPC ", "ВЕСНА", ""), ("v", moment, "/a?x", "vk", "cpc", "весна", None), ("v", moment, "/a?x", "vk", "cpc", "весна", "b"),
        ("v", moment, "/A?x", "vk", "cpc", "весна", "b"), (None, moment, None, "VK", None, None, None), (None, None, None, None, None, None, None), ("v", None, None, None, None, None, None),
    )
    clean = cleaning.clean_visits(raw)
    assert rows(clean) == sorted([
        ("v", moment, "/a?x", "vk", "cpc", "весна", None, 2), ("v", moment, "/a?x", "vk", "cpc", "весна", "b", 1), ("v", moment, "/A?x", "vk", "cpc", "весна", "b", 1),
    ], key=repr)
    assert rows(cleaning.clean_visits(clean).drop("copies")) == rows(clean.drop("copies"))
    apart = [(row["visitor_id"], row["source"], row["reason"]) for row in cleaning.unusable_visits(raw).collect()]
    assert sorted(apart, key=repr) == sorted([(None, "VK", "no visitor_id"), (None, None, "no visitor_id, no visit_date"), ("v", None, "no visit_date")], key=repr)


def test_landing_pages(spark):
    raw = visits(
        spark, ("v", ts("2024-02-01 10:00:00"), "/a?utm=1", "vk", "cpc", "a", None), ("v", ts("2024-02-01 11:00:00"), "/b#top?x", "vk", "cpc", "a", None),
        ("v", ts("2024-02-01 11:00:00"), "/a?utm=2", "vk", "cpc", "a", None), ("w", ts("2024-02-01 12:00:00"), "/a/", "vk", "organic", None, None), (None, ts("2024-02-01 12:00:00"), None, "vk", "cpc", "a", None),
    )
    leads = spark.createDataFrame([("1", "v", ts("2024-02-01 11:00:00"), 70, None, 142)], LEADS_SCHEMA)
    assert rows(traffic.landing_page_performance(raw, leads)) == sorted([
        ("/a", 2, 1, 1, 1, 1, 70), ("/b", 1, 1, 0, 0, 0, 0), ("/a/", 1, 1, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0, 0)
    ], key=repr)


def test_organic_spend_correlation(spark):
    """Organic visits follow the spend of campaign a two days later; campaign b spends the same every day."""
    organic = {3: 1, 4: 3, 5: 2, 6: 5}
    raw = visits(spark, *(("v", ts(f"2024-02-0{at} 10:00:00"), None, "google", "organic", None, None) for at, count in organic.items() for _ in range(count)))
    ad = lambda at, campaign, spent: (day(f"2024-02-0{at}"), "N", "vk", "cpc", campaign, None, spent)
    ads = [spark.createDataFrame([ad(1, "a", 0), ad(2, "a", 20), ad(3, "a", 10), ad(4, "a", 40)], ADS_SCHEMA), spark.createDataFrame([ad(at, "b", 7) for at in range(1, 5)] + [ad(2, None, 0)], ADS_SCHEMA)]
    got = {(row[0], row[1]): tuple(row)[2:] for row in traffic.organic_spend_correlation(raw, ads).collect()}
    assert len(got) == 24
    launch, days, correlation = got["a", 2]
    assert (launch, days) == (day("2024-02-02"), 4) and correlation == pytest.approx(1.0)
    assert got["a", 0][:2] == (day("2024-02-02"), 2) and got["a", 0][2] == pytest.approx(1.0)  # two pairs: (10, 1) and (40, 3)
    assert got["b", 2] == (day("2024-02-01"), 4, None) and got["a", 5] == (day("2024-02-02"), 1, None) and got["a", 6] == (day("2024-02-02"), 0, None)
    assert got[None, 2] == (None, 4, None)


def test_dashboard_charts(inputs):
    sessions, leads, ads = inputs
    attributed = timing.attributed_leads(sessions, leads)
    charts = dashboard.dashboard_charts(
        traffic.organic_vs_spend_daily(sessions, ads), timing.leads_by_close_date(attributed), timing.days_to_close(attributed), campaigns.campaign_daily(sessions, leads, ads)
    )
    assert rows(charts) == sorted([
        ("organic_vs_spend", 1, "2024-02-03", "total_cost", 50.0), ("organic_vs_spend", 1, "2024-02-03", "count_organic", 2.0),
        ("leads_by_close_date", 1, "2024-02-01", "leads_count", 1.0), ("leads_by_close_date", 2, "2024-02-02", "leads_count", 2.0), ("leads_by_close_date", 3, "2024-02-05", "leads_count", 1.0),
        ("days_to_close", 1, "0", "leads_count", 2.0), ("days_to_close", 2, "1", "leads_count", 1.0), ("days_to_close", 3, "3", "leads_count", 1.0),
        ("return", 1, None, "cpu", 64.29), ("return", 1, None, "income", 1500.0), ("return", 1, None, "profit", 1050.0),
    ], key=repr)


def test_points_follow_numbers_not_their_text(spark):
    series = spark.createDataFrame([(10, 1), (9, 2), (None, 3), (2, None)], "days int, n long")
    assert rows(dashboard.chart_points("c", series, "days", ["n"])) == [("c", 1, "2", "n", None), ("c", 2, "9", "n", 2.0), ("c", 3, "10", "n", 1.0), ("c", 4, None, "n", 3.0)]


def test_content_performance(inputs):
    assert rows(campaigns.content_performance(*inputs)) == sorted([
        ("yandex", "cpc", "b", "x", 2, 2, 1000, 200), ("vk", "cpc", "a", "x", 2, 1, 500, 250), ("VK", "cpc", "a", "x", 1, 1, 0, 0), ("telegram", "tg", None, None, 1, 0, 0, 30), ("vk", "cpc", "c", "x", 0, 0, 0, 60),
    ], key=repr)


def test_unattributed_leads(inputs):
    sessions, leads, _ = inputs
    got = {row["lead_id"]: row["reason"] for row in attribution.unattributed_leads(sessions, leads).collect()}
    assert got == {"L3": "before_last_visit", "L5": "other_lead_chosen", "L6": "no_paid_visit", "L7": "before_last_visit"}


def test_tag_case_variants(inputs):
    sessions, _, ads = inputs
    # 4 visits and 5 ad rows carry vk, one visit VK; every cpc visit and ad row but v7's CPC.
    assert rows(quality.tag_case_variants(sessions, *ads)) == sorted([("source", "vk", ["VK", "vk"], 11), ("medium", "cpc", ["CPC", "cpc"], 14)], key=repr)


def test_input_quality_report(spark):
    moment = ts("2024-02-02 10:00:00")
    sessions = visits(spark, *[("v", moment, None, "vk", "CPC ", None, None)] * 3, (None, moment, None, "vk", "cpc", None, None), ("w", None, None, "vk", "organic", None, None))
    leads = spark.createDataFrame([("1", "v", None, 1, None, None), ("2", "x", moment, None, None, None), ("2", "x", moment, None, None, None)], LEADS_SCHEMA)
    ads = [spark.createDataFrame([(day(f"2024-02-0{at}"), "N", "vk", "cpc", campaign, None, 1) for at, campaign in given], ADS_SCHEMA) for given in ([(1, "a"), (2, None), (3, "a")], [(2, "a"), (2, "a")])]
    got = {(row[0], row[1]): row[2] for row in quality.input_quality_report(sessions, leads, *ads).collect()}
    assert got == {
        ("sessions", "null_visitor_id"): 1, ("sessions", "null_visit_date"): 1, ("sessions", "repeated_rows"): 2, ("sessions", "medium_variant"): 3,
        ("leads", "null_created_at"): 1, ("leads", "null_amount"): 2, ("leads", "repeated_rows"): 1, ("leads", "unknown_visitor"): 2,
        ("vk_ads", "repeated_rows"): 0, ("vk_ads", "null_utm_campaign"): 1, ("vk_ads", "outside_visits"): 2,
        ("ya_ads", "repeated_rows"): 1, ("ya_ads", "null_utm_campaign"): 0, ("ya_ads", "outside_visits"): 0,
    }


def test_invalid_clicks_and_audiences(spark):
    """Eleven clicks over midnight within a day are invalid, eleven over exactly a day are not."""
    start = ts("2024-02-01 20:00:00")
    click = lambda visitor, minutes, source="vk", campaign="a": (visitor, start + dt.timedelta(minutes=minutes), None, source, "cpc", campaign, None)
    raw = visits(
        spark, *(click("bot", 30 * at) for at in range(11)), *(click("bot", 30 * at) for at in range(11)), click("bot", 3000),
        *(click("busy", 144 * at, "yandex", "b") for at in range(11)), click("both", 0), click("both", 5, " VK ", "z"), click("both", 5, "VK", "c"), click("both", 1, "yandex", None), click("other", 1, "google"),
    )
    judged = clicks.judged_clicks(clicks.clicks(raw))
    assert rows(judged.where("invalid").groupBy("visitor_id").count()) == [("bot", 11)]
    ads = [spark.createDataFrame([(day(f"2024-02-0{at}"), "N", "vk", "cpc", "a", None, 90)], ADS_SCHEMA) for at in (1, 2)] + [spark.createDataFrame([(day("2024-02-09"), "N", "vk", "cpc", "a", None, 7)], ADS_SCHEMA)]
    got = {tuple(row)[:3]: tuple(row)[3:] for row in clicks.invalid_clicks(judged, ads).collect()}
    # 8 of 9 clicks on the first day and 3 of 3 on the second were the bot's invalid ones.
    assert got["vk", "cpc", "a"] == (13, 11, 187, pytest.approx(90 * 8 / 9 + 90)) and got["yandex", "cpc", "b"] == (11, 0, 0, 0.0)
    leads = spark.createDataFrame([("1", "both", None, None, None, None)], LEADS_SCHEMA)
    assert rows(clicks.retargeting_audiences(judged, leads)) == sorted([
        ("vk", "both", "exclude", start + dt.timedelta(minutes=5), "c"), ("yandex", "both", "exclude", start + dt.timedelta(minutes=1), None),
        ("yandex", "busy", "retarget", start + dt.timedelta(minutes=1440), "b"),
    ], key=repr)


@pytest.mark.parametrize("most_together", [5, 10_000])
def test_clicks_of_crawlers_are_judged_like_others(spark, monkeypatch, most_together):
    """Made-up cookies with clicks over several days, judged by day and together."""
    monkeypatch.setattr(visit_operators, "MOST_TOGETHER", most_together)
    hours = {"steady": [2.4 * at for at in range(30)], "bursts": [*range(20, 31), 100, *(200 + at / 9 for at in range(5)), 300], "tied": [5] * 6 + [28.9] * 5 + [53] * 9}
    raw = visits(spark, *((who, ts("2024-02-01 00:00:00") + dt.timedelta(hours=at), None, "vk", "cpc", str(number), None) for who, given in hours.items() for number, at in enumerate(given)))
    judged = clicks.judged_clicks(clicks.clicks(raw))
    assert rows(judged.groupBy("visitor_id", "invalid").count()) == [("bursts", False, 7), ("bursts", True, 11), ("steady", False, 30), ("tied", False, 9), ("tied", True, 11)]


def test_a_crawler_with_many_clicks_is_judged_in_time(spark):
    """Every span of a day holds 86,400 clicks here; counting each span through would take hours."""
    clicked = spark.range(400_000).selectExpr(
        "'bot' visitor_id", "timestamp_ntz '2024-02-01 00:00:00' + make_dt_interval(0, 0, 0, id) visit_date", "'vk' source", "'cpc' medium", "'a' campaign", "'x' content"
    )
    begun = time.monotonic()
    assert rows(clicks.judged_clicks(clicked).groupBy("invalid").count()) == [(True, 400_000)]
    assert time.monotonic() - begun < 60


def test_visitor_cohorts(spark):
    visit = lambda visitor, at, source: (visitor, ts(f"{at} 10:00:00"), None, source, "cpc", None, None)
    raw = visits(spark, visit("a", "2024-02-04", "VK"), visit("a", "2024-02-05", "google"), visit("b", "2024-01-29", "vk"), visit("b", "2024-01-29", "vk"), visit("c", "2024-02-05", None))
    lead = lambda visitor, at, amount, status: ("1", visitor, ts(f"{at} 09:00:00"), amount, None, status)
    leads = spark.createDataFrame([lead("a", "2024-02-20", 5, 142), lead("a", "2024-02-20", 5, 142), lead("a", "2024-02-27", 3, 142), lead("b", "2024-01-29", 100, 142)], LEADS_SCHEMA)
    week = day("2024-01-29")
    assert rows(cohorts.visitor_cohorts(raw, leads)) == sorted([
        (week, "vk", 0, 2, 2, 0, 0),  # b's lead comes before the first visit
        (week, "vk", 1, 2, 1, 0, 0), (week, "vk", 3, 2, 0, 1, 5), (week, "vk", 4, 2, 0, 1, 8), (day("2024-02-05"), "unknown", 0, 1, 1, 0, 0),
    ], key=repr)


def test_report_reconciliation(inputs):
    sessions, leads, ads = inputs
    funnel, merged = campaigns.funnel_of(sessions, leads), daily_spend_union(ads)
    lines = reconciliation.report_reconciliation(
        sessions, leads.union(leads.where("lead_id = 'L5'")), ads, funnel, campaigns.join_daily_spend(funnel, merged), merged, campaigns.unmatched_by(merged, funnel)
    )
    got = [tuple(row) for row in lines.orderBy("side", "position").collect()]
    assert [row[3] for row in got if row[0] == "revenue"] == [4300, -900, 0, -1000, -900, 0, 1500]
    assert [row[3] for row in got if row[0] == "cost"] == [540, -100, -90, 100, 450]


def test_creatives_against_their_campaign(spark):
    assert creatives.chance(10, 1, 24, 12) == pytest.approx(0.0027594561852, rel=1e-6)  # 1 of 10 against 11 of 14
    assert creatives.chance(5, 0, 10, 0) == 1.0 and creatives.chance(5, 5, 10, 10) == 1.0
    content = [("vk", "cpc", "a", "x", 1000, 90, 0, 0), ("vk", "cpc", "a", "y", 1000, 30, 0, 0), ("vk", "cpc", "a", None, 9, 9, 0, 0), ("vk", "cpc", None, "x", 50, 2, 0, 0), ("vk", "cpc", None, "z", 50, 3, 0, 0), ("vk", "cpm", "a", "x", 7, 1, 0, 0)]
    frame = spark.createDataFrame(content, "utm_source string, utm_medium string, utm_campaign string, utm_content string, visitors_count long, leads_count long, revenue long, total_cost long")
    got = {(row["utm_campaign"], row["utm_content"]): (row["verdict"], round(row["rest_rate"], 3)) for row in creatives.creative_test(frame).collect()}
    assert got == {("a", "x"): ("better", 0.03), ("a", "y"): ("worse", 0.09), (None, "x"): ("open", 0.06), (None, "z"): ("open", 0.04)}


def test_busy_visitors_get_the_same_journeys_as_others(spark, inputs, monkeypatch):
    """However visitors are dealt to tasks, their steps, moves, credits and lead features are the same."""
    sessions, leads, _ = inputs
    sessions = sessions.unionByName(sessions.where("source = 'vk'"))

    def results():
        return [
            rows(journeys.journey_steps(sessions, leads)), rows(journeys.transitions(sessions, leads)), rows(journeys.journey_channels(sessions, leads)), rows(models.lead_features(sessions, leads)),
        ]

    together = results()
    monkeypatch.setattr(visit_operators, "MOST_TOGETHER", 0)
    assert results() == together


def test_lead_features_take_only_visits_of_visitors_with_leads(inputs):
    sessions, leads, _ = inputs
    assert {row["visitor_id"] for row in models.visits_of_leads(sessions, leads).collect()} == {"v1", "v2", "v3", "v4", "v6", "v8"}
