"""The reports computed row by row in plain Python, straight from their definitions.

Slow and simple on purpose: every function walks over whole lists of rows, so
the tests can hold the Spark plans against something built another way.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

PAID = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")


class Visit(NamedTuple):
    visitor_id: str | None
    visit_date: dt.datetime | None
    landing_page: str | None
    source: str | None
    medium: str | None
    campaign: str | None
    content: str | None


class Lead(NamedTuple):
    lead_id: str
    visitor_id: str | None
    created_at: dt.datetime | None
    amount: int | None
    closing_reason: str | None
    status_id: int | None


class Ad(NamedTuple):
    campaign_date: dt.date
    campaign_name: str
    utm_source: str | None
    utm_medium: str | None
    utm_campaign: str | None
    utm_content: str | None
    daily_spent: int


def read(data_dir: str) -> tuple[list[Visit], list[Lead], list[list[Ad]]]:
    rows = lambda name, kind: [kind(*row.values()) for row in pq.read_table(f"{data_dir}/{name}.parquet").select(kind._fields).to_pylist()]
    return rows("sessions", Visit), rows("leads", Lead), [rows("vk_ads", Ad), rows("ya_ads", Ad)]


def last(value):
    """Sort key that puts None last."""
    return (value is None, "" if value is None else value)


def low(value):
    """Sort key that puts None first."""
    return (value is not None, value)


def newest_first(visit: Visit):
    age = (0, 0) if visit.visit_date is None else (1, -visit.visit_date.timestamp())
    return (age, last(visit.source), last(visit.medium), last(visit.campaign))


def page_of(url: str | None) -> str | None:
    return None if url is None else url.split("?")[0].split("#")[0]


def attribution(visits: list[Visit], leads: list[Lead]) -> list[tuple[Visit, Lead | None]]:
    """Each visitor's latest paid visit with the earliest lead at or after it."""
    paid, of_visitor = defaultdict(list), defaultdict(list)
    for visit in visits:
        if visit.medium in PAID:
            paid[visit.visitor_id].append(visit)
    for lead in leads:
        if lead.visitor_id is not None and lead.created_at is not None:
            of_visitor[lead.visitor_id].append(lead)
    chosen = []
    for visitor, own in paid.items():
        visit = min(own, key=lambda one: (*newest_first(one), last(page_of(one.landing_page))))
        later = [lead for lead in of_visitor[visitor] if visit.visit_date is not None and lead.created_at >= visit.visit_date]
        order = lambda lead: (lead.created_at, low(lead.lead_id), low(lead.amount), low(lead.closing_reason), low(lead.status_id))
        chosen.append((visit, min(later, key=order) if later else None))
    return chosen


def realised(lead: Lead | None) -> bool:
    return lead is not None and (lead.closing_reason == "Успешно реализовано" or lead.status_id == 142)


def total(values) -> int | None:
    """SQL's sum: None when there is nothing to add."""
    values = [value for value in values if value is not None]
    return sum(values) if values else None


def funnel(attributed) -> list[tuple]:
    """(day, source, medium, campaign, visitors, leads, purchases, revenue) per visit day and tags."""
    groups = defaultdict(list)
    for visit, lead in attributed:
        day = None if visit.visit_date is None else visit.visit_date.date().isoformat()
        groups[day, visit.source, visit.medium, visit.campaign].append((visit, lead))
    return [
        (*key, sum(visit.visitor_id is not None for visit, _ in own), sum(lead is not None for _, lead in own), sum(realised(lead) for _, lead in own),
         total(lead.amount for _, lead in own if lead))
        for key, own in groups.items()
    ]


def merged_spend(ads: list[list[Ad]]) -> set[tuple]:
    """(day, source, medium, campaign, cost) of either platform; equal totals are one."""
    merged = set()
    for platform in ads:
        sums = Counter()
        for ad in platform:
            sums[ad.campaign_date.isoformat(), ad.utm_source, ad.utm_medium, ad.utm_campaign] += ad.daily_spent
        merged |= {(*key, cost) for key, cost in sums.items()}
    return merged


def matches(row: tuple, cost: tuple) -> bool:
    """Same day and tags, whatever their case; a missing tag matches nothing."""
    return row[0] == cost[0] and all(one is not None and other is not None and one.lower() == other.lower() for one, other in zip(row[1:4], cost[1:4]))


def campaign_daily(visits, leads, ads) -> list[tuple]:
    spend, rows = merged_spend(ads), []
    for row in funnel(attribution(visits, leads)):
        costs = [cost[4] for cost in spend if matches(row, cost)] or [None]
        rows += [(row[0], row[4], *row[1:4], cost, *row[5:]) for cost in costs]
    return rows


def unmatched_spend(visits, leads, ads) -> list[tuple]:
    rows = funnel(attribution(visits, leads))
    return [cost for cost in merged_spend(ads) if not any(matches(row, cost) for row in rows)]


def cents(numerator: int | None, denominator: int | None) -> float | None:
    """The quotient rounded half up to cents."""
    return None if numerator is None or not denominator else (200 * numerator + denominator) // (2 * denominator) / 100


def return_figures(daily: list[tuple]) -> tuple:
    """cpu, income and profit of daily campaign rows."""
    visitors, cost, income = total(row[1] for row in daily), total(row[5] for row in daily), total(row[8] or 0 for row in daily)
    return 0.0 if visitors == 0 else cents(cost, visitors), income, None if cost is None else income - cost


def metrics_by_source(daily: list[tuple]) -> list[tuple]:
    return [(source, *return_figures([row for row in daily if row[2] == source])) for source in {row[2] for row in daily}]


def kpis(visits, leads, ads) -> tuple:
    rows = funnel(attribution(visits, leads))
    visitors, with_lead, bought = (sum(row[at] for row in rows) for at in (4, 5, 6))
    ids = [visit.visitor_id for visit in visits if visit.visitor_id is not None]
    return (
        len({visit.source for visit in visits} - {None}), len(ids), len(set(ids)), len(leads), sum((lead.amount or 0) > 0 for lead in leads), total(lead.amount for lead in leads),
        sum(ad.daily_spent for platform in ads for ad in platform), cents(100 * with_lead, visitors), cents(100 * bought, with_lead), *return_figures(campaign_daily(visits, leads, ads)),
    )


def charts(visits, leads, ads) -> list[tuple]:
    """(chart, position, label, measure, value) of every dashboard chart."""
    organic = Counter(visit.visit_date.date() for visit in visits if visit.medium == "organic" and visit.visit_date)
    spend = Counter()
    for ad in (*ads[0], *ads[1]):
        spend[ad.campaign_date] += ad.daily_spent
    found = [(visit, lead) for visit, lead in attribution(visits, leads) if lead]
    dates = Counter(lead.created_at.date() for _, lead in found)
    days = Counter((lead.created_at.date() - visit.visit_date.date()).days for visit, lead in found)
    rows = []
    for at, day in enumerate(sorted(organic.keys() & spend.keys()), 1):
        rows += [("organic_vs_spend", at, str(day), "total_cost", spend[day]), ("organic_vs_spend", at, str(day), "count_organic", organic[day])]
    for chart, counts in (("leads_by_close_date", dates), ("days_to_close", days)):
        rows += [(chart, at, str(key), "leads_count", counts[key]) for at, key in enumerate(sorted(counts), 1)]
    return rows + [("return", 1, None, name, value) for name, value in zip(("cpu", "income", "profit"), return_figures(campaign_daily(visits, leads, ads)), strict=True)]


def organic_spend_correlation(visits, ads, most_delay: int = 7) -> list[tuple]:
    """Every campaign's spend as a full daily series beside the organic visits of later days."""
    rows = [*ads[0], *ads[1]]
    organic = Counter(visit.visit_date.date() for visit in visits if visit.medium == "organic" and visit.visit_date)
    first, final = min(ad.campaign_date for ad in rows), max(ad.campaign_date for ad in rows)
    period = [first + dt.timedelta(day) for day in range((final - first).days + 1)]
    result = []
    for campaign in {ad.utm_campaign for ad in rows}:
        own = [ad for ad in rows if ad.utm_campaign == campaign]
        launch = min((ad.campaign_date for ad in own if ad.daily_spent > 0), default=None)
        for delay in range(most_delay + 1):
            later = [(day, organic[day + dt.timedelta(delay)]) for day in period if organic[day + dt.timedelta(delay)]]
            x = [sum(ad.daily_spent for ad in own if ad.campaign_date == day) for day, _ in later]
            y = [count for _, count in later]
            constant = len(set(x)) < 2 or len(set(y)) < 2
            result.append((campaign, delay, launch, len(x), None if constant else float(np.corrcoef(x, y)[0, 1])))
    return result


def report_maturity(visits, leads, most_days: int = 30) -> list[tuple]:
    """The attribution run anew for every day and age, on the rows known by then."""
    day_of = lambda moment: None if moment is None else moment.date()
    days = sorted({day_of(visit.visit_date) for visit in visits if visit.medium in PAID and visit.visitor_id is not None and visit.visit_date})
    final = max(filter(None, [*(day_of(visit.visit_date) for visit in visits), *(day_of(lead.created_at) for lead in leads)]), default=None)
    by_cutoff, result = {}, []
    for day in days:
        for age in range(min(most_days, (final - day).days) + 1):
            until = day + dt.timedelta(age)
            if until not in by_cutoff:
                by_cutoff[until] = attribution(
                    [visit for visit in visits if visit.visit_date and visit.visit_date.date() <= until], [lead for lead in leads if lead.created_at and lead.created_at.date() <= until]
                )
            own = [(visit, lead) for visit, lead in by_cutoff[until] if visit.visitor_id is not None and visit.visit_date.date() == day]
            with_lead = [lead for _, lead in own if lead]
            result.append((day, age, len(own), len(with_lead), sum(map(realised, with_lead)), sum(lead.amount or 0 for lead in with_lead)))
    return result


def journeys(visits, leads) -> dict[str, tuple[list[tuple[str, dt.datetime]], Lead | None]]:
    """Per visitor: the steps (channel, first visit) up to the first sale, and that sale."""
    sales = defaultdict(list)
    for lead in leads:
        if lead.created_at and (lead.closing_reason == "Успешная продажа" or lead.status_id == 142):
            sales[lead.visitor_id].append(lead)
    sale_of = {visitor: min(own, key=lambda lead: (lead.created_at, last(lead.lead_id), last(lead.amount))) for visitor, own in sales.items()}
    own_visits = defaultdict(list)
    for visit in visits:
        sale = sale_of.get(visit.visitor_id)
        if visit.visitor_id is not None and visit.visit_date and (sale is None or visit.visit_date <= sale.created_at):
            own_visits[visit.visitor_id].append((visit.visit_date, "unknown" if visit.source is None else visit.source.strip(" ").lower()))
    return {
        visitor: ([(channel, next(run)[0]) for channel, run in groupby(sorted(own), key=lambda one: one[1])], sale_of.get(visitor)) for visitor, own in own_visits.items()
    }


def channel_journeys(visits, leads) -> list[tuple]:
    return [
        (visitor, step, channel, moment, sale is not None, (sale.amount or 0) if sale else 0)
        for visitor, (steps, sale) in journeys(visits, leads).items() for step, (channel, moment) in enumerate(steps, 1)
    ]


def conversion_paths(visits, leads) -> list[tuple]:
    paths = defaultdict(list)
    for steps, sale in journeys(visits, leads).values():
        if sale:
            paths[" > ".join(channel for channel, _ in steps)].append((sale.amount or 0, (sale.created_at.date() - steps[0][1].date()).days))
    return [(path, len(own), sum(amount for amount, _ in own), sum(days for _, days in own) / len(own)) for path, own in paths.items()]


def campaign_payback(visits, leads, ads) -> list[tuple]:
    rows, balance = [*ads[0], *ads[1]], defaultdict(Counter)
    for ad in rows:
        balance[ad.utm_source, ad.utm_medium, ad.utm_campaign][ad.campaign_date] -= ad.daily_spent
    revenue = Counter()
    for visit, lead in attribution(visits, leads):
        if lead:
            key = (visit.source, visit.medium, visit.campaign)
            revenue[key] += lead.amount or 0
            balance[key][lead.created_at.date()] += lead.amount or 0
    result = []
    for key, changes in balance.items():
        own = [ad for ad in rows if (ad.utm_source, ad.utm_medium, ad.utm_campaign) == key]
        first = min((ad.campaign_date for ad in own if ad.daily_spent > 0), default=None)
        if first is None:
            continue
        now, lowest, paid_back = 0, 0, None
        for day in sorted(changes):
            now += changes[day]
            lowest = min(lowest, now)
            if paid_back is None and day >= first and now >= 0:
                paid_back = day
        result.append((*key, first, sum(ad.daily_spent for ad in own), revenue[key], paid_back, (paid_back - first).days if paid_back else None, -lowest))
    return result


def clean_visits(visits) -> list[tuple]:
    tag = lambda value: (value.strip(" ").lower() or None) if value is not None else None
    usable = [visit for visit in visits if visit.visitor_id is not None and visit.visit_date is not None]
    return [(*row, copies) for row, copies in Counter((*visit[:3], *map(tag, visit[3:])) for visit in usable).items()]


def landing_page_performance(visits, leads) -> list[tuple]:
    attributed, result = attribution(visits, leads), []
    for page in {page_of(visit.landing_page) for visit in visits}:
        own = [visit for visit in visits if page_of(visit.landing_page) == page]
        credited = [(visit, lead) for visit, lead in attributed if page_of(visit.landing_page) == page]
        with_lead = [lead for _, lead in credited if lead]
        result.append((
            page, len(own), len({visit.visitor_id for visit in own} - {None}), sum(visit.visitor_id is not None for visit, _ in credited),
            len(with_lead), sum(map(realised, with_lead)), sum(lead.amount or 0 for lead in with_lead),
        ))
    return result


def judged_clicks(visits) -> list[tuple[Visit, bool]]:
    """Every distinct paid click and whether some span of less than 24 hours holds it and more than ten in all."""
    own = defaultdict(list)
    for click in {visit._replace(landing_page=None) for visit in visits if visit.medium in PAID and visit.visitor_id is not None and visit.visit_date is not None}:
        own[click.visitor_id].append(click)
    judged, day = [], dt.timedelta(days=1)
    for clicks in own.values():
        clicks.sort(key=lambda click: click.visit_date)
        invalid = set()
        for at in range(len(clicks) - 10):
            if clicks[at + 10].visit_date - clicks[at].visit_date < day:
                invalid.update(range(at, at + 11))
        # Clicks at one instant share every span.
        moments = {clicks[at].visit_date for at in invalid}
        judged += [(click, click.visit_date in moments) for click in clicks]
    return judged


def invalid_clicks(visits, ads) -> list[tuple]:
    judged, result = judged_clicks(visits), []
    for tags in {click[3:6] for click, _ in judged}:
        own = [(click.visit_date.date(), invalid) for click, invalid in judged if click[3:6] == tags]
        spent = Counter()
        for ad in (*ads[0], *ads[1]):
            if ad[2:5] == tags:
                spent[ad.campaign_date] += ad.daily_spent
        days = defaultdict(list)
        for day, invalid in own:
            days[day].append(invalid)
        wasted = sum(spent[day] * sum(found) / len(found) for day, found in days.items())
        result.append((*tags, len(own), sum(invalid for _, invalid in own), sum(spent.values()), float(wasted)))
    return result


def retargeting_audiences(visits, leads) -> list[tuple]:
    judged, with_lead = judged_clicks(visits), {lead.visitor_id for lead in leads}
    automated = {click.visitor_id for click, invalid in judged if invalid}
    own = defaultdict(list)
    for click, _ in judged:
        platform = (click.source or "").strip(" ").lower()
        if platform in ("vk", "yandex") and click.visitor_id not in automated:
            own[platform, click.visitor_id].append(click)
    rows = []
    for (platform, visitor), clicks in own.items():
        click = min(clicks, key=lambda one: (-one.visit_date.timestamp(), last(one.campaign)))
        rows.append((platform, visitor, "exclude" if visitor in with_lead else "retarget", click.visit_date, click.campaign))
    return rows


def visitor_cohorts(visits, leads) -> list[tuple]:
    monday = lambda moment: moment.date() - dt.timedelta(moment.weekday())
    channel = lambda visit: "unknown" if visit.source is None else visit.source.strip(" ").lower()
    own_visits, own_leads = defaultdict(list), defaultdict(list)
    for visit in visits:
        if visit.visitor_id is not None and visit.visit_date is not None:
            own_visits[visit.visitor_id].append((visit.visit_date, channel(visit)))
    for lead in set(leads):
        if lead.visitor_id in own_visits and lead.created_at and lead.created_at >= min(own_visits[lead.visitor_id])[0]:
            own_leads[lead.visitor_id].append(lead)
    cohorts, rows = defaultdict(list), []
    for visitor, own in own_visits.items():
        cohorts[monday(min(own)[0]), min(own)[1]].append(visitor)
    won = lambda lead: lead.closing_reason == "Успешная продажа" or lead.status_id == 142
    for (week, name), members in cohorts.items():
        visited = [{monday(moment) for moment, _ in own_visits[visitor]} for visitor in members]
        for now in set().union(*visited) | {monday(lead.created_at) for visitor in members for lead in own_leads[visitor]}:
            so_far = [[lead for lead in own_leads[visitor] if monday(lead.created_at) <= now] for visitor in members]
            rows.append((
                week, name, (now - week).days // 7, len(members), sum(now in weeks for weeks in visited), sum(any(map(won, own)) for own in so_far), sum(lead.amount or 0 for own in so_far for lead in own),
            ))
    return rows


def report_reconciliation(visits, leads, ads) -> list[tuple]:
    attributed, amount = {visit.visitor_id: (visit, lead) for visit, lead in attribution(visits, leads)}, lambda rows: sum(lead.amount or 0 for lead in rows)
    distinct = set(leads)
    unclicked = [lead for lead in distinct if lead.visitor_id is None or lead.visitor_id not in attributed]
    clicked = distinct - set(unclicked)
    early = [lead for lead in clicked if not (lead.created_at and attributed[lead.visitor_id][0].visit_date and lead.created_at >= attributed[lead.visitor_id][0].visit_date)]
    chosen = [lead for _, lead in attributed.values() if lead]
    other = clicked - set(early) - set(chosen)
    spend, rows = merged_spend(ads), funnel(attributed.values())
    repeated_revenue = sum((row[7] or 0) * max(0, sum(matches(row, cost) for cost in spend) - 1) for row in rows)
    repeated_cost = sum(cost[4] * max(0, sum(matches(row, cost) for row in rows) - 1) for cost in spend)
    platform, daily = sum(ad.daily_spent for own in ads for ad in own), campaign_daily(visits, leads, ads)
    merged, unmatched = sum(cost[4] for cost in spend), sum(cost[4] for cost in unmatched_spend(visits, leads, ads))
    revenue = [amount(leads), amount(distinct) - amount(leads), -amount(unclicked), -amount(early), -amount(other), repeated_revenue, sum(row[8] or 0 for row in daily)]
    cost = [platform, merged - platform, -unmatched, repeated_cost, sum(row[5] or 0 for row in daily)]
    assert sum(revenue[:-1]) == revenue[-1] and sum(cost[:-1]) == cost[-1]
    names = ["crm_total", "repeated_leads", "no_paid_visit", "before_last_visit", "other_lead_chosen", "repeated_by_spend", "report_total"], ["platform_total", "merged", "unmatched", "repeated", "report_total"]
    return [(side, at, name, value) for side, own, values in zip(("revenue", "cost"), names, (revenue, cost), strict=True) for at, (name, value) in enumerate(zip(own, values, strict=True), 1)]


def creative_test(visits, leads) -> list[tuple]:
    """Fisher's exact test of every creative, with whole-number binomials."""
    paid = defaultdict(list)
    for visit in visits:
        if visit.medium in PAID:
            paid[visit.visitor_id].append(visit)
    counts, found = defaultdict(lambda: [0, 0]), {visit.visitor_id: lead for visit, lead in attribution(visits, leads)}
    for visitor, own in paid.items():
        visit = min(own, key=lambda one: (*newest_first(one), last(one.content)))
        if visitor is not None and visit.content is not None:
            counts[visit[3:7]][0] += 1
            counts[visit[3:7]][1] += found[visitor] is not None
    rows = []
    for key, (visitors, with_lead) in counts.items():
        n, k = (sum(value[at] for other, value in counts.items() if other[:3] == key[:3]) for at in (0, 1))
        if n > visitors:
            ways = {at: comb(k, at) * comb(n - k, visitors - at) for at in range(min(k, visitors) + 1) if visitors - at <= n - k}
            less, more = (sum(value for at, value in ways.items() if inside(at)) for inside in (lambda at: at <= with_lead, lambda at: at >= with_lead))
            rows.append((*key, visitors, with_lead, with_lead / visitors, (k - with_lead) / (n - visitors), min(1.0, float(Fraction(2 * min(less, more), comb(n, visitors))))))
    rows.sort(key=lambda row: row[-1])
    result, lowest = [], 1.0
    for rank in range(len(rows), 0, -1):
        row = rows[rank - 1]
        lowest = min(lowest, row[-1] * len(rows) / rank)
        result.append((*row, lowest, "open" if lowest > 0.05 else "better" if row[6] > row[7] else "worse"))
    return result
