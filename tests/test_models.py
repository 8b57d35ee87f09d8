"""Journey attribution and planning reports against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from adtrail.plans import journeys, planning
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from tests import edge_tables as edge


def _brute_transitions(sessions_rows, leads_rows):
    """Transition counts computed row by row in plain Python."""
    won = {}
    for lead_id, vid, at, amount, reason, status in leads_rows:
        if at is not None and (reason == "Успешная продажа" or status == 142):
            won[vid] = min(won.get(vid, at), at)
    per = {}
    for vid, vdate, _, src, med, camp, _ in sessions_rows:
        if vid is None or vdate is None:
            continue
        if vid in won and vdate > won[vid]:
            continue
        ch = (src or "(none)").strip().lower() if src is not None else "(none)"
        per.setdefault(vid, []).append((vdate, ch, src or "", med or "", camp or ""))
    counts = {}
    for vid, visits in per.items():
        visits.sort()
        path = ["(start)"] + [v[1] for v in visits] + ["(conversion)" if vid in won else "(null)"]
        for a, b in zip(path, path[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_transitions_match_brute_force(spark):
    # Made-up visits spread over several hours of the same visitors.
    rows = list(edge.SESSIONS) + [
        ("v1", edge.ts("2024-02-02 10:30:00"), None, "VK", "cpc", "a", "x"),
        ("v1", edge.ts("2024-02-02 10:45:00"), None, "google", "organic", None, None),
        ("v2", edge.ts("2024-02-01 12:10:00"), None, "telegram", "tg", None, None),
    ]
    sessions = spark.createDataFrame(rows, SESSIONS_SCHEMA)
    leads = spark.createDataFrame(edge.LEADS, LEADS_SCHEMA)
    got = {(r["from_state"], r["to_state"]): r["transitions"] for r in journeys.transitions(sessions, leads).collect()}
    assert got == _brute_transitions(rows, edge.LEADS)


def _conversion_chance(counts, removed=None):
    """Chance to convert from the start, by solving the chain as a dense system."""
    states = sorted({state for pair in counts for state in pair} - {"(conversion)", "(null)"})
    system, direct = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in counts.items():
        share = n / sum(m for (origin, _), m in counts.items() if origin == a)
        if b == "(conversion)":
            direct[states.index(a)] += share
        elif b not in ("(null)", removed):
            system[states.index(a), states.index(b)] -= share
    return np.linalg.solve(system, direct)[states.index("(start)")]


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_effects_match_a_dense_solution(spark, seed):
    # Made-up journeys over 12 channels, some of them long and going back and forth.
    choice, counts = random.Random(seed), {}
    for _ in range(150):
        path = ["(start)", *(f"c{int(12 * choice.random() ** 2)}" for _ in range(choice.choice([1, 2, 5, 300]))), choice.choice(["(conversion)", "(null)", "(null)"])]
        for pair in zip(path, path[1:], strict=False):
            counts[pair] = counts.get(pair, 0) + 1
    table = spark.createDataFrame([(*pair, n) for pair, n in counts.items()], "from_state string, to_state string, transitions long")
    found = {row["channel"]: row["removal_effect"] for row in journeys.removal_effects(table).collect()}
    base = _conversion_chance(counts)
    assert found == pytest.approx({f"c{k}": 1 - _conversion_chance(counts, f"c{k}") / base for k in range(12)}, abs=1e-9)


def test_no_conversions_give_no_credit(spark):
    sessions, leads, _ = edge.frames(spark)
    rows = journeys.markov_channel_attribution(sessions, leads.limit(0)).collect()
    assert rows and all(row["removal_effect"] == row["credited_conversions"] == row["credited_revenue"] == 0 for row in rows)
    assert journeys.markov_channel_attribution(sessions.limit(0), leads).collect() == []


def test_markov_credit_sums_to_conversions(spark):
    sessions, leads, _ = edge.frames(spark)
    out = journeys.markov_channel_attribution(sessions, leads).collect()
    won = sum(1 for r in edge.LEADS if r[4] == "Успешная продажа" or r[5] == 142)
    assert math.isclose(sum(r["credited_conversions"] for r in out), won)
    assert all(0.0 <= r["removal_effect"] <= 1.0 for r in out)


def test_shapley_and_markov_credit_each_channel(spark):
    # Made-up journeys: a buys for 90 after vk, yandex and tg; b for 40 after vk alone; c never buys.
    visits = [("a", 1, "vk"), ("a", 2, "Yandex"), ("a", 3, "tg"), ("a", 9, "late"), ("b", 1, "VK "), ("c", 1, "yandex")]
    sessions = spark.createDataFrame([(who, edge.ts(f"2024-02-0{d} 10:00:00"), None, source, "cpc" if d < 9 else "none", "k", "x") for who, d, source in visits], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([("1", "a", edge.ts("2024-02-04 10:00:00"), 90, None, 142), ("2", "b", edge.ts("2024-02-04 10:00:00"), 40, None, 142)], LEADS_SCHEMA)
    found = {r["channel"]: (r["journeys"], r["credited_revenue"]) for r in journeys.shapley_channel_attribution(sessions, leads).collect()}
    assert found == {"vk": (2, 70.0), "yandex": (2, 30.0), "tg": (1, 30.0)}
    # Chain: start to vk 2/3, to yandex 1/3; vk to yandex 1/2, to a purchase 1/2; yandex to tg 1/2; tg to a purchase.
    removal = {r["channel"]: r["removal_effect"] for r in journeys.markov_channel_attribution(sessions, leads).collect()}
    base = 2 / 3 * (1 / 2 + 1 / 2 * 1 / 2) + 1 / 3 * 1 / 2
    assert removal == pytest.approx({"vk": 1 - (1 / 6) / base, "yandex": 1 - (1 / 3) / base, "tg": 1 - (1 / 3) / base})


def test_campaigns_end_for_the_whole_week(spark):
    # Made-up spend: "k" runs to the last day, "m" stopped three days and "o" ten days before.
    rows = [(edge.day(f"2024-02-{d:02d}"), "K", "vk", "cpc", tag, "x", 100) for tag, last in (("k", 28), ("m", 25), ("o", 18)) for d in range(1, last + 1)]
    ads = [spark.createDataFrame(rows, ADS_SCHEMA), spark.createDataFrame([], ADS_SCHEMA)]
    found = {}
    for r in planning.daily_spend_forecast(ads).collect():
        found.setdefault(r["utm_campaign"], []).append(round(r["forecast_spend"], 6))
    assert found == {"k": [100.0] * 7, "m": [100.0] * 7, "o": [0.0] * 7}


def test_forecast_of_a_constant_campaign(spark):
    # Made-up spend: 100 a day for two weeks on one campaign.
    rows = [(edge.day(f"2024-02-{d:02d}"), "K", "vk", "cpc", "k", "x", 100) for d in range(1, 15)]
    ads = [spark.createDataFrame(rows, ADS_SCHEMA), spark.createDataFrame([], ADS_SCHEMA)]
    out = planning.daily_spend_forecast(ads).collect()
    assert len(out) == 7
    assert {r["forecast_date"] for r in out} == {edge.day(f"2024-02-{d:02d}") for d in range(15, 22)}
    assert all(r["forecast_spend"] == pytest.approx(100.0) for r in out)


def test_budget_settles_at_the_fixed_point(spark):
    sessions, leads, ads = edge.frames(spark)
    out = planning.campaign_budget_reallocation(spark, sessions, leads, ads).collect()
    budget = sum(r["current_spend"] for r in out)
    assert sum(r["allocated_budget"] for r in out) == pytest.approx(budget)
    # With square-root returns the settled allocation is proportional to purchases^2 / spend.
    weights = {(r["utm_source"], r["utm_campaign"]): r["purchases"] ** 2 / r["current_spend"] for r in out}
    total = sum(weights.values())
    for r in out:
        want = budget * weights[(r["utm_source"], r["utm_campaign"])] / total
        assert r["allocated_budget"] == pytest.approx(want, rel=1e-3, abs=1e-3 * budget)
