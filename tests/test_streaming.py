"""Streams and incremental state over several batches, against the batch
reports over all rows.  Inputs are the hand-made edge rows, written as
several files so each becomes its own micro-batch; later files hold older
rows, so late and out-of-order arrival is exercised."""

from __future__ import annotations

import tempfile

import pytest

from adtrail.plans import attribution, campaigns, spend, traffic
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from adtrail.sources.tables import load_inputs
from adtrail.streaming import reports
from adtrail.streaming.incremental import IncrementalAttribution, in_batches
from tests import edge_tables as edge

SPLITS = 3


def _write_parts(spark, rows, schema, folder):
    # Newest rows first, so older rows arrive late.
    ordered = sorted(rows, key=lambda r: repr(r), reverse=True)
    for k in range(SPLITS):
        part = ordered[k::SPLITS]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def folders(spark):
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    paths = {}
    for name, rows, schema in (
        ("sessions", edge.SESSIONS, SESSIONS_SCHEMA),
        ("leads", edge.LEADS, LEADS_SCHEMA),
        ("vk_ads", edge.VK_ADS, ADS_SCHEMA),
        ("ya_ads", edge.YA_ADS, ADS_SCHEMA),
    ):
        paths[name] = f"{root}/in/{name}"
        _write_parts(spark, rows, schema, paths[name])
    paths["root"] = root
    return paths


def _stream(spark, folders, name):
    schema = {"sessions": SESSIONS_SCHEMA, "leads": LEADS_SCHEMA, "vk_ads": ADS_SCHEMA, "ya_ads": ADS_SCHEMA}[name]
    return reports.read_stream(spark, folders[name], schema, max_files=1)


def _same(a, b):
    key = repr
    assert sorted((tuple(r) for r in a.collect()), key=key) == sorted((tuple(r) for r in b.collect()), key=key)


def test_stream_last_paid_click(spark, folders):
    sessions, leads, _ = edge.frames(spark)
    root = f"{folders['root']}/out/lpc"
    got = reports.stream_last_paid_click(spark, _stream(spark, folders, "sessions"), _stream(spark, folders, "leads"), root)
    _same(got.select(*attribution.ATTRIBUTION_COLUMNS), attribution.last_paid_click(sessions, leads))
    # A restart over the same checkpoint finds nothing new and keeps the table.
    again = reports.stream_last_paid_click(
        spark, _stream(spark, folders, "sessions"), _stream(spark, folders, "leads"), root
    )
    _same(again, got)


def test_stream_campaign_daily(spark, folders):
    sessions, leads, ads = edge.frames(spark)
    got = reports.stream_campaign_daily(
        spark,
        _stream(spark, folders, "sessions"),
        _stream(spark, folders, "leads"),
        _stream(spark, folders, "vk_ads"),
        _stream(spark, folders, "ya_ads"),
        f"{folders['root']}/out/daily",
    )
    _same(got, campaigns.campaign_daily(sessions, leads, ads))


def test_stream_counts(spark, folders):
    sessions, leads, ads = edge.frames(spark)
    root = folders["root"]
    _same(
        reports.stream_visits_by_source(spark, _stream(spark, folders, "sessions"), f"{root}/out/vbs"),
        traffic.visits_by_source(sessions),
    )
    _same(
        reports.stream_organic_daily(spark, _stream(spark, folders, "sessions"), f"{root}/out/org"),
        traffic.organic_daily_visits(sessions),
    )
    _same(
        reports.stream_daily_spend(spark, _stream(spark, folders, "vk_ads"), _stream(spark, folders, "ya_ads"), f"{root}/out/sp"),
        spend.daily_spend_by_platform(ads),
    )
    from pyspark.sql import functions as F

    want = leads.groupBy(F.col("created_at").cast("date").alias("created_date")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("amount") > 0, 1)).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
    _same(reports.stream_daily_leads(spark, _stream(spark, folders, "leads"), f"{root}/out/dl"), want)


def test_new_files_update_the_stream(spark):
    # Made-up rows: a first file, then a late file with a newer paid visit.
    root = tempfile.mkdtemp(prefix="stream-late-", dir="/tmp")
    first = [("a", edge.ts("2024-02-01 10:00:00"), None, "vk", "cpc", "x", "c")]
    later = [("a", edge.ts("2024-02-03 10:00:00"), None, "yandex", "cpm", "y", "c")]
    spark.createDataFrame(first, SESSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/sessions")
    spark.createDataFrame([("1", "a", edge.ts("2024-02-02 00:00:00"), 5, None, 141)], LEADS_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/leads")

    def run():
        return reports.stream_last_paid_click(
            spark,
            reports.read_stream(spark, f"{root}/sessions", SESSIONS_SCHEMA),
            reports.read_stream(spark, f"{root}/leads", LEADS_SCHEMA),
            f"{root}/out",
        ).collect()

    assert [(r["utm_source"], r["lead_id"]) for r in run()] == [("vk", "1")]
    spark.createDataFrame(later, SESSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/sessions")
    # The newer paid visit moves the visitor, and the earlier lead no longer follows it.
    assert [(r["utm_source"], r["lead_id"]) for r in run()] == [("yandex", None)]


def test_incremental_batches_and_restart(spark):
    sessions, leads, _ = edge.frames(spark)
    root = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    from pyspark.sql import functions as F

    def part(df, k):
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == k)

    state = IncrementalAttribution(spark, root)
    state.run([(0, part(sessions, 0), part(leads, 0))])
    # A restarted run skips batch 0 and continues with the rest.
    restarted = IncrementalAttribution(spark, root)
    assert restarted.processed() == [0]
    result = restarted.run([(k, part(sessions, k), part(leads, k)) for k in range(3)])
    assert restarted.processed() == [0, 1, 2]
    _same(result, attribution.last_paid_click(sessions, leads))


def test_half_written_attempt_is_left_alone(spark):
    import os

    sessions, leads, _ = edge.frames(spark)
    root = tempfile.mkdtemp(prefix="attempts-", dir="/tmp")
    # A made-up remnant of a run that died while publishing batch 0.
    dead = f"{root}/attribution/{0:012d}-deadbeef0000"
    os.makedirs(dead)
    with open(f"{dead}/part-00000.parquet", "wb") as f:
        f.write(b"partial")
    state = IncrementalAttribution(spark, root)
    result = state.run([(0, sessions, leads)])
    _same(result, attribution.last_paid_click(sessions, leads))
    assert os.path.exists(f"{dead}/part-00000.parquet")
    # Publishing the same batch again keeps the published copy.
    assert state.processed() == [0]
    again = state.apply(0, sessions, leads)
    _same(again, result)


def test_old_visits_are_not_kept_and_old_versions_go(spark):
    import os

    sessions, leads, _ = edge.frames(spark)
    root = tempfile.mkdtemp(prefix="retention-", dir="/tmp")
    state = IncrementalAttribution(spark, root, keep=2)
    batches = list(in_batches([sessions, leads], 4))
    assert sum(visits.count() for _, visits, _ in batches) == sessions.count()
    _same(state.run(batches), attribution.last_paid_click(sessions, leads))
    # The state holds leads and attribution tables, no visits.
    assert sorted(os.listdir(root)) == ["attribution", "landing"] and os.listdir(f"{root}/landing") == ["leads"]
    with_files = [name for name in sorted(os.listdir(f"{root}/attribution")) if any(file.endswith(".parquet") for file in os.listdir(f"{root}/attribution/{name}"))]
    assert [int(name.split("-")[0]) for name in with_files] == [2, 3]
    # Every batch still counts as processed, so a restart has nothing to do.
    restarted = IncrementalAttribution(spark, root, keep=2)
    assert restarted.processed() == [0, 1, 2, 3]
    _same(restarted.run(batches), attribution.last_paid_click(sessions, leads))


def test_a_late_visit_and_an_earlier_lead_correct_the_row(spark):
    # Made-up batches: the newest visit comes first, its lead and an even earlier lead follow.
    visit = lambda at, source: ("a", edge.ts(f"2024-02-{at:02d} 10:00:00"), None, source, "cpc", "x", "c")
    lead = lambda number, at: (number, "a", edge.ts(f"2024-02-{at:02d} 00:00:00"), 5, None, 141)
    batches = [([visit(5, "vk")], [lead("1", 9)]), ([visit(3, "old")], [lead("2", 4)]), ([], [lead("3", 7)]), ([visit(8, "new")], []), ([visit(10, "last")], [])]
    state = IncrementalAttribution(spark, tempfile.mkdtemp(prefix="late-", dir="/tmp"))
    seen = []
    for number, (visits, leads) in enumerate(batches):
        [row] = state.apply(number, spark.createDataFrame(visits, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)).collect()
        seen.append((row["utm_source"], row["lead_id"]))
    assert seen == [("vk", "1"), ("vk", "1"), ("vk", "3"), ("new", "1"), ("last", None)]


def _final_plan(df):
    """The plan that ``df`` was run with, shared shuffles named once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.partition("Initial Plan")[0].splitlines() if "ReusedExchange" not in line]


def test_a_batch_is_read_once_and_other_visitors_are_not_shuffled(spark, small_dir, monkeypatch):
    i = load_inputs(spark, small_dir, "sessions", "leads")
    (_, *first), (_, *second) = in_batches([i.sessions, i.leads], 2)
    state = IncrementalAttribution(spark, tempfile.mkdtemp(prefix="plan-", dir="/tmp"))
    state.apply(0, *first)
    monkeypatch.setattr(state.table, "commit", lambda merged, batch_id: merged)
    merged = state.apply(1, *second)
    plan = _final_plan(merged)
    assert sum("/sessions.parquet" in line for line in plan) == 1
    # The leads were read to land them; from then on the landed ones are used.
    assert not any("/leads.parquet" in line for line in plan)
    assert all("BroadcastHashJoin" in line for line in plan if "LeftAnti" in line or "LeftSemi" in line)
    # The batch's visits, its visitor groups, and the visits of those groups; no lead is stored with them.
    assert sum("Exchange hashpartitioning" in line for line in plan) <= 3
    _same(merged, attribution.last_paid_click(i.sessions, i.leads))


def test_the_first_batch_is_shuffled_once(spark, small_dir, monkeypatch):
    i = load_inputs(spark, small_dir, "sessions", "leads")
    state = IncrementalAttribution(spark, tempfile.mkdtemp(prefix="first-", dir="/tmp"))
    monkeypatch.setattr(state.table, "commit", lambda merged, batch_id: merged)
    # Kept in memory, as a stream keeps its batches.
    merged = state.apply(0, i.sessions.persist(), i.leads)
    plan = _final_plan(merged)
    assert sum("Exchange hashpartitioning" in line for line in plan) <= 2  # the visits and the leads
    assert not any("LeftAnti" in line or "LeftSemi" in line for line in plan)
    _same(merged, attribution.last_paid_click(i.sessions, i.leads))
    i.sessions.unpersist()


def test_batches_with_missing_visitors_and_repeated_rows(spark):
    # Made-up batches: visits and a lead without a visitor, rows that come again, an empty batch, a lead without visits.
    visit = lambda who, at, source: (who, at and edge.ts(f"2024-02-{at:02d} 10:00:00"), None, source, "cpc", None, "c")
    lead = lambda number, who, at: (number, who, edge.ts(f"2024-02-{at:02d} 00:00:00"), None, None, 141)
    batches = [
        ([visit(None, 5, "vk"), visit("a", 3, "vk"), visit("a", 3, "vk"), visit("b", 2, None)], [lead("1", None, 9), lead("2", "a", 7)]),
        ([], []),
        ([visit(None, 6, "ya"), visit("a", 3, "vk"), visit("", 4, "vk")], [lead("2", "a", 7), lead("3", "b", 4), lead("4", "c", 4)]),
        ([visit("b", None, "ya"), visit(None, 1, "vk")], [lead("5", "", 8)]),
    ]
    state, all_visits, all_leads = IncrementalAttribution(spark, tempfile.mkdtemp(prefix="odd-", dir="/tmp")), [], []
    for number, (visits, leads) in enumerate(batches):
        all_visits, all_leads = all_visits + visits, all_leads + leads
        got = state.apply(number, spark.createDataFrame(visits, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA))
        _same(got, attribution.last_paid_click(spark.createDataFrame(all_visits, SESSIONS_SCHEMA), spark.createDataFrame(all_leads, LEADS_SCHEMA)))


def test_clicks_of_a_stream_leave_pages_out(spark):
    """A batch is kept in memory, and pages take most of a visit's room."""
    assert reports._clicks(edge.frames(spark)[0]).columns == ["_table", "visitor_id", "visit_date", "source", "medium", "campaign"]
