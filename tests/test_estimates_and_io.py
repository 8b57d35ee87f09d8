"""Estimated figures against exact counts, the model's output shape, CSV
round trips and the remaining NULL cases of the attribution rules."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.plans import attribution, campaigns, dashboard, estimates, models
from adtrail.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA
from adtrail.sources.tables import load_inputs
from adtrail.tables import name_dataset
from tests import edge_tables as edge


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return load_inputs(spark, odd_dir)


def test_distinct_estimates_within_five_percent(inputs):
    exact = {r["source"]: r["n"] for r in inputs.sessions.groupBy("source").agg(F.count_distinct("visitor_id").alias("n")).collect()}
    for r in estimates.approx_visitors_by_source(inputs.sessions).collect():
        assert math.isclose(r["visitors_est"], exact[r["source"]], rel_tol=0.05, abs_tol=0.5)
    daily = inputs.sessions.where(F.col("visit_date").isNotNull()).groupBy(F.to_date("visit_date").alias("d")).agg(
        F.count_distinct("visitor_id").alias("n"),
        F.count_distinct(F.when(F.col("medium").isin("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"), F.col("visitor_id"))).alias("p"),
    )
    exact_daily = {r["d"]: (r["n"], r["p"]) for r in daily.collect()}
    got = estimates.approx_daily_unique_visitors(inputs.sessions).collect()
    assert {r["visit_date"] for r in got} == set(exact_daily)
    for r in got:
        n, p = exact_daily[r["visit_date"]]
        assert math.isclose(r["visitors_est"], n, rel_tol=0.05, abs_tol=0.5)
        assert math.isclose(r["paid_visitors_est"], p, rel_tol=0.05, abs_tol=0.5)


def test_quantiles_are_within_rank_bounds(inputs):
    from adtrail.plans.timing import days_per_campaign

    groups = {}
    for r in days_per_campaign(inputs.sessions, inputs.leads).collect():
        groups.setdefault((r["utm_source"], r["utm_medium"], r["utm_campaign"]), []).append(r["days"])
    for r in estimates.approx_days_to_close_quantiles(inputs.sessions, inputs.leads).collect():
        values = sorted(groups[(r["utm_source"], r["utm_medium"], r["utm_campaign"])])
        n = len(values)
        assert r["leads"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - want_rank) <= max(0.01 * n, 0) for k in ranks)


def test_heavy_visitors_bounds(inputs):
    counts = {r["visitor_id"]: r["n"] for r in inputs.sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r["visitor_id"]: r["visits_est"] for r in estimates.approx_heavy_visitors(inputs.sessions).collect()}
    for vid, n in counts.items():
        if n > 0.01 * total:
            assert vid in got
    for vid, est in got.items():
        assert counts[vid] >= 0.005 * total
        assert abs(est - counts[vid]) <= 0.001 * total


def test_lead_model_scores_every_held_out_lead(spark, inputs):
    out = models.lead_purchase_model(spark, inputs.sessions, inputs.leads).collect()
    held = {r["lead_id"] for r in inputs.leads.where(F.col("lead_id").endswith("0")).select("lead_id").distinct().collect()}
    assert {r["lead_id"] for r in out} == held
    assert all(0.0 <= r["p_purchase"] <= 1.0 for r in out)


def test_load_reports_equal_counts(spark, small_dir):
    from adtrail.sources import loads
    from adtrail.sources.schemas import SchemaMismatch

    target = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    result = loads.load_leads(spark, f"{small_dir}/leads.parquet", f"{target}/leads")
    assert result.rows_read == result.rows_written == spark.read.parquet(f"{small_dir}/leads.parquet").count()
    # A file with another column type must be refused.
    bad = f"{target}/bad_leads"
    spark.read.parquet(f"{small_dir}/leads.parquet").withColumn("amount", F.col("amount").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        loads.load_leads(spark, bad, f"{target}/out")


def test_csv_extract_keeps_padding_and_cyrillic(spark, small_dir):
    df = jobs.export_last_paid_click_csv(spark, small_dir)
    reasons = {r["closing_reason"] for r in df.collect() if r["closing_reason"]}
    assert all(isinstance(x, str) for x in reasons)
    stored = attribution.last_paid_click(*(lambda i: (i.sessions, i.leads))(load_inputs(spark, small_dir)))
    assert {r["closing_reason"] for r in stored.collect() if r["closing_reason"]} == reasons


def test_undated_lead_rules(spark):
    # Made-up rows: a lead without a creation time.
    sessions = spark.createDataFrame([("u", dt.datetime(2024, 2, 1), None, "vk", "cpc", "a", "x")], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([("9", "u", None, 10, None, 141)], LEADS_SCHEMA)
    assert attribution.last_paid_click(sessions, leads).first()["lead_id"] is None
    assert attribution.attribution_inclusive(sessions, leads).first()["lead_id"] is None
    # Campaign economics attaches it: a lead without date is never stale.
    assert attribution.attribution_non_stale(sessions, leads).first()["lead_id"] == "9"


def test_unmatched_cost_gives_null_figures(spark):
    sessions, leads, _ = edge.frames(spark)
    no_ads = [a.limit(0) for a in edge.frames(spark)[2]]
    daily = campaigns.campaign_daily(sessions, leads, no_ads)
    assert dashboard.cost_per_visitor(daily).first()["cpu"] is None
    assert dashboard.attributed_profit(daily).first()["profit"] is None


def test_conversion_rounds_from_the_exact_quotient(spark):
    funnel = spark.createDataFrame([(160, 23, 0)], "visitors_count long, leads_count long, purchases_count long")
    row = dashboard.funnel_conversion_of(funnel).first()
    assert row["conversion_leads"] == 14.38
    assert row["conversion_paid"] == 0.0


def test_named_dataset(spark):
    sessions, _, _ = edge.frames(spark)
    view = name_dataset(sessions, "edge_sessions")
    assert spark.sql("SELECT count(*) FROM edge_sessions").first()[0] == view.count() == len(edge.SESSIONS)


def test_csv_positions_span_files_and_keep_line_breaks(spark):
    from adtrail.sources.export import read_csv_positions, write_csv

    # Made-up rows: padded, Cyrillic, comma-bearing, line-break-bearing and
    # NULL names, in an order that the sort must restore across part files.
    names = [" pad ", "Кампания", "a,b", None, "two\nlines"]
    rows = [(i, names[i % len(names)], float(i) / 7 if i % 11 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "n int, name string, amount double").repartition(5)
    path = f"{tempfile.mkdtemp(prefix='csv-files-')}/out"
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(df, path, [F.col("n").desc()])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small read splits pack and split files differently from the writer.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        files = spark.read.text(f"{path}/*.csv").select("_metadata.file_path").distinct().count()
        got = [(r["position"], r["n"], r["name"], r["amount"]) for r in
               read_csv_positions(spark, path, ["n", "name", "amount"]).orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert files > 1
    assert [g[0] for g in got] == list(range(1, 401))
    assert [int(g[1]) for g in got] == list(range(399, -1, -1))
    by_n = {int(g[1]): g for g in got}
    assert by_n[1][2] == "Кампания" and by_n[2][2] == "a,b" and by_n[3][2] is None and by_n[0][2] == " pad "
    assert by_n[4][2] == "two\nlines"
    assert by_n[0][3] is None and float(by_n[8][3]) == pytest.approx(8 / 7)


def test_csv_positions_follow_part_numbers(spark):
    from adtrail.sources.export import read_csv_positions

    # Hand-named files: six-digit part numbers come after five-digit ones,
    # and a file without a part number comes last.
    folder = tempfile.mkdtemp(prefix="csv-parts-")
    for name, values in [("part-100000-a.csv", [3, 4]), ("part-99999-a.csv", [1, 2]), ("extra.csv", [5])]:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write("n\n" + "".join(f"{v}\n" for v in values))
    got = [(r["position"], r["n"]) for r in read_csv_positions(spark, folder, ["n"]).orderBy("position").collect()]
    assert got == [(1, "1"), (2, "2"), (3, "3"), (4, "4"), (5, "5")]
