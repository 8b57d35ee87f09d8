"""Input files that do not hold what a table declares, and folders that lack tables."""

from __future__ import annotations

import pytest

from adtrail import jobs
from adtrail.sources import loads
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, SchemaMismatch
from adtrail.tables import INPUT_OF_A_TASK, small_tasks
from tests import edge_tables as edge

TABLES = {"sessions": (edge.SESSIONS, SESSIONS_SCHEMA), "leads": (edge.LEADS, LEADS_SCHEMA), "vk_ads": (edge.VK_ADS, ADS_SCHEMA), "ya_ads": (edge.YA_ADS, ADS_SCHEMA)}


def write_tables(spark, folder, odd_table=None, change=None, odd_first=False):
    """Every table as two files; one file of ``odd_table`` is changed."""
    for name, (rows, schema) in TABLES.items():
        good = spark.createDataFrame(rows, schema).coalesce(1)
        parts = [good, change(good) if name == odd_table else good]
        for number, part in enumerate(reversed(parts) if odd_first else parts):
            # Spark reads files in name order, so the folder names set which comes first.
            part.write.parquet(f"{folder}/tmp/{name}{number}")
            [file] = [one for one in (folder / "tmp" / f"{name}{number}").iterdir() if one.name.endswith(".parquet")]
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            (folder / f"{name}.parquet" / f"part-{number}.parquet").write_bytes(file.read_bytes())
    return str(folder)


@pytest.mark.parametrize("odd_first", [False, True])
@pytest.mark.parametrize("column, change", [("amount", lambda df: df.drop("amount")), ("extra", lambda df: df.selectExpr("*", "1 AS extra")), ("status_id", lambda df: df.withColumn("status_id", df["status_id"].cast("int")))])
def test_one_odd_file_is_refused(spark, tmp_path, odd_first, column, change):
    folder = write_tables(spark, tmp_path, "leads", change, odd_first)
    for job in (jobs.load_leads, jobs.last_paid_click):
        with pytest.raises(SchemaMismatch, match=column):
            job(spark, folder)


def test_every_load_checks_every_file(spark, tmp_path):
    for name, column in (("sessions", "content"), ("ya_ads", "utm_content")):
        folder = write_tables(spark, tmp_path / name, name, lambda df, column=column: df.drop(column))
        with pytest.raises(SchemaMismatch, match=column):
            (jobs.load_sessions if name == "sessions" else jobs.load_ad_spend)(spark, folder)


def test_good_files_in_several_layouts_are_loaded(spark, tmp_path):
    folder = write_tables(spark, tmp_path, "leads", lambda df: df.select(*reversed(df.columns)))
    result = loads.load_leads(spark, f"{folder}/leads.parquet", f"{folder}/out")
    assert result.rows_written == 2 * len(edge.LEADS)
    assert result.table.where("amount = 1000").count() == 2


def test_a_report_needs_only_its_own_tables(spark, tmp_path):
    spark.createDataFrame(edge.LEADS, LEADS_SCHEMA).write.parquet(f"{tmp_path}/leads.parquet")
    assert jobs.lead_count(spark, str(tmp_path)).first()[0] == len(edge.LEADS)


def test_small_tasks_take_little_input(spark, tmp_path):
    spark.range(400_000).repartition(40).write.parquet(f"{tmp_path}/many")
    before = spark.conf.get(INPUT_OF_A_TASK)
    tasks = lambda: spark.read.parquet(f"{tmp_path}/many").rdd.getNumPartitions()
    usual = tasks()
    with small_tasks(spark, "64k"):
        assert tasks() > 2 * usual
    assert spark.conf.get(INPUT_OF_A_TASK) == before
