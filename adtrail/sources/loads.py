"""Load jobs: raw exports into validated, partitioned tables.

Each load checks every file of an export against the declared schema, so one
odd file fails the load.  It then writes the rows unchanged to a target that
must not exist yet and reports how many rows were read and written.  Both
counts come from Parquet footers, so they cost no extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.operators.spend import PLATFORMS, tag_platforms
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from adtrail.sources.tables import read_table
from adtrail.tables import small_tasks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A written table with its row counts."""

    table: DataFrame
    path: str
    rows_read: int
    rows_written: int


def _finish(spark: SparkSession, source_rows: int, path: str, columns: list[str], name: str) -> LoadResult:
    stored = spark.read.parquet(path)
    written = stored.count()
    log.info("load %s: %d rows read, %d rows written to %s", name, source_rows, written, path)
    if written != source_rows:
        raise RuntimeError(f"load {name}: read {source_rows} rows but wrote {written}")
    return LoadResult(stored.select(*columns), path, source_rows, written)


def load_sessions(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load visit files into a table partitioned by visit day.

    Values are kept byte for byte: no trimming, case folding or
    de-duplication.  Visits without a date land in the default partition.
    """
    raw = read_table(spark, source, SESSIONS_SCHEMA, "sessions", every_file=True)
    read_rows = raw.count()
    with small_tasks(spark):
        raw.withColumn("visit_day", to_day("visit_date")).write.mode("errorifexists").partitionBy("visit_day").parquet(target)
    return _finish(spark, read_rows, target, [f.name for f in SESSIONS_SCHEMA.fields], "sessions")


def load_leads(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load the CRM lead export unchanged (lead ids stay text)."""
    raw = read_table(spark, source, LEADS_SCHEMA, "leads", every_file=True)
    read_rows = raw.count()
    raw.write.mode("errorifexists").parquet(target)
    return _finish(spark, read_rows, target, [f.name for f in LEADS_SCHEMA.fields], "leads")


def load_ad_spend(
    spark: SparkSession, sources: list[str], target: str, platforms: tuple[str, ...] = PLATFORMS
) -> LoadResult:
    """Load each platform's spend export into one table partitioned by
    ``platform``; repeated rows and cross-platform copies stay."""
    frames = [read_table(spark, s, ADS_SCHEMA, f"{p} ads", every_file=True) for p, s in zip(platforms, sources, strict=True)]
    read_rows = sum(f.count() for f in frames)
    tag_platforms(frames, platforms).write.mode("errorifexists").partitionBy("platform").parquet(target)
    columns = ["platform", *[f.name for f in ADS_SCHEMA.fields]]
    result = _finish(spark, read_rows, target, columns, "ad spend")
    return LoadResult(result.table.withColumn("platform", F.col("platform").cast("string")).select(*columns),
                      result.path, result.rows_read, result.rows_written)
