"""Storing report tables.

A stored table is written as Parquet below the session's checkpoint folder
and read back, which also cuts the lineage of the plan that produced it: a
later failure recomputes from the stored files, not from the raw inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtrail.workspace import run_folder


#: Session setting for the most bytes of input files that one task takes.
INPUT_OF_A_TASK = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_tasks(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Let a task take ``size`` of the input files at most while tables are written.

    A task that sorts or groups whole visits holds all of its input in memory,
    where it is many times as large as in its compressed files.
    """
    before = spark.conf.get(INPUT_OF_A_TASK)
    spark.conf.set(INPUT_OF_A_TASK, size)
    try:
        yield
    finally:
        spark.conf.set(INPUT_OF_A_TASK, before)


def store_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` (default: a new folder for ``name`` below the
    checkpoint root) and return the stored table.  An existing ``path`` is
    never replaced: the write fails instead.

    Spark's file commit protocol publishes the files only when every task has
    succeeded, so readers never see a partly written table and a lost
    executor's task is simply re-run.
    """
    target = path or run_folder(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def name_dataset(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` so later SQL or
    ``spark.table(name)`` can reuse it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
