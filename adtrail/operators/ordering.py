"""Report orders and top-n slices with an explicit position column.

Every sort spells out its NULL order, because SQL engines differ in their
default NULL order.  ``top_n`` keeps only a limit-sized slice: Spark plans
``orderBy().limit()`` as a top-k on each partition followed by a merge, so no
full sort of the input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.tables import store_table


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in ``order`` over the whole frame.

    The frame is sorted (range-partitioned, then sorted within partitions);
    a row's position is its index within its partition plus the number of
    rows in all earlier partitions.  The sorted rows are stored once, since a
    second sort may cut its ranges elsewhere.  The per-partition counts have
    one row per partition, so broadcasting them is bounded by the partition
    count and no task ever holds more than its own range.
    """
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row index within the partition in the lower 33.
    keyed = ids.select(
        "*",
        F.shiftright(F.col("_id"), 33).alias("_pid"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
    )
    keyed = store_table(df.sparkSession, keyed, "positions")
    counts = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = keyed.join(F.broadcast(offsets), "_pid", "inner")
    return numbered.select((F.col("_row") + F.col("_offset") + 1).alias(name), *df.columns)


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``position``.

    The slice holds at most ``n`` rows, so it is numbered by one window over
    the whole slice: a single task over ``n`` rows, and the input is
    evaluated once.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def attach_row(df: DataFrame, one_row: DataFrame, buckets: int = 64) -> DataFrame:
    """Add the columns of the one-row frame ``one_row`` to every row of ``df``.

    The single row is replicated to ``buckets`` rows and joined on a bucket
    key drawn from ``df``'s partition id: an equi-join whose small side is
    broadcast, so neither a cross join nor a single task is involved.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.spark_partition_id(), F.lit(buckets)))
    spread = one_row.select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_bucket"))
    return keyed.join(F.broadcast(spread), "_bucket", "inner").drop("_bucket")
