"""Positions over sorts that span several partitions."""

from pyspark.sql import functions as F

from adtrail.operators.ordering import with_position


def test_every_row_gets_one_position(spark):
    rows = spark.range(0, 200_000, 1, 16).select(F.xxhash64("id").alias("value"), F.pmod("id", F.lit(7)).alias("tie"), "id")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the small ranges are merged into one partition
    try:
        numbered = with_position(rows, [F.col("tie"), F.col("value")])
        assert numbered.columns == ["position", "value", "tie", "id"]
        found = numbered.orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert [row["position"] for row in found] == list(range(1, 200_001))
    assert len({row["id"] for row in found}) == 200_000
    assert all((one["tie"], one["value"]) <= (two["tie"], two["value"]) for one, two in zip(found, found[1:], strict=False))
