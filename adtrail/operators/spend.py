"""Ad spend totals.

Spend comes as one frame per platform.  Totals are pre-aggregated per day
and tags before any join, so joins and unions see at most one row per
platform, day and tag combination however many raw rows the exports have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.dates import day_label

SPEND_TAGS = ("utm_source", "utm_medium", "utm_campaign")
PLATFORMS = ("vk", "ya")


def tag_platforms(frames: list[DataFrame], names: tuple[str, ...] = PLATFORMS) -> DataFrame:
    """Stack the per-platform spend frames with a ``platform`` column first."""
    tagged = [f.select(F.lit(n).alias("platform"), *f.columns) for n, f in zip(names, frames, strict=True)]
    return reduce(DataFrame.unionByName, tagged)


def all_spend(frames: list[DataFrame]) -> DataFrame:
    """Every spend row of every platform (UNION ALL: repeats and copies stay)."""
    return reduce(DataFrame.unionByName, frames)


def daily_spend(ads: DataFrame) -> DataFrame:
    """Spend per day label and exact tags of one platform: campaign_date,
    utm_source, utm_medium, utm_campaign, total_cost."""
    return ads.groupBy(
        day_label("campaign_date").alias("campaign_date"), *[F.col(c) for c in SPEND_TAGS]
    ).agg(F.sum("daily_spent").alias("total_cost"))


def daily_spend_by_platform(frames: list[DataFrame], names: tuple[str, ...] = PLATFORMS) -> DataFrame:
    """Daily spend per platform, day label and exact tags, in one aggregation."""
    return tag_platforms(frames, names).groupBy(
        "platform", day_label("campaign_date").alias("campaign_date"), *SPEND_TAGS
    ).agg(F.sum("daily_spent").alias("total_cost"))


def daily_spend_union(frames: list[DataFrame]) -> DataFrame:
    """Per-platform daily totals merged as a set (SQL ``UNION``).

    A total that two platforms report with the same day, tags and value
    appears once; different totals for the same key both appear.
    """
    return daily_spend_by_platform(frames).drop("platform").distinct()


def daily_total_spend(frames: list[DataFrame]) -> DataFrame:
    """Spend of all platforms and tags per calendar date."""
    return all_spend(frames).groupBy(F.col("campaign_date").alias("visit_date")).agg(
        F.sum("daily_spent").alias("total_cost")
    )
