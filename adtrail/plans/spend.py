"""Ad spend reports over the per-platform daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.spend import (
    SPEND_TAGS,
    all_spend,
    daily_spend_by_platform,
    daily_spend_union,
)

CONTENT_TAGS = ("utm_source", "utm_medium", "utm_campaign", "utm_content")


def spend_union_collisions(ads: list[DataFrame]) -> DataFrame:
    """Days and exact tags with spend on both platforms, both totals, and
    whether the set merge of the daily report keeps only one of them."""
    per_platform = daily_spend_by_platform(ads)
    both = per_platform.groupBy("campaign_date", *SPEND_TAGS).agg(
        F.max(F.when(F.col("platform") == "vk", F.col("total_cost"))).alias("vk_total"),
        F.max(F.when(F.col("platform") == "ya", F.col("total_cost"))).alias("ya_total"),
        F.count(F.when(F.col("platform") == "vk", F.lit(1))).alias("_vk"),
        F.count(F.when(F.col("platform") == "ya", F.lit(1))).alias("_ya"),
    )
    return both.where((F.col("_vk") > 0) & (F.col("_ya") > 0)).select(
        "campaign_date",
        *SPEND_TAGS,
        "vk_total",
        "ya_total",
        (F.col("vk_total") == F.col("ya_total")).alias("collapsed"),
    )


def spend_by_campaign(ads: list[DataFrame]) -> DataFrame:
    """Whole-period spend per exact tags over both platforms, with the
    number of distinct days and the first and last day."""
    return all_spend(ads).groupBy(*SPEND_TAGS).agg(
        F.sum("daily_spent").alias("total_cost"),
        F.count_distinct("campaign_date").alias("days"),
        F.min("campaign_date").alias("first_day"),
        F.max("campaign_date").alias("last_day"),
    )


def total_ad_spend(ads: list[DataFrame]) -> DataFrame:
    """All spend of both platforms as one row ``consumption``."""
    return all_spend(ads).agg(F.sum("daily_spent").cast("bigint").alias("consumption"))


def spend_by_ad(ads: list[DataFrame]) -> DataFrame:
    """Whole-period spend and row count per exact four tags; rows with a
    NULL tag are left out because they can match no visit."""
    rows = all_spend(ads)
    for c in CONTENT_TAGS:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*CONTENT_TAGS).agg(
        F.sum("daily_spent").alias("ad_spend"), F.count(F.lit(1)).alias("ad_rows")
    )


def visits_with_ad_spend(sessions: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Every visit charged with the whole-period spend of the ads carrying
    its four tags exactly (no date condition); unmatched visits are absent.

    Spend is totalled per ad before the join, so the join sees one row per
    ad and never multiplies visits by raw spend rows.
    """
    per_ad = spend_by_ad(ads)
    cond = (
        (sessions["source"] == per_ad["utm_source"])
        & (sessions["medium"] == per_ad["utm_medium"])
        & (sessions["campaign"] == per_ad["utm_campaign"])
        & (sessions["content"] == per_ad["utm_content"])
    )
    joined = sessions.join(per_ad, cond, "inner")
    return joined.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.col("content").alias("utm_content"),
        "ad_spend",
        "ad_rows",
    )


__all__ = [
    "daily_spend_by_platform",
    "daily_spend_union",
    "spend_by_ad",
    "spend_by_campaign",
    "spend_union_collisions",
    "total_ad_spend",
    "visits_with_ad_spend",
]
