"""Attributed funnels: visitors, leads, purchases and revenue per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.dates import day_label
from adtrail.functions.rules import won_realised, won_sale

UTM = ("utm_source", "utm_medium", "utm_campaign")


def daily_funnel(attributed: DataFrame, purchase: Column | None = None) -> DataFrame:
    """Per visit day label and exact tags (NULL is a value): visitors_count
    (non-NULL visitor ids), leads_count, purchases_count (leads meeting
    ``purchase``, by default the daily reports' rule) and revenue (sum of
    amounts, NULL when there is none)."""
    purchase = won_realised() if purchase is None else purchase
    return attributed.groupBy(
        day_label("visit_date").alias("visit_date"), *[F.col(c) for c in UTM]
    ).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(purchase, F.lit(1))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )


def campaign_funnel(attributed: DataFrame, keys: tuple[str, ...] = UTM) -> DataFrame:
    """Whole-period funnel of a non-stale attribution per exact ``keys``:
    purchases follow campaign economics' rule and count 0 when none."""
    return attributed.groupBy(*keys).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(won_sale(), F.lit(1))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )


def stack_and_total(parts: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """NULL-padded ``UNION ALL`` of pre-aggregated parts, regrouped by ``keys``.

    It acts as a NULL-safe full outer join of the parts on ``keys`` without a
    join: each measure is summed with NULL counted as 0.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )
