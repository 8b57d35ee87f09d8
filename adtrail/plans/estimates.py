"""Estimated figures for very large visit tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches map-side, so no visitor list is ever shuffled.  Heavy visitors come
from a frequent-items sketch (``approx_top_k``), which merges the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.functions.rules import PAID_MEDIA, is_paid
from adtrail.plans.timing import days_per_campaign

# Relative standard deviation of the distinct-count sketches (1 %).
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_visitors_by_source(sessions: DataFrame) -> DataFrame:
    """Per exact source: visits (exact) and estimated distinct visitors."""
    return sessions.groupBy("source").agg(
        F.count("visitor_id").alias("visits"),
        F.approx_count_distinct("visitor_id", DISTINCT_RSD).cast("double").alias("visitors_est"),
    )


def approx_daily_unique_visitors(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per calendar date: estimated distinct visitors, all and paid."""
    dated = sessions.where(F.col("visit_date").isNotNull())
    return dated.groupBy(to_day("visit_date").alias("visit_date")).agg(
        F.approx_count_distinct("visitor_id", DISTINCT_RSD).cast("double").alias("visitors_est"),
        F.approx_count_distinct(F.when(is_paid("medium", media), F.col("visitor_id")), DISTINCT_RSD)
        .cast("double")
        .alias("paid_visitors_est"),
    )


def approx_days_to_close_quantiles(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per campaign: attributed leads and the estimated median and 90th
    percentile of days from the last paid click to the lead."""
    days = days_per_campaign(sessions, leads)
    q = days.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("leads"),
        F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "leads",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


# Counters of the heavy-visitor sketch, and the most visitors it reports: at
# most 1 / share visitors can hold more than ``share`` of the visits.
HEAVY_COUNTERS = 10_000
HEAVY_VISITORS = 200


def approx_heavy_visitors(sessions: DataFrame, share: float = 0.01, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Visitor ids holding more than ``share`` of all visit rows, with
    estimated visit counts, from one pass with bounded memory.

    A visitor is reported when its estimate exceeds 0.75 x ``share`` x N.
    """
    top = sessions.where(F.col("visitor_id").isNotNull()).agg(
        F.count("visitor_id").alias("_n"), F.expr(f"approx_top_k(visitor_id, {HEAVY_VISITORS}, {counters})").alias("_top")
    )
    return top.select("_n", F.inline("_top")).where(F.col("count") > F.col("_n") * F.lit(0.75 * share)).select(
        F.col("item").alias("visitor_id"), F.col("count").alias("visits_est")
    )
