"""Paid clicks made by automated visitors, and audiences without them.

A person rarely clicks more than ten ads within a day.  A click is invalid
when some span of less than 24 hours holds it and more clicks of its visitor
than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.functions.rules import PAID_MEDIA
from adtrail.operators.funnel import UTM
from adtrail.operators.spend import all_spend
from adtrail.operators.visits import VISIT_TAGS, busy_groups, of_busy, of_ordinary, paid_visits

#: Most clicks of one visitor in less than ``SPAN_HOURS``.
MOST_CLICKS = 10
SPAN_HOURS = 24
#: Advertising platforms by the source their clicks carry.
PLATFORMS = ("vk", "yandex")


def clicks(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """The paid visits with a visitor and a time; rows that differ in their page alone are one click, recorded repeatedly."""
    dated = paid_visits(sessions, media).where("visitor_id is not null and visit_date is not null")
    return dated.select("visitor_id", "visit_date", *VISIT_TAGS, "content")


def _judged(clicked: DataFrame, by: list[str], most: int) -> DataFrame:
    """``clicked`` with ``invalid``, from the clicks with equal ``by``.

    A click is invalid if it is one of ``most + 1`` clicks in a row that
    happened within the span.  So each click is compared with one other and
    no span is counted through, however many clicks it holds.
    """
    in_order = Window.partitionBy(*by).orderBy("visit_date")
    crowded = F.lead("visit_date", most).over(in_order) < F.col("visit_date") + F.make_dt_interval(hours=F.lit(SPAN_HOURS))
    numbered = clicked.select("*", F.row_number().over(in_order).alias("_number"), crowded.alias("_crowded"))
    begun = F.max(F.when(F.col("_crowded"), F.col("_number"))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return numbered.select(*clicked.columns, F.coalesce(F.col("_number") - begun <= most, F.lit(False)).alias("invalid"))


def judged_clicks(clicked: DataFrame, most: int = MOST_CLICKS) -> DataFrame:
    """The distinct clicks with ``invalid``.

    An ordinary visitor's clicks are judged together.  Those of a crawler
    spread over its days: each day is judged in a task of its own that also
    sees the day before and the day after.
    """
    groups = busy_groups(clicked)
    ordinary = _judged(of_ordinary(clicked, groups).repartition("visitor_id").distinct(), ["visitor_id"], most)
    beside = F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("_beside")
    seen = of_busy(clicked, groups).distinct().select("*", beside).withColumn("_day", F.date_add(to_day("visit_date"), F.col("_beside")))
    busy = _judged(seen, ["visitor_id", "_day"], most).where("_beside = 0").drop("_beside", "_day")
    return ordinary.unionByName(busy)


def invalid_clicks(judged: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Per exact campaign tags (NULL is a value) with clicks: the invalid ones, the spend and its wasted part.

    Of each day's spend, the share of that day's clicks that were invalid is
    wasted.
    """
    tags = [F.col(tag).alias(name) for tag, name in zip(VISIT_TAGS, UTM, strict=True)]
    by_day = judged.groupBy(*tags, to_day("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("invalid"), 1)).alias("invalid_clicks")
    )
    spend = all_spend(ads).groupBy(*UTM, F.col("campaign_date").alias("day")).agg(F.sum("daily_spent").alias("total_cost"))
    stacked = by_day.unionByName(spend, allowMissingColumns=True).groupBy(*UTM, "day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("clicks", "invalid_clicks", "total_cost"))
    )
    wasted = F.when(F.col("clicks") > 0, F.col("total_cost") * F.col("invalid_clicks") / F.col("clicks")).otherwise(0.0)
    return stacked.withColumn("wasted_cost", wasted).groupBy(*UTM).agg(
        *(F.sum(name).alias(name) for name in ("clicks", "invalid_clicks", "total_cost", "wasted_cost"))
    ).where("clicks > 0")


def retargeting_audiences(judged: DataFrame, leads: DataFrame, platforms: tuple[str, ...] = PLATFORMS) -> DataFrame:
    """Per platform and visitor with a click on it: whether to show ads again or to leave the visitor out.

    Visitors with an invalid click are on no list; those with any lead are to
    be left out.  The campaign is that of the latest click.
    """
    automated = judged.where("invalid").select("visitor_id").distinct()
    on_platform = judged.withColumn("platform", F.lower(F.trim("source"))).where(F.col("platform").isin(*platforms))
    # The least time before a far date is the latest click; at one instant the lowest campaign counts, NULL last.
    before = F.expr("timestamp_ntz '9999-12-31 00:00:00'") - F.col("visit_date")
    order = F.struct(before.alias("before"), F.col("campaign").isNull().alias("unnamed"), "campaign", "visit_date")
    latest = on_platform.groupBy("platform", "visitor_id").agg(F.min(order).alias("click"))
    known = leads.select("visitor_id").distinct().withColumn("has_lead", F.lit(True))
    listed = latest.join(automated, "visitor_id", "left_anti").join(known, "visitor_id", "left")
    return listed.select(
        "platform", "visitor_id", F.when(F.col("has_lead"), "exclude").otherwise("retarget").alias("audience"),
        F.col("click.visit_date").alias("last_click"), F.col("click.campaign").alias("utm_campaign"),
    )
