"""Which ad creatives do better or worse than the rest of their campaign, beyond chance."""

from __future__ import annotations

from math import exp, lgamma

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.funnel import UTM

#: Expected share of chance findings among the creatives called better or worse.
FALSE_SHARE = 0.05


def chance(visitors: int, leads: int, all_visitors: int, all_leads: int) -> float:
    """Two-sided p-value of ``leads`` on ``visitors`` if all leads fell on all visitors by chance.

    Sums the tail that starts at ``leads`` and leads away from the most likely
    number, until its terms no longer matter.
    """
    choose = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    own = exp(choose(all_leads, leads) + choose(all_visitors - all_leads, visitors - leads) - choose(all_visitors, visitors))
    step = -1 if leads * all_visitors < visitors * all_leads else 1
    tail, term, at = 0.0, own, leads
    others = all_visitors - all_leads - visitors  # so many more visitors without a lead than this creative could take
    while term > 1e-17 * tail:
        tail += term
        if step > 0:
            term *= (all_leads - at) * (visitors - at) / ((at + 1) * (others + at + 1)) if at < min(all_leads, visitors) else 0.0
        else:
            term *= at * (others + at) / ((all_leads - at + 1) * (visitors - at + 1))
        at += step
    return min(1.0, 2 * min(tail, 1 - tail + own))


def p_value(visitors: str, leads: str, all_visitors: str, all_leads: str) -> Column:
    """:func:`chance` of each row."""

    @F.arrow_udf("double")
    def chances(one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        return pa.array(list(map(chance, *(column.to_pylist() for column in (one, two, three, four)))), pa.float64())

    return chances(visitors, leads, all_visitors, all_leads)


def creative_test(content: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Each creative's leads per visitor against the other creatives of its campaign.

    ``content`` has the attributed visitors and leads per creative.  The
    p-values are adjusted for the number of creatives (Benjamini-Hochberg), over
    one row per creative.
    """
    shown = content.where("visitors_count > 0 and utm_content is not null")
    campaign = Window.partitionBy(*UTM)
    summed = shown.withColumns({"_visitors": F.sum("visitors_count").over(campaign), "_leads": F.sum("leads_count").over(campaign)})
    rest = summed.where(F.col("_visitors") > F.col("visitors_count"))
    tested = rest.select(
        *UTM, "utm_content", "visitors_count", "leads_count",
        (F.col("leads_count") / F.col("visitors_count")).alias("lead_rate"),
        ((F.col("_leads") - F.col("leads_count")) / (F.col("_visitors") - F.col("visitors_count"))).alias("rest_rate"),
        p_value("visitors_count", "leads_count", "_visitors", "_leads").alias("p_value"),
    )
    everything = Window.partitionBy()
    by_chance = everything.orderBy("p_value")
    scaled = F.col("p_value") * F.count(F.lit(1)).over(everything) / F.count(F.lit(1)).over(by_chance.rangeBetween(Window.unboundedPreceding, 0))
    ranked = tested.withColumn("_scaled", scaled)
    adjusted = ranked.withColumn("q_value", F.least(F.lit(1.0), F.min("_scaled").over(by_chance.rangeBetween(0, Window.unboundedFollowing)))).drop("_scaled")
    finding = F.when(F.col("q_value") > false_share, "open").when(F.col("lead_rate") > F.col("rest_rate"), "better").otherwise("worse")
    return adjusted.withColumn("verdict", finding)
