"""Site traffic reports over the visit table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.functions.rules import PAID_MEDIA, is_organic, is_paid, won_realised
from adtrail.operators.funnel import stack_and_total
from adtrail.operators.leads import AT_OR_AFTER, attach_lead
from adtrail.operators.ordering import attach_row, top_n
from adtrail.operators.spend import all_spend, daily_total_spend
from adtrail.operators.visits import VISIT_TAGS, first_per_visitor, latest_first, paid_visits
from adtrail.plans.spend import spend_by_ad


def channel_count(sessions: DataFrame) -> DataFrame:
    """Number of distinct non-NULL sources over all visits (exact text)."""
    return sessions.agg(F.count_distinct("source").alias("channel_count"))


def visits_by_source(sessions: DataFrame) -> DataFrame:
    """Per exact source: visits with a visitor id and distinct visitors."""
    return sessions.groupBy("source").agg(
        F.count("visitor_id").alias("count_all"),
        F.count_distinct("visitor_id").alias("count_distinct"),
    )


def visit_totals(sessions: DataFrame) -> DataFrame:
    """Visits with a visitor id and distinct visitors over the whole site."""
    return sessions.agg(
        F.count("visitor_id").alias("count_all"),
        F.count_distinct("visitor_id").alias("count_distinct"),
    )


def daily_visits_by_source(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per calendar date and exact source: visits, distinct visitors and
    paid visits (rows with a visitor id)."""
    return sessions.groupBy(to_day("visit_date").alias("visit_date"), "source").agg(
        F.count("visitor_id").alias("visits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.when(is_paid("medium", media) & F.col("visitor_id").isNotNull(), F.lit(1))).alias("paid_visits"),
    )


def organic_daily_visits(sessions: DataFrame) -> DataFrame:
    """Organic visits and distinct organic visitors per calendar date."""
    return sessions.where(is_organic()).groupBy(to_day("visit_date").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("count_organic"),
        F.count_distinct("visitor_id").alias("visitors"),
    )


def organic_visits_per_day(sessions: DataFrame) -> DataFrame:
    """Organic visit rows per calendar date with any."""
    dated = sessions.where(is_organic() & F.col("visit_date").isNotNull())
    return dated.groupBy(to_day("visit_date").alias("visit_date")).agg(F.count(F.lit(1)).alias("count_organic"))


def organic_vs_spend_daily(sessions: DataFrame, ads: list[DataFrame]) -> DataFrame:
    """Organic visits per day next to that day's spend over all ads, for
    dates present on both sides."""
    spend = daily_total_spend(ads)
    return organic_visits_per_day(sessions).join(spend, "visit_date", "inner").select("visit_date", "total_cost", "count_organic")


# Splits of one day's pairing; each organic timestamp falls in one of them
# and each costed timestamp is repeated in all of them.
DAY_SPLITS = 16


def organic_vs_spend(sessions: DataFrame, ads: list[DataFrame], day_splits: int = DAY_SPLITS) -> DataFrame:
    """The dashboard's pairing of organic counts with ad cost.

    Organic visits are counted per visit timestamp; every visit is charged
    the whole-period spend of the ads with its four tags, summed per visit
    timestamp; then every organic timestamp is paired with every costed
    timestamp of the same calendar date.  The output is the product of the
    two group counts per day, bounded by the seconds in a day on each side.
    ``organic_vs_spend_daily`` is the per-day form that answers the question
    the statement was written for.

    Both sides are aggregated before the pairing.  Its output is far larger
    than its inputs, so the work is spread two ways:

    * The join key is the date plus a split number.  An organic timestamp
      takes the split given by its hash, and each costed timestamp is
      repeated once per split, so every pair is still produced exactly
      once.  When the sides are too large to broadcast, a sort-merge join
      then runs ``day_splits`` tasks per day instead of one task holding a
      whole day's product.
    * Both sides are repartitioned by number to the session's shuffle
      partition count, which adaptive execution does not merge.  Whichever
      side it streams past a broadcast, the output comes from that many
      tasks, not from the one or two that the sides' byte size suggests.
    """
    if day_splits < 1:
        raise ValueError(f"day_splits must be at least 1, got {day_splits}")
    parts = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    organic = (
        sessions.where(is_organic())
        .groupBy("visit_date")
        .agg(F.count(F.lit(1)).alias("count_organic"))
        .select(
            to_day("visit_date").alias("_day"),
            F.pmod(F.xxhash64("visit_date"), F.lit(day_splits)).cast("int").alias("_split"),
            "count_organic",
        )
    )
    per_ad = spend_by_ad(ads)
    cond = (
        (sessions["source"] == per_ad["utm_source"])
        & (sessions["medium"] == per_ad["utm_medium"])
        & (sessions["campaign"] == per_ad["utm_campaign"])
        & (sessions["content"] == per_ad["utm_content"])
    )
    costed = (
        sessions.join(per_ad, cond, "inner")
        .groupBy("visit_date")
        .agg(F.sum("ad_spend").alias("total_cost"))
        .select(to_day("visit_date").alias("visit_date"), "total_cost")
        .repartition(parts)
        .select("visit_date", F.explode(F.sequence(F.lit(0), F.lit(day_splits - 1))).alias("_cost_split"), "total_cost")
    )
    organic = organic.repartition(parts)
    on = (organic["_day"] == costed["visit_date"]) & (organic["_split"] == costed["_cost_split"])
    pairs = organic.join(costed, on, "inner")
    return pairs.select(costed["visit_date"], "total_cost", "count_organic")


def visitor_channel_mix(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per visitor id: visits split into paid, organic and other traffic,
    with the first and last visit time."""
    per_visitor = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid"),
        F.count(F.when(is_organic(), F.lit(1))).alias("organic"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
    )
    return per_visitor.select(
        "visitor_id",
        "visits",
        "paid",
        "organic",
        (F.col("visits") - F.col("paid") - F.col("organic")).alias("other"),
        "first_visit",
        "last_visit",
    )


def top_visitors_by_visits(sessions: DataFrame, n: int = 20, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """The ``n`` visitor ids with the most visits, their paid visits and
    their share of all visit rows, to spot crawlers and shared cookies."""
    counts = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium", media), F.lit(1))).alias("paid_visits"),
    )
    head = top_n(counts, [F.col("visits").desc(), F.col("visitor_id").asc()], n)
    total = sessions.agg(F.count(F.lit(1)).alias("_all"))
    return attach_row(head, total).select(
        F.col("position").cast("int"),
        "visitor_id",
        "visits",
        "paid_visits",
        (F.col("visits") / F.col("_all")).alias("share"),
    )


#: Longest delay, in days, between spend and the organic visits it may cause.
MOST_DELAY = 7


def organic_spend_correlation(sessions: DataFrame, ads: list[DataFrame], most_delay: int = MOST_DELAY) -> DataFrame:
    """Pearson correlation of each campaign's daily spend with the organic visits 0 to ``most_delay`` days later.

    The spend days run from the first to the last date in the ads; those with
    organic visits after the delay form the pairs.  A campaign spends 0 on days
    without rows.  Such days add nothing to its sums of spend, so no series is
    filled in: its own rows give those sums, and the sums over organic visits
    are the same for all campaigns.  Sums are exact, so a constant side is
    recognised and gives NULL.
    """
    exact = lambda column: column.cast("decimal(38,0)")
    spend = all_spend(ads)
    organic = organic_visits_per_day(sessions).select("visit_date", exact(F.col("count_organic")).alias("y"))
    delays = F.explode(F.sequence(F.lit(0), F.lit(most_delay))).alias("delay_days")

    period = spend.agg(F.min("campaign_date").alias("first"), F.max("campaign_date").alias("last"))
    caused = attach_row(organic, period).select("*", delays).where(F.date_sub("visit_date", F.col("delay_days")).between(F.col("first"), F.col("last")))
    of_visits = caused.groupBy("delay_days").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"))

    daily = spend.groupBy("utm_campaign", "campaign_date").agg(
        exact(F.sum("daily_spent")).alias("x"), F.max((F.col("daily_spent") > 0).cast("int")).alias("spent")
    )
    delayed = daily.select("*", delays).withColumn("visit_date", F.date_add("campaign_date", F.col("delay_days")))
    paired = delayed.join(organic, "visit_date", "left").withColumn("x_paired", F.when(F.col("y").isNotNull(), F.col("x")))
    of_spend = paired.groupBy("utm_campaign", "delay_days").agg(
        F.min(F.when(F.col("spent") > 0, F.col("campaign_date"))).alias("launch_date"),
        *(F.coalesce(F.sum(value), exact(F.lit(0))).alias(name) for name, value in {
            "sx": F.col("x_paired"), "sxx": F.col("x_paired") * F.col("x_paired"), "sxy": F.col("x_paired") * F.col("y")
        }.items()),
    )

    n = F.col("n")
    spread = {name: (n * F.col(squares) - F.col(total) * F.col(total)).cast("double") for name, squares, total in (("x", "sxx", "sx"), ("y", "syy", "sy"))}
    together = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    ratio = together / F.sqrt(spread["x"]) / F.sqrt(spread["y"])
    within_one = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    # One row per delay, so the broadcast side has a fixed size.
    return of_spend.join(F.broadcast(of_visits), "delay_days", "left").select(
        "utm_campaign", "delay_days", "launch_date", F.coalesce(n, F.lit(0)).alias("days"),
        F.when((spread["x"] > 0) & (spread["y"] > 0), within_one).alias("correlation"),
    )


def page_of(url: Column) -> Column:
    """``url`` without its query and fragment, where tracking parameters stand."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def landing_page_performance(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """Per landing page: visits and visitors, and what visitors credited to it brought in.

    A visitor is credited to the page of their last paid visit.  A missing
    page is a value.  The page travels with the chosen visit, so the visits are
    not searched again for it.
    """
    paged = sessions.select("visitor_id", "visit_date", *VISIT_TAGS, page_of(F.col("landing_page")).alias("page"))
    traffic = paged.groupBy("page").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"))
    chosen = first_per_visitor(paid_visits(paged, media), [*latest_first(), F.col("page").asc_nulls_last()])
    credited = attach_lead(chosen, leads, AT_OR_AFTER).groupBy("page").agg(
        F.count("visitor_id").alias("paid_visitors"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(won_realised(), F.lit(1))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )
    return stack_and_total([traffic, credited], ["page"], ["visits", "visitors", "paid_visitors", "leads_count", "purchases_count", "revenue"])
