"""Channel journeys, the paths that lead to purchases, and multi-touch attribution.

A journey is a visitor's visits in time order, up to their first won lead
(won by reason 'Успешная продажа' or status 142) when there is one.  A
channel is the visit's source folded to trimmed lower case, so ``VK`` and
``vk`` are one channel.

Ordering visits needs each visitor's visits together, which one shuffle by
visitor does for ordinary visitors.  To keep a visitor with a huge share of all
visits (a crawler cookie) from landing in one task, its consecutive-visit pairs
are formed inside (visitor, hour) groups and the pairs that cross an hour are
formed from one summary row per visitor and hour.

Sources are free text, so there may be many channels.  Their removal effects
are therefore found for all of them at once, by joins over channel pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import days_between, hour_bucket
from adtrail.functions.rules import won_sale
from adtrail.operators.ordering import attach_row
from adtrail.operators.visits import busy_groups, join_per_visitor, of_busy, of_ordinary
from adtrail.plans.attribution import attribution_inclusive
from adtrail.tables import store_table

START = "(start)"
CONVERSION = "(conversion)"
NULL_END = "(null)"
#: Expected journeys still under way at which sums over walks are settled.
UNDER_WAY = 1e-12


def channel(source: str = "source") -> F.Column:
    """Channel of a visit: its source trimmed and lower-cased."""
    return F.coalesce(F.lower(F.trim(F.col(source))), F.lit("(none)"))


def conversions(leads: DataFrame) -> DataFrame:
    """Per visitor: time of the first won lead, won leads and their revenue."""
    won = leads.where(F.coalesce(won_sale(), F.lit(False)) & F.col("created_at").isNotNull())
    return won.groupBy("visitor_id").agg(
        F.min("created_at").alias("converted_at"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("revenue"),
    )


#: The channel of visits without a source.
UNKNOWN = "unknown"
#: Steps of a journey that are joined to text at once.
STEPS_AT_ONCE = 1000


def journey_channel(source: str = "source") -> F.Column:
    """Channel of a visit in journeys: its source trimmed and lower-cased, ``unknown`` without one."""
    return F.coalesce(F.lower(F.trim(F.col(source))), F.lit(UNKNOWN))


def first_sales(leads: DataFrame) -> DataFrame:
    """Per visitor with a sale: ``converted_at`` and ``revenue`` of the first one.

    Leads created at one instant go by lead number, then amount, NULLs last.
    """
    sold = leads.where(F.coalesce(won_sale(), F.lit(False)) & F.col("created_at").isNotNull() & F.col("visitor_id").isNotNull())
    order = F.struct("created_at", F.col("lead_id").isNull().alias("unnumbered"), "lead_id", F.col("amount").isNull().alias("unpaid"), "amount")
    return sold.groupBy("visitor_id").agg(F.min(order).alias("sale")).select(
        "visitor_id", F.col("sale.created_at").alias("converted_at"), F.coalesce("sale.amount", F.lit(0)).alias("revenue")
    )


#: Groups into which visitors are dealt by a hash to find the visits of those with a sale.
BUYER_GROUPS = 2**23


def visits_of_buyers(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The visits of all visitors with a sale, and of the few others who share a group with one.

    Few visitors buy anything, so most visits are dropped where they are read
    and need no shuffle.  Only group numbers are broadcast, at most
    ``BUYER_GROUPS`` of them, however many sales there are.
    """
    group = F.pmod(F.xxhash64("visitor_id"), F.lit(BUYER_GROUPS)).alias("_buyers")
    groups = first_sales(leads).select(group).distinct()
    return sessions.select("*", group).join(F.broadcast(groups), "_buyers", "left_semi").drop("_buyers")


def up_to_sale(sessions: DataFrame, sales: DataFrame, named: F.Column) -> tuple[DataFrame, DataFrame]:
    """Usable visits with their channel up to the visitor's ``converted_at``: those of ordinary and those of busy visitors.

    The first are joined by visitor, and what follows needs no other shuffle.
    """
    visits = sessions.where("visitor_id is not null and visit_date is not null").select("visitor_id", "visit_date", named.alias("channel"))
    groups = busy_groups(visits)
    ordinary = of_ordinary(visits, groups).join(sales, "visitor_id", "left")
    busy = join_per_visitor(of_busy(visits, groups), of_busy(sales, groups), "left")
    until = "converted_at is null or visit_date <= converted_at"
    return ordinary.where(until), busy.where(until)


def journey_steps(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each visitor's journey as steps: visits in a row on one channel are one step.

    A journey ends with the visitor's first sale, at ``converted_at`` (NULL
    without one).
    """
    ordinary, busy = up_to_sale(sessions, first_sales(leads), journey_channel())
    in_order = Window.partitionBy("visitor_id").orderBy("visit_date", "channel")
    begun = ordinary.withColumn("_before", F.lag("channel").over(in_order)).where("_before is null or _before != channel")
    steps = begun.select("visitor_id", F.row_number().over(in_order).cast("long").alias("step"), "channel", "visit_date", "converted_at", "revenue")
    return steps.unionByName(steps_by_hour(busy))


def steps_by_hour(journey: DataFrame) -> DataFrame:
    """The steps of busy visitors.

    Runs of equal channels are found inside (visitor, hour) groups; one row
    per visitor and hour then tells whether its first run goes on from the
    hour before and how many steps came earlier.  A crawler cookie thus
    spreads over as many tasks as it has hours, and repeated visits are merged
    before anything is sorted, so an hour stays small.
    """
    hour = ["visitor_id", "_hour"]
    in_order = Window.partitionBy(*hour).orderBy("visit_date", "channel")
    hourly = journey.distinct().withColumn("_hour", hour_bucket("visit_date")).withColumns({
        "_before": F.lag("channel").over(in_order),
        "_last": F.last("channel").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    runs = hourly.where("_before is null or _before != channel").withColumn("_run", F.row_number().over(in_order))

    by_hour = Window.partitionBy("visitor_id").orderBy("_hour")
    hours = runs.groupBy(*hour).agg(
        F.max(F.when(F.col("_run") == 1, F.col("channel"))).alias("_first"), F.max("_last").alias("_last"), F.count(F.lit(1)).alias("_runs")
    )
    continued = F.coalesce(F.lag("_last").over(by_hour) == F.col("_first"), F.lit(False)).cast("int")
    linked = hours.select(*hour, "_runs", continued.alias("_continued"))
    steps_before = F.coalesce(F.sum(F.col("_runs") - F.col("_continued")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = runs.join(linked.select(*hour, "_continued", steps_before.alias("_steps")), hour).where(F.col("_run") > F.col("_continued"))
    return placed.select(
        "visitor_id", (F.col("_steps") + F.col("_run") - F.col("_continued")).alias("step"), "channel", "visit_date", "converted_at", "revenue"
    )


def channel_journeys(steps: DataFrame) -> DataFrame:
    """The steps of all journeys with whether they ended in a sale and its revenue (0 without one)."""
    converted = F.col("converted_at").isNotNull().alias("converted")
    return steps.select("visitor_id", "step", "channel", "visit_date", converted, F.coalesce("revenue", F.lit(0)).alias("revenue"))


def conversion_paths(steps: DataFrame) -> DataFrame:
    """Every sequence of channels that led to a sale: how often, with what revenue, after how many days.

    A journey's steps are joined to text in pieces, which are then joined in
    order, so no task holds the single steps of a very long journey.
    """
    joined = lambda parts, name: F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda part: part[name]), " > ")
    of_journey = [F.min("visit_date").alias("visit_date"), F.max("converted_at").alias("converted_at"), F.max("revenue").alias("revenue")]
    piece = F.floor((F.col("step") - 1) / STEPS_AT_ONCE).alias("piece")
    pieces = steps.where("converted_at is not null").groupBy("visitor_id", piece).agg(joined(F.struct("step", "channel"), "channel").alias("path"), *of_journey)
    journeys = pieces.groupBy("visitor_id").agg(joined(F.struct("piece", "path"), "path").alias("path"), *of_journey)
    return journeys.groupBy("path").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"), F.avg(days_between("converted_at", "visit_date")).alias("avg_days")
    )


def transitions(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """First-order transition counts between channels over all journeys,
    including ``(start)`` and the absorbing ``(conversion)`` / ``(null)``."""
    ordinary, busy = up_to_sale(sessions, conversions(leads).select("visitor_id", "converted_at"), channel())
    in_order = Window.partitionBy("visitor_id").orderBy("visit_date", "channel")
    moves = ordinary.select(
        F.coalesce(F.lag("channel").over(in_order), F.lit(START)).alias("before"), "channel", F.when(F.lead("channel").over(in_order).isNull(), journey_end()).alias("end")
    ).groupBy("before", "channel", "end").agg(F.count(F.lit(1)).alias("n"))
    pair = lambda start, end: F.struct(F.col(start).alias("from_state"), F.col(end).alias("to_state"))
    pairs = moves.select(F.inline(F.array(pair("before", "channel"), pair("channel", "end"))), "n").where("to_state is not null")
    return pairs.unionByName(transitions_by_hour(busy)).groupBy("from_state", "to_state").agg(F.sum("n").alias("transitions"))


def journey_end() -> F.Column:
    """The state in which a journey ends."""
    return F.when(F.col("converted_at").isNotNull(), F.lit(CONVERSION)).otherwise(F.lit(NULL_END))


def transitions_by_hour(journey: DataFrame) -> DataFrame:
    """Transitions of busy visitors, ``n`` of each: those inside an hour, then those between a visitor's hours."""
    v = journey.withColumn("_hour", hour_bucket("visit_date"))
    order = [F.col("visit_date"), F.col("channel")]
    in_hour = Window.partitionBy("visitor_id", "_hour").orderBy(*order)
    inner = v.select("channel", F.lag("channel").over(in_hour).alias("_prev")).where(F.col("_prev").isNotNull())
    inner_pairs = inner.select(F.col("_prev").alias("from_state"), F.col("channel").alias("to_state"))

    # One row per visitor and hour: its first and last channel.
    first_last = v.groupBy("visitor_id", "_hour").agg(
        F.min(F.struct(*order)).alias("_first"), F.max(F.struct(*order)).alias("_last"),
        F.first("converted_at").alias("converted_at"),
    )
    across = Window.partitionBy("visitor_id").orderBy("_hour")
    hours = first_last.select(
        "visitor_id",
        "converted_at",
        F.col("_first.channel").alias("first_ch"),
        F.col("_last.channel").alias("last_ch"),
        F.lag(F.col("_last.channel")).over(across).alias("prev_last"),
        F.lead(F.col("_hour")).over(across).alias("_next"),
    )
    cross_pairs = hours.select(
        F.coalesce(F.col("prev_last"), F.lit(START)).alias("from_state"), F.col("first_ch").alias("to_state")
    )
    end_pairs = hours.where(F.col("_next").isNull()).select(
        F.col("last_ch").alias("from_state"),
        journey_end().alias("to_state"),
    )
    pairs = inner_pairs.unionByName(cross_pairs).unionByName(end_pairs)
    return pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))


def walk_sums(shares: DataFrame) -> DataFrame:
    """How often a journey that is at ``from_state`` is expected at ``to_state``, now and later.

    ``shares`` gives the share ``value`` of journeys that go from one state to
    the next.  The sums double the number of steps they cover in each round,
    until hardly any journey is still under way.
    """
    spark = shares.sparkSession
    at_once = shares.select("from_state", F.col("from_state").alias("to_state"), F.lit(1.0).alias("value"), F.lit(True).alias("summed")).distinct()
    steps = shares.where(~F.col("to_state").isin(CONVERSION, NULL_END)).withColumn("summed", F.lit(False))
    walks = store_table(spark, at_once.unionByName(steps), "journey-walks")
    while True:
        sums, latest = walks.where("summed"), walks.where("not summed")
        if (latest.agg(F.sum("value")).first()[0] or 0) < UNDER_WAY:
            return sums.drop("summed")
        onward = latest.select(F.col("from_state").alias("to_state"), F.col("to_state").alias("next"), F.col("value").alias("share"))
        longer = walks.join(onward, "to_state").select("from_state", F.col("next").alias("to_state"), (F.col("value") * F.col("share")).alias("value"), "summed")
        added = sums.unionByName(longer).groupBy("from_state", "to_state", "summed").agg(F.sum("value").alias("value"))
        walks = store_table(spark, added, "journey-walks")


def removal_effects(counts: DataFrame) -> DataFrame:
    """Share of conversions lost per ``channel`` if every visit to it ended the journey.

    These are the conversions of journeys that pass the channel: the chance to
    get there from the start, times the chance to convert from there.  Staying
    on a channel changes neither, so those transitions are left out.
    """
    moves = counts.where("from_state != to_state")
    leaving = moves.groupBy("from_state").agg(F.sum("transitions").alias("leaving"))
    shares = moves.join(leaving, "from_state").select("from_state", "to_state", (F.col("transitions") / F.col("leaving")).alias("value"))
    shares = store_table(counts.sparkSession, shares, "journey-shares")
    walks = walk_sums(shares)
    converting = shares.where(F.col("to_state") == CONVERSION).select(F.col("from_state").alias("to_state"), F.col("value").alias("converting"))
    chances = walks.join(converting, "to_state", "left").groupBy(F.col("from_state").alias("channel")).agg(
        F.coalesce(F.sum(F.col("value") * F.col("converting")), F.lit(0.0)).alias("chance"),
        F.max(F.when(F.col("to_state") == F.col("from_state"), F.col("value"))).alias("returns"),
    )
    passes = walks.where(F.col("from_state") == START).select(F.col("to_state").alias("channel"), F.col("value").alias("passes"))
    base = chances.where(F.col("channel") == START).select(F.col("chance").alias("base"))
    lost = F.col("passes") / F.col("returns") * F.col("chance")
    effect = F.when(F.col("base") > 0, F.least(lost / F.col("base"), F.lit(1.0))).otherwise(0.0)
    return attach_row(chances.where(F.col("channel") != START).join(passes, "channel"), base).select("channel", effect.alias("removal_effect"))


def markov_channel_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Credit conversions and their revenue to channels in proportion to
    each channel's removal effect in the journeys' Markov chain.

    Columns: channel, visits (journey visits), removal_effect (share of
    conversion probability lost without the channel), credited_conversions
    and credited_revenue (totals split by normalised removal effects).
    """
    counts = store_table(sessions.sparkSession, transitions(sessions, leads), "journey-transitions")
    effects = store_table(sessions.sparkSession, removal_effects(counts), "removal-effects")
    # Each visit is entered once, from the visit before or from the start.
    visits = counts.groupBy(F.col("to_state").alias("channel")).agg(F.sum("transitions").alias("visits"))
    won = conversions(leads).agg(F.sum("purchases").alias("won"), F.sum("revenue").alias("revenue"))
    total = effects.agg(F.sum("removal_effect").alias("total"))
    share = F.when(F.col("total") > 0, F.col("removal_effect") / F.col("total")).otherwise(0.0)
    return attach_row(attach_row(effects.join(visits, "channel"), won), total).select(
        "channel",
        "visits",
        "removal_effect",
        (share * F.coalesce("won", F.lit(0))).alias("credited_conversions"),
        (share * F.coalesce("revenue", F.lit(0))).alias("credited_revenue"),
    )


def journey_channels(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per visitor and channel touched up to their attributed lead
    (over all visits when there is none), with an even ``share`` of the lead's amount.

    Ordinary visitors are shuffled once for all steps, busy ones spread over several tasks.
    """
    known = sessions.where("visitor_id is not null")
    groups = busy_groups(known)

    def shares(part: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        attributed = attribution_inclusive(part, leads).select("visitor_id", F.col("created_at").alias("_until"), F.coalesce(F.col("amount"), F.lit(0)).alias("revenue"))
        touched = join(part.select("visitor_id", "visit_date", channel().alias("channel")), attributed).where("_until is null or visit_date <= _until")
        per_channel = touched.groupBy("visitor_id", "channel").agg(F.max("revenue").alias("revenue"))
        return per_channel.withColumn("share", F.col("revenue") / F.count(F.lit(1)).over(Window.partitionBy("visitor_id")))

    return shares(of_ordinary(known, groups), lambda visits, visitors: visits.join(visitors, "visitor_id")).unionByName(shares(of_busy(known, groups), join_per_visitor))


def shapley_channel_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Total each channel's Shapley value over all journeys.

    A coalition of channels is worth the attributed revenue of the journeys
    that use no other channel.  A journey thus adds its revenue once all its
    channels are present, whichever comes last, so its channels have equal
    Shapley values: an even share of the revenue each.  Columns: channel,
    journeys (containing it), credited_revenue, share of all credited revenue.
    """
    shares = journey_channels(sessions, leads)
    out = shares.groupBy("channel").agg(F.count(F.lit(1)).alias("journeys"), F.sum("share").alias("credited_revenue"))
    total = F.sum("credited_revenue").over(Window.partitionBy())  # over one row per channel
    return out.withColumn("share", F.when(total > 0, F.col("credited_revenue") / total))
