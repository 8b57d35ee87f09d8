"""Last-paid-click attribution maintained batch by batch.

The stored attribution is the state: it has each visitor's latest paid visit.
A batch is merged into it visitor by visitor.  The latest of the stored visit
and the batch's own is the latest over all rows received so far, so old
visits are never read again.  Leads are different: a newer visit can make
another lead the right one.  They are few and are kept.

Visitors are dealt into groups by a hash.  Only the groups that a batch
touches are merged; the rows of the others are carried over without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.rules import PAID_MEDIA
from adtrail.operators.funnel import daily_funnel
from adtrail.operators.spend import daily_spend_union
from adtrail.operators.visits import VISIT_TAGS, VISITOR_GROUPS, last_paid_visits
from adtrail.plans.attribution import last_paid_click
from adtrail.plans.campaigns import join_daily_spend
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA
from adtrail.streaming.versioned import AttemptFolders, VersionedTable

ATTRIBUTION_DDL = (
    "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, "
    "utm_campaign string, lead_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id bigint"
)


def _visitor_group() -> Column:
    """One of the groups into which visitors are dealt by a hash; even a list of them all is small enough to be sent to every task.

    It is never NULL, also without a visitor.  Spark would filter on a nullable one, and the two uses of a batch's visits
    could then not share one scan and shuffle.
    """
    return F.xxhash64("visitor_id").bitwiseAND(F.lit(VISITOR_GROUPS - 1))


class Landing:
    """Leads and spend received so far, one attempt folder per table and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, table: str) -> AttemptFolders:
        return AttemptFolders(self.spark, f"{self.root}/{table}")

    def write(self, table: str, df: DataFrame, batch_id: int) -> str:
        """Land the rows of one batch and return their folder."""
        return self._folders(table).write(df, batch_id)

    def history(self, table: str, schema, up_to: int) -> DataFrame:
        """Every landed row of ``table`` from batches up to ``up_to``."""
        paths = [p for b, p in sorted(self._folders(table).complete().items()) if b <= up_to]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*[f.name for f in schema.fields])


class IncrementalAttribution:
    """Keeps the attribution table current under ``root``.

    ``inclusive`` picks the lead rule: at or after the visit (the daily
    reports) or strictly after it (the analysts' attribution table).
    ``keep`` is how many of its own table versions a running instance leaves
    in place, see :class:`VersionedTable`.
    """

    def __init__(
        self, spark: SparkSession, root: str, inclusive: bool = False, media: tuple[str, ...] = PAID_MEDIA, keep: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inclusive = inclusive
        self.media = media
        self.landing = Landing(spark, f"{self.root}/landing")
        self.table = VersionedTable(spark, f"{self.root}/attribution", spark.createDataFrame([], ATTRIBUTION_DDL).schema, keep)

    def processed(self) -> list[int]:
        """Batch ids whose result is published."""
        return self.table.versions()

    def apply(self, batch_id: int, sessions: DataFrame, leads: DataFrame) -> DataFrame:
        """Merge one batch and publish the attribution over all batches so far."""
        landed = self.spark.read.schema(LEADS_SCHEMA).parquet(self.landing.write("leads", leads, batch_id))
        return self.table.commit(self.merged(batch_id, sessions, landed), batch_id)

    def merged(self, batch_id: int, sessions: DataFrame, leads: DataFrame) -> DataFrame:
        """The stored attribution with one batch merged into it; ``leads`` are the batch's landed ones."""
        all_leads = self.landing.history("leads", LEADS_SCHEMA, batch_id)
        if self.table.latest_version(before=batch_id) is None:
            # Nothing is stored, so there are no visitors to tell apart.
            return last_paid_click(sessions, all_leads, inclusive=self.inclusive, media=self.media)
        previous = self.table.latest(before=batch_id)
        new_visits = last_paid_visits(sessions, self.media)
        visitors = new_visits.select("visitor_id").unionByName(leads.select("visitor_id"))
        touched = visitors.select(_visitor_group().alias("_group")).distinct()

        def by_group(df: DataFrame, how: str) -> DataFrame:
            return df.withColumn("_group", _visitor_group()).join(F.broadcast(touched), "_group", how).drop("_group")

        known_visits = by_group(previous, "left_semi").select(
            "visitor_id", "visit_date", *(F.col(f"utm_{tag}").alias(tag) for tag in VISIT_TAGS)
        )
        leads_of_groups = by_group(all_leads, "left_semi")
        attributed = last_paid_click(known_visits.unionByName(new_visits), leads_of_groups, inclusive=self.inclusive, media=self.media)
        return by_group(previous, "left_anti").unionByName(attributed)

    def run(self, batches: Iterable[tuple[int, DataFrame, DataFrame]]) -> DataFrame | None:
        """Apply batches in order, skipping those already published, so a
        restarted run neither repeats nor skips a batch."""
        done = set(self.processed())
        for batch_id, sessions, leads in batches:
            if batch_id in done:
                continue
            self.apply(batch_id, sessions, leads)
        return self.table.latest()


def in_batches(frames: list[DataFrame], batches: int) -> Iterator[tuple[int, ...]]:
    """Cut stored tables into ``batches`` numbered batches, to build up a state from them in bounded steps.

    A row's batch is a hash of all its values, so the batches are of like size
    and each row is in exactly one, whatever its date.
    """
    for number in range(batches):
        yield number, *(df.where(F.pmod(F.xxhash64(*df.columns), F.lit(batches)) == number) for df in frames)


class IncrementalCampaignDaily:
    """Keeps the daily campaign table current under ``root``.

    The inclusive attribution is maintained incrementally; the funnel and
    the merged daily spend are small aggregates rebuilt from it and from the
    landed spend, and the report is published as a new complete version.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attribution = IncrementalAttribution(spark, f"{self.root}/state", inclusive=True, keep=keep)
        self.landing = Landing(spark, f"{self.root}/spend")
        self.table = VersionedTable(spark, f"{self.root}/report", keep=keep)

    def apply(
        self, batch_id: int, sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame
    ) -> DataFrame:
        self.landing.write("vk_ads", vk_ads, batch_id)
        self.landing.write("ya_ads", ya_ads, batch_id)
        attributed = self.attribution.apply(batch_id, sessions, leads)
        ads = [self.landing.history(t, ADS_SCHEMA, batch_id) for t in ("vk_ads", "ya_ads")]
        report = join_daily_spend(daily_funnel(attributed), daily_spend_union(ads))
        return self.table.commit(report, batch_id)

    def run(self, batches: Iterable[tuple[int, DataFrame, DataFrame, DataFrame, DataFrame]]) -> DataFrame | None:
        done = set(self.table.versions())
        for batch_id, *frames in batches:
            if batch_id in done:
                continue
            self.apply(batch_id, *frames)
        return self.table.latest()
