"""Streaming versions of the reports.

Every stream reads the input folders with the declared schemas, keeps its
progress in a checkpoint below ``root`` (a restart neither loses nor
double-counts rows) and publishes a complete result version per micro-batch.
No watermark is set: late and out-of-order rows are always counted, which
the reports need because an old day's figures can still change.

* Counts per day or per tag (``daily_leads``, ``daily_spend``) are streaming
  aggregations whose state holds one row per group.
* Running distinct visitors (``visits_by_source``, ``organic_daily``) union
  the raw rows with a de-duplicated stream of (group, visitor) pairs; each
  batch adds its row counts and first-seen pairs to the previous totals.
* Attribution (``last_paid_click``, ``campaign_daily``) lands the rows and
  recomputes only the visitors each batch touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.dates import day_label, to_day
from adtrail.functions.rules import PAID_MEDIA, is_organic, is_paid
from adtrail.operators.funnel import stack_and_total
from adtrail.operators.spend import SPEND_TAGS
from adtrail.operators.visits import VISIT_TAGS
from adtrail.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from adtrail.streaming.incremental import IncrementalAttribution, IncrementalCampaignDaily
from adtrail.streaming.versioned import VersionedTable


def read_stream(spark: SparkSession, location: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder, or of a single table file
    (its folder is streamed with a filter on the file name)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", os.path.basename(location.rstrip("/"))).parquet(
            os.path.dirname(location.rstrip("/"))
        )
    return reader.parquet(location)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_daily_leads(spark: SparkSession, leads: DataFrame, root: str) -> DataFrame:
    """Leads, paying leads and revenue per creation day of a lead stream."""
    agg = leads.groupBy(to_day("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
    table = VersionedTable(spark, f"{root}/table")
    _run(agg.writeStream.outputMode("complete").foreachBatch(lambda df, i: table.commit(df, i)), f"{root}/checkpoint")
    return table.latest()


def stream_daily_spend(spark: SparkSession, vk_ads: DataFrame, ya_ads: DataFrame, root: str) -> DataFrame:
    """Spend per platform, day label and exact tags of two spend streams."""
    tagged = vk_ads.select(F.lit("vk").alias("platform"), *vk_ads.columns).unionByName(
        ya_ads.select(F.lit("ya").alias("platform"), *ya_ads.columns)
    )
    agg = tagged.groupBy("platform", day_label("campaign_date").alias("campaign_date"), *SPEND_TAGS).agg(
        F.sum("daily_spent").alias("total_cost")
    )
    table = VersionedTable(spark, f"{root}/table")
    _run(agg.writeStream.outputMode("complete").foreachBatch(lambda df, i: table.commit(df, i)), f"{root}/checkpoint")
    return table.latest()


def _running_distinct(spark: SparkSession, keyed: DataFrame, root: str, rows_name: str, distinct_name: str,
                      rows_need_visitor: bool) -> DataFrame:
    """Running row counts and exact distinct visitors per ``key``.

    ``keyed`` has columns ``key`` and ``visitor_id``.  The de-duplicated
    pair stream keeps one state row per (key, visitor) ever seen, which is
    the least an exact distinct count needs; per batch only new pairs and
    per-key row counts leave the stream.
    """
    rows = keyed.select("key", "visitor_id", F.lit(0).alias("kind"))
    pairs = keyed.select("key", "visitor_id").dropDuplicates(["key", "visitor_id"]).select(
        "key", "visitor_id", F.lit(1).alias("kind")
    )
    both = rows.unionByName(pairs)
    counted = F.col("kind") == 0
    if rows_need_visitor:
        counted = counted & F.col("visitor_id").isNotNull()
    schema = T.StructType(
        [
            T.StructField("key", keyed.schema["key"].dataType),
            T.StructField(rows_name, T.LongType()),
            T.StructField(distinct_name, T.LongType()),
        ]
    )
    table = VersionedTable(spark, f"{root}/table", schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("key").agg(
            F.count(F.when(counted, F.lit(1))).alias(rows_name),
            F.count(F.when((F.col("kind") == 1) & F.col("visitor_id").isNotNull(), F.lit(1))).alias(distinct_name),
        )
        previous = table.latest(before=batch_id)
        table.commit(stack_and_total([previous, delta], ["key"], [rows_name, distinct_name]), batch_id)

    _run(both.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return table.latest()


def stream_visits_by_source(spark: SparkSession, sessions: DataFrame, root: str) -> DataFrame:
    """Running visits and exact distinct visitors per exact source."""
    keyed = sessions.select(F.col("source").alias("key"), "visitor_id")
    result = _running_distinct(spark, keyed, root, "count_all", "count_distinct", rows_need_visitor=True)
    return result.select(F.col("key").alias("source"), "count_all", "count_distinct")


def stream_organic_daily(spark: SparkSession, sessions: DataFrame, root: str) -> DataFrame:
    """Running organic visits and distinct organic visitors per day."""
    keyed = sessions.where(is_organic()).select(to_day("visit_date").alias("key"), "visitor_id")
    result = _running_distinct(spark, keyed, root, "count_organic", "visitors", rows_need_visitor=False)
    return result.select(F.col("key").alias("visit_date"), "count_organic", "visitors")


WIDE_COLUMNS = ["_table"] + [f.name for f in SESSIONS_SCHEMA.fields] + [
    f.name for f in LEADS_SCHEMA.fields if f.name != "visitor_id"
] + [f.name for f in ADS_SCHEMA.fields]


def _tagged(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("_table"), *df.columns)


#: What attribution needs of a visit.
CLICK_SCHEMA = T.StructType([f for f in SESSIONS_SCHEMA.fields if f.name in ("visitor_id", "visit_date", *VISIT_TAGS)])


def _clicks(sessions: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """The paid visits of a stream without pages and contents, as a batch is kept in memory while it is merged."""
    return _tagged(sessions.where(is_paid("medium", media)).select(*CLICK_SCHEMA.names), "sessions")


def _split(batch: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    return batch.where(F.col("_table") == table).select(*[f.name for f in schema.fields])


def stream_last_paid_click(
    spark: SparkSession, sessions: DataFrame, leads: DataFrame, root: str, media: tuple[str, ...] = PAID_MEDIA
) -> DataFrame:
    """Last-paid-click attribution kept current from a visit and a lead
    stream; each batch upserts the rows of the visitors it touches."""
    both = _clicks(sessions, media).unionByName(
        _tagged(leads, "leads"), allowMissingColumns=True
    )
    state = IncrementalAttribution(spark, f"{root}/state", inclusive=False, media=media)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.apply(batch_id, _split(batch, "sessions", CLICK_SCHEMA), _split(batch, "leads", LEADS_SCHEMA))
        batch.unpersist()

    _run(both.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return state.table.latest()


def stream_campaign_daily(
    spark: SparkSession, sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, root: str
) -> DataFrame:
    """The daily campaign table kept current from four streams; earlier
    days are corrected when a newer visit moves a visitor."""
    both = _clicks(sessions)
    for df, name in ((leads, "leads"), (vk_ads, "vk_ads"), (ya_ads, "ya_ads")):
        both = both.unionByName(_tagged(df, name), allowMissingColumns=True)
    state = IncrementalCampaignDaily(spark, f"{root}/state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.apply(
            batch_id,
            _split(batch, "sessions", CLICK_SCHEMA),
            _split(batch, "leads", LEADS_SCHEMA),
            _split(batch, "vk_ads", ADS_SCHEMA),
            _split(batch, "ya_ads", ADS_SCHEMA),
        )
        batch.unpersist()

    _run(both.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return state.table.latest()
