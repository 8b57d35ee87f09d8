"""Predictive and allocation models over the attributed data.

``lead_purchase_model`` scores leads with a gradient-boosted tree model from
Spark ML: features are built with joins and aggregations over each lead's
visit history, training and scoring run as distributed Spark jobs, and the
fitted pipeline is saved with its feature definition.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.dates import hour_bucket
from adtrail.functions.rules import PAID_MEDIA, is_organic, is_paid, won_sale
from adtrail.operators.visits import VISIT_TAGS, busy_groups, of_busy, of_ordinary
from adtrail.tables import store_table

log = logging.getLogger(__name__)

# Partitions of the lead model's training rows.
TRAIN_PARTITIONS = 8

# Seconds in an hour and a day, for the time features.
HOUR = 3600.0
DAY = 86400.0

LEAD_FEATURES = (
    "visits",
    "paid_visits",
    "organic_visits",
    "sources",
    "campaigns",
    "hours_since_last_visit",
    "days_since_first_visit",
    "last_visit_paid",
    "last_visit_cpc",
    "last_visit_tg",
    "has_visits",
)

FEATURE_DEFINITION = {
    "visits": "visitor's visit rows with visit_date <= created_at",
    "paid_visits": "those with a paid medium",
    "organic_visits": "those with medium 'organic'",
    "sources": "distinct sources among them",
    "campaigns": "distinct campaigns among them",
    "hours_since_last_visit": "hours from the latest such visit to the lead (-1 without visits)",
    "days_since_first_visit": "days from the earliest such visit to the lead (-1 without visits)",
    "last_visit_paid": "1 if the latest such visit is paid",
    "last_visit_cpc": "1 if the latest such visit has medium cpc",
    "last_visit_tg": "1 if the latest such visit has medium tg",
    "has_visits": "1 if there is such a visit",
}


def _seconds(ts) -> F.Column:
    """Zone-free seconds since 1970 of a TIMESTAMP_NTZ column."""
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("double") * F.lit(DAY)
        + F.hour(ts) * 3600.0
        + F.minute(ts) * 60.0
        + F.second(ts)
    )


def visits_of_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The usable visits of visitors who left a lead, and those of busy visitors.

    Few visitors leave one, so the steps that follow handle few visits.
    """
    visits = sessions.where("visitor_id is not null and visit_date is not null").select("visitor_id", "visit_date", *VISIT_TAGS)
    groups = busy_groups(visits)
    return of_ordinary(visits, groups).join(leads.select("visitor_id"), "visitor_id", "left_semi").unionByName(of_busy(visits, groups))


def lead_features(sessions: DataFrame, leads: DataFrame, media: tuple[str, ...] = PAID_MEDIA) -> DataFrame:
    """One row per distinct lead (lead_id, visitor_id, created_at) with its
    features and ``label`` (won by reason 'Успешная продажа' or status 142;
    a repeated lead is won if any of its rows is).

    Features are running totals over the visitor's visits up to the lead,
    taken over one time-ordered stream of visits, first-seen source and
    campaign markers, and leads, so no lead is ever paired with every visit.
    Totals run inside (visitor, hour) groups; the offset of an hour is the
    sum over the visitor's earlier hours, taken over one row per visitor and
    hour.  A visitor with a huge share of all visits therefore spreads over
    many tasks.
    """
    lead_rows = leads.groupBy("lead_id", "visitor_id", "created_at").agg(
        F.max(F.coalesce(won_sale(), F.lit(False)).cast("int")).alias("label")
    )
    visits = store_table(sessions.sparkSession, visits_of_leads(sessions, leads), "lead_visits")
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("string")

    def markers(tag: str, flag: str) -> DataFrame:
        first = visits.where(F.col(tag).isNotNull()).groupBy("visitor_id", tag).agg(F.min("visit_date").alias("ts"))
        cols = {"v": zero, "paid": zero, "organic": zero, "src_new": zero, "camp_new": zero}
        cols[flag] = F.lit(1).cast("long")
        return first.select("visitor_id", "ts", F.lit(0).alias("kind"), *[c.alias(n) for n, c in cols.items()],
                            none.alias("medium"), none.alias("lead_id"))

    events = (
        visits.select(
            "visitor_id",
            F.col("visit_date").alias("ts"),
            F.lit(0).alias("kind"),
            F.lit(1).cast("long").alias("v"),
            F.coalesce(is_paid("medium", media), F.lit(False)).cast("long").alias("paid"),
            F.coalesce(is_organic(), F.lit(False)).cast("long").alias("organic"),
            zero.alias("src_new"),
            zero.alias("camp_new"),
            F.col("medium"),
            none.alias("lead_id"),
        )
        .unionByName(markers("source", "src_new"))
        .unionByName(markers("campaign", "camp_new"))
        .unionByName(
            lead_rows.where(F.col("created_at").isNotNull()).select(
                "visitor_id", F.col("created_at").alias("ts"), F.lit(1).alias("kind"),
                zero.alias("v"), zero.alias("paid"), zero.alias("organic"), zero.alias("src_new"),
                zero.alias("camp_new"), none.alias("medium"), "lead_id",
            )
        )
        .withColumn("_hour", hour_bucket("ts"))
    )
    sums = ("v", "paid", "organic", "src_new", "camp_new")
    last_visit = F.when(F.col("v") == 1, F.struct(F.col("ts"), F.col("medium")))
    first_visit = F.when(F.col("v") == 1, F.col("ts"))
    # Visits at the lead's instant count: visits (kind 0) sort before leads.
    running = Window.partitionBy("visitor_id", "_hour").orderBy("ts", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_hour = events.select(
        "visitor_id", "_hour", "kind", "lead_id", "ts",
        *[F.sum(c).over(running).alias(c) for c in sums],
        F.max(last_visit).over(running).alias("_last"),
        F.min(first_visit).over(running).alias("_first"),
    ).where(F.col("kind") == 1)
    per_hour = events.groupBy("visitor_id", "_hour").agg(
        *[F.sum(c).alias(c) for c in sums], F.max(last_visit).alias("_last"), F.min(first_visit).alias("_first")
    )
    earlier = Window.partitionBy("visitor_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        F.col("visitor_id").alias("_vid"), F.col("_hour").alias("_h"),
        *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"_o_{c}") for c in sums],
        F.max("_last").over(earlier).alias("_o_last"),
        F.min("_first").over(earlier).alias("_o_first"),
    )
    at_lead = in_hour.join(
        offsets, (in_hour["visitor_id"] == offsets["_vid"]) & (in_hour["_hour"] == offsets["_h"]), "inner"
    ).select(
        F.col("lead_id").alias("_lead"), F.col("visitor_id").alias("_lv"), F.col("ts").alias("_at"),
        *[(F.col(c) + F.col(f"_o_{c}")).alias(c) for c in sums],
        F.greatest(F.col("_last"), F.col("_o_last")).alias("_last"),
        F.least(F.col("_first"), F.col("_o_first")).alias("_first"),
    )
    cond = (
        (lead_rows["lead_id"] == at_lead["_lead"])
        & (lead_rows["visitor_id"] == at_lead["_lv"])
        & (lead_rows["created_at"] == at_lead["_at"])
    )
    full = lead_rows.join(at_lead, cond, "left")
    at = F.col("created_at")
    last_medium = F.col("_last.medium")
    visited = F.coalesce(F.col("v"), zero) > 0
    return full.select(
        "lead_id",
        "visitor_id",
        "created_at",
        "label",
        F.coalesce(F.col("v"), zero).cast("double").alias("visits"),
        F.coalesce(F.col("paid"), zero).cast("double").alias("paid_visits"),
        F.coalesce(F.col("organic"), zero).cast("double").alias("organic_visits"),
        F.coalesce(F.col("src_new"), zero).cast("double").alias("sources"),
        F.coalesce(F.col("camp_new"), zero).cast("double").alias("campaigns"),
        F.when(visited, (_seconds(at) - _seconds(F.col("_last.ts"))) / F.lit(HOUR)).otherwise(F.lit(-1.0)).alias(
            "hours_since_last_visit"
        ),
        F.when(visited, (_seconds(at) - _seconds(F.col("_first"))) / F.lit(DAY)).otherwise(F.lit(-1.0)).alias(
            "days_since_first_visit"
        ),
        F.when(visited, F.coalesce(is_paid(last_medium, media), F.lit(False)).cast("double")).otherwise(0.0).alias(
            "last_visit_paid"
        ),
        F.when(visited, F.coalesce((last_medium == "cpc"), F.lit(False)).cast("double")).otherwise(0.0).alias(
            "last_visit_cpc"
        ),
        F.when(visited, F.coalesce((last_medium == "tg"), F.lit(False)).cast("double")).otherwise(0.0).alias(
            "last_visit_tg"
        ),
        visited.cast("double").alias("has_visits"),
    )


def held_out(lead_id: str = "lead_id") -> F.Column:
    """Leads kept out of training and scored: lead numbers ending in 0."""
    return F.col(lead_id).endswith("0")


def fit_lead_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit feature assembly and a gradient-boosted tree classifier."""
    assembler = VectorAssembler(inputCols=list(LEAD_FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train.withColumn("label", F.col("label").cast("double")))


def lead_purchase_model(
    spark: SparkSession, sessions: DataFrame, leads: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Train on leads whose number does not end in 0, score those that do:
    one row per distinct held-out lead_id with ``p_purchase``.

    When ``model_path`` is given (a folder that does not exist yet), the
    fitted pipeline, its feature definition and the held-out area under the
    ROC curve are saved there.
    """
    feats = lead_features(sessions, leads).persist()
    # Every boosting round runs several jobs over the training rows, and its
    # split candidates depend on their partitions, so these are fixed.
    model = fit_lead_model(feats.where(~held_out()).repartition(TRAIN_PARTITIONS, "lead_id"))
    scored = model.transform(feats.where(held_out())).select(
        "lead_id", "label", vector_to_array("probability")[1].alias("p")
    )
    per_lead = scored.groupBy("lead_id").agg(F.max("p").alias("p_purchase"), F.max("label").alias("label")).persist()
    if model_path:
        auc = None
        if per_lead.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(rawPredictionCol="p_purchase", labelCol="label").evaluate(
                per_lead.withColumn("label", F.col("label").cast("double"))
            )
        log.info("lead purchase model: held-out area under ROC %s", auc)
        model.write().save(f"{model_path}/pipeline")
        spark.createDataFrame(
            [(json.dumps(FEATURE_DEFINITION, ensure_ascii=False), json.dumps(list(LEAD_FEATURES)), auc)],
            "feature_definition string, feature_order string, held_out_auc double",
        ).coalesce(1).write.mode("errorifexists").json(f"{model_path}/meta")
    feats.unpersist()
    return per_lead.select("lead_id", F.col("p_purchase").cast("double").alias("p_purchase"))
