"""Checks of the raw inputs and of the lead data itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.dates import to_day
from adtrail.functions.rules import PAID_MEDIA, has_payment, won_realised, won_sale
from adtrail.operators.ordering import attach_row


def _counted(df: DataFrame, checks: dict[str, Column], *figures: Column) -> DataFrame:
    """One row: the rows of ``df`` that meet each check, its ``repeated_rows``, and more ``figures``.

    Equal rows are counted first, so the table is read once for everything.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    met = {"repeated_rows": F.col("_n") - 1} | {name: F.when(check, F.col("_n")) for name, check in checks.items()}
    return per_row.agg(*(F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias(name) for name, count in met.items()), *figures)


def _as_rows(table: str, counts: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    lines = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col(check).alias("rows")) for check in checks]
    return counts.select(F.inline(F.array(*lines)))


def input_quality_report(
    sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, media: tuple[str, ...] = PAID_MEDIA
) -> DataFrame:
    """One row per table and check with the number of rows meeting it."""
    missing = lambda *names: {f"null_{name}": F.col(name).isNull() for name in names}
    variant = (~F.col("medium").isin(*media)) & F.lower(F.trim("medium")).isin(*media)
    period = [to_day(F.min("visit_date")).alias("_first"), to_day(F.max("visit_date")).alias("_last")]
    of_sessions = _counted(sessions, missing("visitor_id", "visit_date") | {"medium_variant": variant}, *period)
    known = sessions.where("visitor_id is not null").select("visitor_id").distinct()
    unknown = leads.join(known, "visitor_id", "left_anti").agg(F.count(F.lit(1)).alias("unknown_visitor"))
    parts = [
        _as_rows("sessions", of_sessions, ("null_visitor_id", "null_visit_date", "repeated_rows", "medium_variant")),
        _as_rows("leads", _counted(leads, missing("created_at", "amount")), ("null_created_at", "null_amount", "repeated_rows")),
        _as_rows("leads", unknown, ("unknown_visitor",)),
    ]
    outside = (F.col("campaign_date") < F.col("_first")) | (F.col("campaign_date") > F.col("_last"))
    for name, ads in (("vk_ads", vk_ads), ("ya_ads", ya_ads)):
        dated = attach_row(ads, of_sessions.select("_first", "_last"))
        counts = _counted(dated, missing("utm_campaign") | {"outside_visits": outside})
        parts.append(_as_rows(name, counts, ("repeated_rows", "null_utm_campaign", "outside_visits")))
    return reduce(DataFrame.unionByName, parts)


def tag_case_variants(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Tag values that differ only by case or surrounding spaces.

    Per kind (source, medium, campaign) and folded value (trimmed and
    lower-cased) with two or more raw spellings: the sorted spellings and
    the rows of all three tables carrying them.
    """
    def kinds(df: DataFrame, cols: tuple[str, str, str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    F.struct(F.lit("source").alias("kind"), F.col(cols[0]).alias("raw")),
                    F.struct(F.lit("medium").alias("kind"), F.col(cols[1]).alias("raw")),
                    F.struct(F.lit("campaign").alias("kind"), F.col(cols[2]).alias("raw")),
                )
            ).alias("t")
        ).select("t.kind", "t.raw")

    values = kinds(sessions, ("source", "medium", "campaign"))
    for ads in (vk_ads, ya_ads):
        values = values.unionByName(kinds(ads, ("utm_source", "utm_medium", "utm_campaign")))
    # Count rows per raw value first, so the variant lists hold distinct
    # spellings only, never rows.
    per_raw = values.where(F.col("raw").isNotNull()).groupBy("kind", "raw").agg(F.count(F.lit(1)).alias("_n"))
    folded = per_raw.groupBy("kind", F.lower(F.trim(F.col("raw"))).alias("folded")).agg(
        F.sort_array(F.collect_list("raw")).alias("variants"),
        F.sum("_n").alias("rows"),
    )
    return folded.where(F.size("variants") >= 2).select("kind", "folded", "variants", "rows")


def lead_flags(leads: DataFrame) -> DataFrame:
    """The three purchase flags of every lead row."""
    return leads.select(
        "lead_id",
        "visitor_id",
        won_realised().alias("won_realised"),
        won_sale().alias("won_sale"),
        has_payment().alias("has_payment"),
    )


def lead_status_summary(leads: DataFrame) -> DataFrame:
    """Leads, paying leads, revenue and first and last creation per exact
    (status_id, closing_reason)."""
    return leads.groupBy("status_id", "closing_reason").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("paid"),
        F.sum("amount").alias("revenue"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
