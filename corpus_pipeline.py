"""Prepare a training corpus: five stages over the ``documents`` table.

Toxic documents go, then near duplicates, then documents that hold benchmark
passages; what is left is mixed to the sources' target weights and packed
into shards.  Every stage is written as Parquet and read again as the next
one's input, so each can be repeated by itself.

Missing texts count as empty ones and a missing source as a source of its own.
Of rows that repeat an id one is left after the second stage; rows without an
id all stay there.  An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import decontamination, jobs, mixing, near_duplicates, sharding, toxicity
from adtrail.llm.texts import packed, unpacked, word_count
from adtrail.tables import store_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the documents graded above clean.

    The severity model is fitted on the labelled documents among ``docs``.
    """
    model = jobs.severity_model(spark, sf_dir, docs)
    judged = packed(docs, judged=toxicity.severity(F.col("text"), model))
    return unpacked(judged.filter("not judged.toxic"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those of which benchmark passages cover a twentieth or more.

    Long passages are cut out of the others, whose ``n_chars`` follows.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = packed(docs, found=decontamination.matches(F.col("text"), items))
    text = F.col("found.clean_text")
    n_chars = F.when(text.eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(F.length(text))
    cleaned = found.filter(~decontamination.is_contaminated("found")).select("row", text.alias("text"), n_chars.cast(docs.schema["n_chars"].dataType).alias("n_chars"))
    return unpacked(cleaned, docs, "text", "n_chars").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document of ``docs`` as often as the mix takes it: not at all, once or twice."""
    rows = packed(docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count(F.col("text")))
    mix = mixing.mix_sources(rows, F.col("size"))
    return unpacked(mix.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))), docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with the shard and the slot each row is stored in."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the sharded corpus."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_table(spark, stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
