"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables with production
parameters and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import decontamination, infilling, line_rules, manifest, mixing, near_duplicates, personal_data, quality, repeated_passages, secrets, sharding, token_counts, toxicity
from adtrail.llm.texts import word_count

#: Tokens a training sequence holds.
TOKEN_LIMIT = 512
SHARDS = 40


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak label and quality score of every document; no labels are read."""
    return quality.score_quality(documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, by near-equal bytes."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_contamination(documents(spark, data_dir), items, with_text=False)
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mixing.mix_sources(docs, F.col("size"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one."""
    cleaned = repeated_passages.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document."""
    found = secrets.find_secrets(documents(spark, data_dir))
    of = lambda kind_no: F.filter("found", lambda span: span["kind_no"] == kind_no)
    plain = F.filter("found", lambda span: span["kind_no"] < 3)
    return found.select(
        "doc_id",
        *(F.size(of(number)).cast("long").alias(f"n_{secrets.KINDS[number]}") for number in range(3)),
        F.sha2(secrets.listed(plain), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"),
    )


def severity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.SeverityModel:
    """The toxicity model fitted on the labelled ones of ``docs``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("grade")))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of every document's toxic language."""
    docs = documents(spark, data_dir)
    return toxicity.grade_toxicity(docs, severity_model(spark, data_dir, docs))


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and word counts of every document and whether line-first cleaning keeps it."""
    return line_rules.clean_lines(documents(spark, data_dir), with_text=False)


def token_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer, TOKEN_LIMIT)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, with a check that altered documents are noticed.

    Documents whose id has a CRC-32 divisible by 7 are checked with one
    character too many, the others as they are.
    """
    docs, n_chars = documents(spark, data_dir), F.col("n_chars")
    altered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 0
    leaf = lambda chars: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), chars, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf(n_chars).alias("leaf"), F.when(altered, leaf(n_chars + 1)).alias("altered"))
    proven = manifest.add_proofs(leaves)
    siblings = F.array_join(F.transform("proof", lambda step: step["digest"]), "")
    checked = proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.fold(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    made = infilling.fill_in_middle(documents(spark, data_dir))
    rebuilt = infilling.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256")
    )


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    of = lambda kind_no: F.filter("found", lambda span: span["kind_no"] == kind_no)
    plain = F.filter("found", lambda span: span["kind_no"] < 4)
    return found.select(
        "doc_id",
        *(F.size(of(number)).cast("long").alias(f"n_{personal_data.KINDS[number]}") for number in range(4)),
        F.sha2(personal_data.listed(plain), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"),
    )
