"""Ready jobs: each applies one text operator to the tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm import align, bpe, decontaminate, html, kd_sharding, line_dedup, mixing, quality_model, quality_rules, secrets, simhash, toxicity

SHARDS = 24
BASE_SECRETS = ("assign", "access", "hex")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file, the word tokenizer's by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(spark, table(spark, root, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its main text and that text's length."""
    return html.extract_main_text(spark, table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score."""
    return toxicity.toxicity(spark, table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words it shares with benchmark items in passages."""
    hits = decontaminate.benchmark_hits(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the places of secrets in its text."""
    found = secrets.find_secrets(spark, table(spark, root, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_SECRETS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard, of nearly equal bytes, and its place there."""
    shards = kd_sharding.split_evenly(spark, table(spark, root, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score."""
    return quality_model.quality(spark, table(spark, root, "documents"), table(spark, root, "labels"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the counts behind the quality rules, and whether it passes."""
    return quality_rules.apply_rules(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document with digests of its tokens and of the text decoded from them."""
    return bpe.round_trips(table(spark, root, "documents"), tokenizer_path())


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with later copies of passages deleted from its text."""
    return line_dedup.drop_repeated_lines(spark, table(spark, root, "documents")).select("doc_id", "text", "lines_dropped")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    mix = mixing.mix_sources(spark, table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how the tokens of a byte-level and a sentence-piece tokenizer match."""
    docs = align.align_tokens(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return align.weigh_links(spark, docs.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
