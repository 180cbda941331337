"""The text operators applied to the tables of a data folder: ``(spark, data_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import (
    alignment, decontaminate, licenses, line_dedup, mixture, packing, quality_model, quality_rules, sharding,
    simhash, suffix_dedup, toxicity,
)
from promolens.llm.common import read_table
from promolens.llm.labels import held_out


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    return quality_rules.score_quality(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and a digest of those items."""
    found = decontaminate.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def domain_of(source):
    """Source groups of the mixture's top level: even source numbers are web crawls, odd ones curated."""
    number = F.regexp_extract(F.coalesce(source, F.lit("")), r"(\d+)$", 1)
    return F.when(number == "", "other").when(F.try_to_number(number, F.lit("999999999")) % 2 == 0, "web").otherwise("curated")


# Target weights of the mixture; languages and sources not listed weigh by their size.
MIXTURE_WEIGHTS = {("web",): 0.6, ("curated",): 0.39, ("other",): 0.01}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed to the target weights, with domain, epoch and n_tokens added."""
    return mixture.mix(docs.withColumn("domain", domain_of(F.col("source"))), weights=MIXTURE_WEIGHTS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to the target weights."""
    return mix_documents(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed token sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), packing.read_vocabulary())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    scores = quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def substring_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that also stand elsewhere."""
    found = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


SHARDS = 24


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one more.

    A document's size counts its UTF-8 bytes and 8 more for its length.
    """
    text, tree = F.coalesce("text", F.lit("")), sharding.even_tree(shards)
    placed = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.grow(tree)).alias("grown_shard"))
    return sharding.number_rows(placed, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut every document, and how usual its overlaps are."""
    found = alignment.align_tokenizers(read_table(spark, data_dir, "documents"), alignment.read_vocabularies())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
