"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, data_dir)`` over the documents the stage
before it kept. ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.llm import decontaminate, jobs, packing, quality_rules, simhash
from promolens.llm.common import read_table, stored

Documents = DataFrame


def filter_quality(spark: SparkSession, docs: Documents, data_dir: str) -> Documents:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: Documents, data_dir: str) -> Documents:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_representatives(docs)


def drop_benchmark_text(spark: SparkSession, docs: Documents, data_dir: str) -> Documents:
    """Drop documents that hold text of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: Documents, data_dir: str) -> Documents:
    """Take and repeat documents so that sources meet their target weights."""
    return jobs.mix_documents(docs).select(*docs.columns)


def write_sequences(spark: SparkSession, docs: Documents, data_dir: str) -> DataFrame:
    """Tokenise and pack the mixture into training sequences."""
    return packing.pack_documents(docs, packing.read_vocabulary())


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("packed sequences", write_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
