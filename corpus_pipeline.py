"""Turn raw documents into training shards, stage by stage.

Each stage takes all documents that the one before it kept and returns the
documents table again; the last one adds each document's shard and its place
there.  :func:`run` stores every stage's result before the next one starts, so
a stage never repeats the work of another, and removes what the stage stored on
its way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language_id, mixture, near_dedup, sharding
from ledgerline.sources import materialize, temporary_tables

SHARDS = 8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; those without letters go.

    Where no document is labelled, all with letters stay.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language_id.identify(docs, prototypes).filter(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them, with sources weighing 1, 2 and 3 in turn."""
    return mixture.mix_sources(docs, weights=(1, 2, 3))


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot, which replace columns of these names."""
    return sharding.interleave_shards(docs.drop("shard", "slot"), SHARDS).select("doc.*", "shard", "slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixture", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), name, keep=True)
    return docs
