"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir), works on what the stage before it
kept, and is written as Parquet before the next one reads it. All stages but
the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import benchmark_overlap, jobs, language, mixture, near_copies, shards
from shelfline.llm.staging import saved


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or far from every labelled language."""
    return language.in_known_language(docs, language.train_language_model(docs)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.one_of_each(docs, shingle=4, distance=4).select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_overlap.without_benchmark_text(docs, items, window=10).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws four fifths of the words by the target weights, no document twice."""
    # The documents' own columns travel as one, so that none is replaced.
    rows = jobs.with_domain(docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document")))
    return mixture.mix(rows, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, total_share=0.8, epochs=1).select("document.*")


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard and the slot of each document."""
    return shards.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("language", known_languages),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_text),
    ("mixture", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
