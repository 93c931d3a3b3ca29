"""Turn raw documents into a shuffled training mix.

Texts in no known language go, one document of each group of near-duplicates
stays, documents that hold benchmark items go, sources are brought to their
target weights, and the result is shuffled into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import decontaminate, language, mixing, sharding, simhash
from churnlens.llm.jobs import SHARDS, table
from churnlens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents near a language that the labelled ones teach."""
    return language.keep_identified(docs, language.fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, width=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs as the square root of its size."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(*docs.columns)


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document of the mix a shard and a slot in it."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
