"""The operators applied to a folder of stored tables, one job per function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import alignment, context_tree, decontaminate, html_text, language, mixing, neighbours, sharding, simhash, warc
from churnlens.session import shared_dir

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, set aside from training to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into shards whose row counts differ by one at most."""
    placed = sharding.shard_assignment(table(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that saw three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model).withColumn("held_out", held_out())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as web archive records in seekable bundles, and report each record as read back."""
    archive = shared_dir(spark, "warc")
    return warc.read_archives(warc.write_archives(table(spark, folder, "pages"), archive), archive)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that each source weighs as the square root of its size, in random order."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most, step by step."""
    return simhash.simhash_groups(table(spark, folder, "documents"), width=3, max_bits=2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, whole or rearranged, with the items they hold."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    ``tokenizers`` is the folder that holds both, by default that of the environment variable TOKENIZER_DIR.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.alignment_figures(table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of four fifths of them."""
    docs = table(spark, folder, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return context_tree.score_texts(docs, ~apart).withColumn("held_out", apart)
