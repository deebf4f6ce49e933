"""The text jobs as functions of (spark, folder), each over a whole table of the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.llm import (archives, credentials, decontaminate, fingerprints, near_copies, packing, quality, repeats, search,
                         shards, token_counts, toxicity, whitening)
from pinloom.llm.work import table


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), token_counts.default_vocabulary())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of equal counts, equal texts together."""
    placed = shards.shard_documents(table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, folder, "documents")).drop("marks")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return archives.round_trip(table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    return repeats.cut_repeats(table(spark, folder, "documents")).drop("kept_text")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.near_copies(table(spark, folder, "documents"))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it holds."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return credentials.secret_report(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by rules that are trusted as far as they agree."""
    return quality.score_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def search_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
