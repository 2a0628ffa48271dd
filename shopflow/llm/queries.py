"""The corpus operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    decontamination, embedding_dedup, license_scan, line_dedup, packing, passage_dedup, quality, similarity_join,
    token_files, url_filters, warc)
from shopflow.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# A small list in which entries of both verdicts overlap.
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def url_filters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and the verdict of the URL lists on it."""
    judged = url_filters.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document's text or lines state."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def warc_query(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives written from all pages, as read back from them."""
    path = new_work_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path, date="2024-06-01T00:00:00Z")
    return warc.read_archives(spark, path)


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after its repeated three-line passages are cut."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def decontamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items it repeats, as a digest of their sorted ids."""
    judged = decontamination.judge_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items.cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer_path(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def similarity_join_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and near-duplicate component."""
    return similarity_join.link_documents(_table(spark, folder, "documents"))


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's ids, as read back from the token files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer_path(), end_id=1)
    return token_files.read_token_files(spark, path)


def passage_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of fifty words or more that a document shares with an earlier one."""
    return passage_dedup.find_passages(_table(spark, folder, "documents"))


def embedding_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates, its component, and whether it is the one to keep of it."""
    linked = embedding_dedup.link_vectors(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
