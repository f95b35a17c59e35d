"""Each operator applied to the tables of a folder: ``documents``, ``labels``, ``pages``, ``embeddings``.

The tokenizer's folder is a parameter and defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (
    bpe, fill_in_middle, jaccard_join, line_dedup, mixing, personal_data, quality_classifier, repetition_rules,
    secret_scan, token_alignment, token_counts, topk_search, url_filter,
)

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The path of a tokenizer, the byte-level one by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, scanned once for each distinct content."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by its looks."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from labelled ones."""
    return quality_classifier.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all embeddings for every fiftieth one."""
    return topk_search.nearest_report(_table(spark, folder, "embeddings"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that earlier documents have."""
    return line_dedup.line_report(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document and the text that they decode to, as digests."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_path(tokenizers))


def repetition(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document repeats itself, and whether it is kept."""
    return repetition_rules.repetition_report(_table(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of each document."""
    return token_counts.token_report(_table(spark, folder, "documents"), tokenizer_path(tokenizers))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document when sources are interleaved by weight."""
    return mixing.mixing_report(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by sharing at least 90 % of their three-word shingles."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    paths = tokenizer_path(tokenizers), tokenizer_path(tokenizers, PIECE_TOKENIZER)
    return token_alignment.alignment_report(_table(spark, folder, "documents"), *paths)


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged to train filling in the middle."""
    return fill_in_middle.middle_report(_table(spark, folder, "documents"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.personal_report(_table(spark, folder, "documents"))
