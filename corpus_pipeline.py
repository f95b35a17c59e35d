"""Turn a table of documents into token sequences for training, in five stages.

Each stage reads what the one before it kept. All but the last return the columns of the documents;
the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bpe import encode
from stratum.llm.frames import written
from stratum.llm.jaccard_join import similar_groups
from stratum.llm.jobs import tokenizer_path
from stratum.llm.key_filter import without
from stratum.llm.line_dedup import dedup_lines
from stratum.llm.mixing import mix_sources, tempered_weights
from stratum.llm.repetition_rules import judge_repetition, measure_repetition

RUN_SLOTS = 64


def without_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return judge_repetition(measure_repetition(docs)).where("kept").select(*docs.columns)


def without_known_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has. ``n_chars`` follows the text; a document stays, even if no line does."""
    rest = dedup_lines(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rest.withColumn("n_chars", F.when(F.col("n_dropped") > 0, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of five-word shingles."""
    groups = similar_groups(docs, words=5, percent=80)
    key = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    copies = written(groups.where("component_id <> doc_id").select(key.alias("doc_id")).distinct(), "near-copies")
    return without(docs, copies, "doc_id").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put documents in an order in which sources follow each other by their tempered shares of the text.

    Each file holds runs of consecutive slots, so that any file, read in order, has the shares too.
    """
    size = F.coalesce(F.length("text"), F.lit(0))
    placed = mix_sources(docs, tempered_weights(docs, size=size), size=size)
    ordered = placed.repartition(F.floor(F.col("mix_slot") / RUN_SLOTS)).sortWithinPartitions("mix_slot", "mix_order")
    return ordered.select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode(docs, tokenizer_path())


STAGES = [
    ("quality rules", without_repetitive),
    ("line dedup", without_known_lines),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
