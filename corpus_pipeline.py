"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet in between, so a
failed run loses one stage's work at most.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.decontamination import drop_contaminated
from tickerlake.llm.frames import read_table, stored
from tickerlake.llm.near_duplicates import drop_near_duplicates
from tickerlake.llm.packing import packed_sequences, vocabulary_file
from tickerlake.llm.quality import keep_quality
from tickerlake.llm.repeated_lines import drop_common_lines


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled good."""
    return keep_quality(docs, read_table(spark, sf_dir, "labels"))


def common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents repeat."""
    return drop_common_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packed_sequences(docs, vocabulary_file())


STAGES = [
    ("quality", quality),
    ("common_lines", common_lines),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
