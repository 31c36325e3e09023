"""Prepare a training corpus: from all documents to a deduplicated, clean mixture of sources.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps with the
columns of ``docs``. ``run`` writes every stage's result below the session's checkpoint folder and
reads it back, so a stage works on exactly what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import line_dedup, mixing, quality, simhash, winnowing
from starforge.session import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look unlike their language."""
    return quality.good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut multi-line passages that an earlier document has, and drop documents left empty."""
    return line_dedup.without_repeated_chunks(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.one_per_group(docs, shingle=4, distance=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return winnowing.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixing.mixed(docs, mixing.cycled_weights(docs))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; returns the mixed documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
