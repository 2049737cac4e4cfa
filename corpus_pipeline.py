"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written to the
session's shared storage in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontaminate import drop_contaminated
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.packing import pack_documents
from tillstar.llm.quality_rules import keep_good
from tillstar.llm.simhash_dedup import drop_near_duplicates
from tillstar.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.3)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those with nothing else go."""
    removed = "removed_chars"
    while removed in docs.columns:
        removed += "_"
    cut = drop_repeated_lines(docs, min_words=50, removed=removed)
    changed = F.col(removed) > 0
    left = cut.where(~changed | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining texts, packed into sequences of up to 8,192 characters."""
    return pack_documents(docs, capacity=8192)


STAGES = [
    ("quality", good_documents),
    ("line dedup", fresh_lines),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
