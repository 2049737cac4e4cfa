"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontaminate import benchmark_matches
from tillstar.llm.exact_dedup import exact_duplicates
from tillstar.llm.labels import held_out
from tillstar.llm.language import fit_languages, identify_languages
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.nearest import nearest_neighbours
from tillstar.llm.packing import pack_documents
from tillstar.llm.phrases import collocations
from tillstar.llm.quality_rules import score_quality
from tillstar.llm.repeated_bytes import remove_repeated_bytes
from tillstar.llm.simhash_dedup import simhash_groups
from tillstar.llm.token_alignment import align_tokenizers
from tillstar.llm.token_files import read_token_files, write_token_files
from tillstar.llm.toxicity import score_toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each distinct text; the newest (largest id) wins."""
    return exact_duplicates(_table(spark, sf_dir, "documents"), keep="largest")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in the packed token files, with a checksum of
    its ids. The word tokenizer is read from the folder in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(_table(spark, sf_dir, "documents"), tokenizer, end_id=2, by_word=True)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups: three-word shingles, at most two differing bits."""
    return simhash_groups(_table(spark, sf_dir, "documents"), shingle=3, max_bits=2)


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; good from 0.3 on."""
    scored = score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of up to 8,192 characters with the texts in them."""
    return pack_documents(_table(spark, sf_dir, "documents"), capacity=8192)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    left = remove_repeated_bytes(_table(spark, sf_dir, "documents"), threshold=400)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without runs of lines, of 50 words or more, seen earlier."""
    return drop_repeated_lines(_table(spark, sf_dir, "documents"), min_words=50, removed="removed_chars")


def contaminated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")).drop("doc_key")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; toxic from 0.5 on."""
    scored = score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, sf_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("certainty").alias("score"), "accepted")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far two public tokenizers agree in each document. Both are read from
    the folder in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations(_table(spark, sf_dir, "documents"), least=10, covered=0.5, top=2000)


def neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
