"""Prepares a document table for training: quality, repeated lines, near copies, benchmarks, pieces.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All stages but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.llm.decontamination import find_contamination
from geocurate.llm.line_dedup import remove_repeated_lines
from geocurate.llm.near_duplicates import near_duplicates
from geocurate.llm.pieces import with_round_trip
from geocurate.llm.quality import score_quality
from geocurate.llm.queries import tokenizer_file
from geocurate.llm.storage import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the quality scorer finds good."""
    return score_quality(docs).where("quality_score >= 0.5").drop("quality_score")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts repeated passages out of the texts, and drops documents that were nothing else."""
    cut = remove_repeated_lines(docs)
    shortened = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return shortened.where("removed_lines = 0 or trim(text) != ''").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain passages of the benchmark."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).where("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts as vocabulary pieces."""
    return with_round_trip(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(stored(dropped.select("doc_id"), "dropped").hint("merge"), "doc_id", "left_anti")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
