"""Ready-to-run jobs over the tables of a corpus folder, taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.llm.alignment import align_tokenizers
from geocurate.llm.decontamination import find_contamination
from geocurate.llm.languages import label_languages, learn_languages
from geocurate.llm.line_dedup import remove_repeated_lines
from geocurate.llm.near_duplicates import near_duplicates
from geocurate.llm.pieces import with_round_trip
from geocurate.llm.quality import score_quality
from geocurate.llm.simhash import simhash_groups
from geocurate.llm.storage import new_folder
from geocurate.llm.token_counts import count_tokens, lines_with_breaks
from geocurate.llm.url_filter import ALLOW, BLOCK, judge_urls
from geocurate.llm.vector_search import top_inner_products
from geocurate.llm.web_archive import read_archives, write_archives

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; the folder is on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item, and how much of them."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "item_ids",
    )


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and each of its lines."""
    docs = _table(spark, tables_dir, "documents")
    return count_tokens(docs, "doc_id", lines_with_breaks(F.col("text")), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, and whether to keep it."""
    scored = score_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and reads them back: what each record holds and where it lies."""
    folder = new_folder(spark, "web-archive")
    write_archives(_table(spark, tables_dir, "pages"), folder, "page_id", "url", "html")
    records = read_archives(spark, folder)
    stored_digest = F.coalesce(F.sha1("payload"), "digest")
    return records.select(
        F.col("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        stored_digest.alias("payload_digest"),
        "record_type",
        "refers_to",
        "file",
        "frame",
        "frame_offset",
    )


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document as vocabulary pieces and checks that decoding gives its text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_round_trip(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place already has."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, "vec_id", "embedding")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the URL of each page."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = label_languages(docs, learn_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common the links are."""
    docs = _table(spark, tables_dir, "documents")
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))[0]


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in two bits at most."""
    return simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3)
