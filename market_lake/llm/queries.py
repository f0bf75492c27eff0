"""The corpus jobs over a folder of source tables.

Each takes ``(spark, folder)`` and returns a DataFrame. The folder holds
``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark`` as
``<name>.parquet``. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import source_table
from . import bpe_codec, decontamination, line_dedup, page_text, quality, simhash_dedup, token_alignment, token_counts, token_store, url_rules, vector_dedup
from .storage import settled


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file, read once by the session's own process."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    encoded = bpe_codec.encode_documents(source_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return bpe_codec.token_digests(encoded)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in a new token store."""
    path = new_run_dir(spark, "token-store")
    token_store.write_tokens(source_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(source_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    alignment = token_alignment.TokenAlignment(tokenizer_file("byte_bpe_50k.json"), model)
    aligned = alignment.align_documents(source_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.encode("groups", "UTF-8"), 256)).otherwise("")
    aligned = settled(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "aligned-tokens")
    scored = alignment.score_links(aligned, alignment.count_links(aligned))
    # Each group ends with one link.
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash_dedup.group_documents(source_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines its source repeats."""
    cleaned = line_dedup.drop_boilerplate_lines(source_table(spark, folder, "documents"), dropped_col="dropped_lines")
    return cleaned.select("doc_id", "source", "text", "dropped_lines")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a verdict at 0.7."""
    docs, labels = source_table(spark, folder, "documents"), source_table(spark, folder, "labels")
    scored = quality.score_documents(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    docs, benchmark = source_table(spark, folder, "documents"), source_table(spark, folder, "benchmark")
    return decontamination.find_benchmark_items(docs, benchmark)


#: Host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_rules.judge_urls(source_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return vector_dedup.group_vectors(source_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(source_table(spark, folder, "pages"))
