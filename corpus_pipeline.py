"""From raw documents to training tokens.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept; ``folder`` holds the source tables as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.llm import bpe_codec, decontamination, line_dedup, quality, simhash_dedup
from market_lake.llm.queries import tokenizer_file
from market_lake.llm.storage import settled
from market_lake.sources.tables import source_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, source_table(spark, folder, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines their source repeats; all documents stay."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs, width=3, distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, source_table(spark, folder, "benchmark"))


def training_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe_codec.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next."""
    docs = source_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
