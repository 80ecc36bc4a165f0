"""The corpus pipeline: from raw documents to token-id shards of a clean, mixed training set.

Each stage is a function of ``(spark, docs, data_dir)``.  ``run`` writes what a
stage returns as Parquet in the shared work folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.decontamination import without_benchmark_items
from airshed.llm.language_crf import known_language
from airshed.llm.mixing import mix
from airshed.llm.near_duplicates import without_near_duplicates
from airshed.llm.token_shards import token_shard_digest
from airshed.session import stored
from airshed.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the known languages; texts without letters or of no clear language go."""
    return known_language(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mix(docs)


def write_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token-id shards of the mix, and the digest of each document read back from them."""
    return token_shard_digest(docs)


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("write_shards", write_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents").select(*map(F.col, COLUMNS))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
