"""Token counts: how many ids a tokenizer makes of each text."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.llm.pieces import piece_encoder
from airshed.sources.tables import read_table

CONTEXT_TOKENS = 512


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``tokenizer`` is the path of a ``tokenizers`` or ``sentencepiece`` file on
    every machine; environment variables in it are expanded there.  Counts are
    those of the whole text without added special tokens.  Only lengths leave
    the Python workers.  A null text counts as empty; repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def count(batches):
        encoder = piece_encoder(os.path.expandvars(tokenizer))
        width = encoder.dtype.itemsize
        for batch in by_bytes(batches):
            n_bytes = pc.fill_null(pc.cast(pc.binary_length(batch.column(1)), pa.int64()), 0)
            n_tokens = pa.array([len(ids) // width for ids in encoder.ids(texts(batch))], pa.int64())
            yield pa.record_batch([batch.column(0), n_bytes, n_tokens], ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), "$TOKENIZER_DIR/byte_bpe_50k.json")
