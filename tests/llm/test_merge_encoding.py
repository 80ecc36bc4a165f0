"""Backtracking encoder and decoder against the SentencePiece library itself."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airshed.llm import merge_encoding
from airshed.llm.merge_encoding import MergeEncoder, decode_ids, encode_texts
from made_rows import make_docs

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up scraps of text: word parts, runs of spaces, control and special strings, unknown characters.
SCRAPS = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "日本", "ﬁ", "Ａ", "1", "23", ".", "...", "<s>", "▁", "\x00",
          "😀", "er", "re", "THE", "\r\n", "　", "tion", ",", "'s", "²."]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return MergeEncoder(MODEL)


def test_random_texts(library, encoder):
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(SCRAPS, k=rng.randint(0, 30)))
        ids = library.encode(text)
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode([*ids, encoder.end_id]) == library.decode([*ids, encoder.end_id])


def test_long_runs(library, encoder):
    for text in (" " * 77, "a" * 5000, "a" + " " * 33 + "\n" + " " * 9 + "the", "-" * 300, "日" * 999):
        assert encoder.encode(text).tolist() == library.encode(text)


def test_any_ids_decode(library, encoder):
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(300)]) for _ in range(6)]
        assert encoder.decode(ids) == library.decode(ids)


def test_full_cache_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(merge_encoding, "CACHED_BYTES", 600)
    text = "one two three, four five six\nseven one two"
    assert MergeEncoder(MODEL).encode(text).tolist() == library.encode(text)


def test_tables(spark, library):
    rows = [None, "", " ", "same text", "same text", "un été ***", "x" * 20000]
    coded = decode_ids(encode_texts(make_docs(spark, rows), MODEL), MODEL)
    got = {r.doc_id: r for r in coded.collect()}
    for i, text in enumerate(rows):
        assert got[i].ids == [*library.encode(text or ""), library.eos_id()]
        assert got[i].text == (text or "")
    assert encode_texts(make_docs(spark, []), MODEL).collect() == []
    clash = coded.withColumn("text", F.lit("old"))
    assert decode_ids(clash, MODEL).columns == ["doc_id", "ids", "text"]
