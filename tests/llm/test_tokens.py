"""Token counts and token-id shards against the tokenizer library itself."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from airshed.llm import pieces
from airshed.llm.perfect_hash import PerfectHash, build
from airshed.llm.token_counts import count_tokens
from airshed.llm.token_shards import ShardReader, document_ids, read_token_shards, write_token_shards
from made_rows import TOKENIZER, make_docs

ODD = ["", None, "\n", " ", "  a  b ", "a\n\nb c", "it's don't 's", "x<|endoftext|> y", "a \n b", "é\xa0 b",
       "a\x1c b\x1cc d\t", "日本 語 ab", "b\n", "un été ***, a|b", "same text", "same text", "x" * 5000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts(spark, library):
    got = {r.doc_id: r for r in count_tokens(make_docs(spark, ODD), TOKENIZER, limit=5).collect()}
    for i, text in enumerate(ODD):
        n = len(expected(library, text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 5)
    assert count_tokens(make_docs(spark, []), TOKENIZER).collect() == []


def test_long_text_in_blocks(library, monkeypatch):
    text = "a word,\n\n and  some\tmore. " * 300
    blocks = list(pieces.safe_blocks(text, 50))
    assert len(blocks) > 50 and "".join(blocks) == text
    assert [i for b in blocks for i in expected(library, b)] == expected(library, text)


def test_cache_overflow_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_PIECES", 3)
    text = "one two three, four five six\nseven one two"
    ids = next(pieces.PieceEncoder(TOKENIZER).ids([text]))
    assert np.frombuffer(ids, "<u2").tolist() == expected(library, text)


def test_perfect_hash_is_minimal():
    keys = np.arange(-5000, 5000, 3)
    assert sorted(PerfectHash(build(keys)).numbers(keys)) == list(range(len(keys)))


def test_shards_round_trip(spark, library, tmp_path):
    rows = [(i * 7 - 20, t) for i, t in enumerate(ODD)] + [(8, "again"), (8, "again"), (None, "no key")]
    manifest = write_token_shards(make_docs(spark, rows), str(tmp_path), TOKENIZER)
    got = sorted(read_token_shards(manifest).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    start = 0
    texts = {}
    for k, t in rows:
        texts.setdefault(k, []).append(expected(library, t) + [0])
    for r in got:
        assert r.start == start
        start += r.n_tokens
        assert r.ids_crc32 in [zlib.crc32(np.array(x, "<u4")) for x in texts[r.key]]
    stored = [x.tolist() for s in manifest.collect() for x in ShardReader(s.file).get(8)]
    assert sorted(stored) == sorted(texts[8])
    assert not [x for s in manifest.collect() for x in ShardReader(s.file).get(9)]


def test_empty_table(spark, tmp_path):
    assert read_token_shards(write_token_shards(make_docs(spark, []), str(tmp_path), TOKENIZER)).collect() == []


def test_one_key_takes_few_reads(spark, library, tmp_path):
    rows = [(i * 3, f"text number {i} of many") for i in range(5000)] + [(9, "again")]
    manifest = write_token_shards(make_docs(spark, rows), str(tmp_path), TOKENIZER)
    for key in (0, 9, 7500, 14997):
        want = sorted(expected(library, t) + [0] for k, t in rows if k == key)
        assert sorted(x.tolist() for x in document_ids(manifest, key)) == want
    assert document_ids(manifest, 10) == document_ids(manifest, -1) == document_ids(manifest, 10**9) == []
    reader, read = ShardReader(manifest.orderBy("shard").first().file), []

    class Counted:
        def read_at(self, size, at):
            read.append(size)
            return opened.read_at(size, at)
    opened, reader.file = reader.file, Counted()
    for key in range(0, 3000, 3):
        assert reader.get(key)
    assert sum(read) < 1000 * 400
