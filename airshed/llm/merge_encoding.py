"""SentencePiece BPE encoding by backtracking, and decoding.

Merge-type encoding joins the neighbouring symbols that make the best-scored
piece, again and again.  Its result is the only row of tokens in which every
two neighbours come out of their own text unchanged, so it can be found from
left to right: take the longest token that starts here, check it against the
token before by merging just these two again, else try shorter ones; if none
fits, mark the position as failed and step back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airshed.llm.batches import by_bytes, texts
from airshed.sources.tables import read_table

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÿ"
NEVER = -np.inf  # the score of two symbols that don't merge
CACHED_BYTES = 128 << 20  # for each kept part, PART_BYTES and twice its characters
PART_BYTES = 250
ID_COUNT = 1 << 20  # ids decoded at a time
LONG_PART = 64  # longer parts hardly repeat and are not kept


class PartCache(dict):
    """Ids of parts (4 bytes each) by text; a missing part is encoded, and kept if it is short.

    When half of the room is taken, parts not used since the last time go.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.room, self.older = encode, CACHED_BYTES // 2, {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part) or np.array(self.encode(part), "<i4").tobytes()
        if len(part) <= LONG_PART:
            self.room -= PART_BYTES + 2 * len(part)
            if self.room < 0:
                self.older = dict(self)
                self.clear()
                self.room = CACHED_BYTES // 2
            self[part] = ids
        return ids


class MergeEncoder:
    """Encodes and decodes with one SentencePiece BPE model file.

    The model must leave texts as they are but for spaces (no character map,
    one space put in front), and fall back to bytes for unknown characters.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        probe = " A  ﬁ\t"
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{path} rewrites texts before it encodes them")
        self.number, self.score, self.surface, self.bytes_at = {}, {}, [], {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_at[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif model.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.number[piece], self.score[piece] = i, model.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if len(self.bytes_at) < 256 or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.number):
            raise ValueError(f"{path} has tokens that span words or no byte tokens")
        # Texts are encoded in parts that no token spans: no token holds a space after another
        # character, a line break, or one of these marks after a letter.
        inside = set("".join(re.findall(f"(?<=[{LETTERS}])[{re.escape(punctuation)}]", "\n".join(self.number))))
        marks = re.escape("".join(sorted(set(punctuation) - inside)))
        self.cut = re.compile(f"▁*[{LETTERS}]+(?=[{marks}])|▁*[^▁\\n]+|▁+|\\n+").findall
        self.end_id = model.eos_id()
        self.silent = {i for i, raw in enumerate(self.surface) if not raw}
        self.spaced = {i for p, i in self.number.items() if p[0] == SPACE}
        self.characters = {p for p in self.number if len(p) == 1}
        self.tokens = ahocorasick.Automaton()
        for piece in self.number:
            self.tokens.add_word(piece, piece)
        self.tokens.make_automaton()
        # The next shorter token with the same start.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.number), None)
                        for p in self.number}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.parts = PartCache(self.part)

    def merged(self, text: str) -> list[str]:
        """The text's symbols after all merges, best score first, then from the left."""
        symbols, score = list(text), self.score.get
        scores = [score(a + b, NEVER) for a, b in pairwise(symbols)]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(symbols[at - 1] + symbols[at], NEVER)
            if at < len(scores):
                scores[at] = score(symbols[at] + symbols[at + 1], NEVER)
        return symbols

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before`` (nothing at the start of a part)."""
        known = self.fitting.get((before, token))
        if known is None:
            known = self.merged(before + token) == ([before, token] if before else [token])
            self.fitting[before, token] = known
        return known

    def backtrack(self, part: str) -> list[str]:
        """The tokens of a text whose characters are all in the vocabulary."""
        longest = [""] * (len(part) + 1)
        for end, token in self.tokens.iter(part):
            longest[end + 1 - len(token)] = token  # ends ascend, so the longest comes last
        failed = bytearray(len(part) + 1)
        tokens, at, token = [], 0, longest[0]
        while at < len(part):
            before = tokens[-1] if tokens else ""
            while token and (failed[at + len(token)] or not self.fits(before, token)):
                token = self.shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                token = longest[at]
            else:
                failed[at] = 1
                token = tokens.pop()
                at -= len(token)
        return tokens

    def part(self, part: str) -> list[int]:
        """Ids of one part; characters outside the vocabulary become byte tokens."""
        if self.characters.issuperset(part):
            return [self.number[t] for t in self.backtrack(part)]
        ids, start = [], 0
        for i, char in enumerate(part):
            if char not in self.number:
                ids += [self.number[t] for t in self.backtrack(part[start:i])]
                ids += [self.bytes_at[b] for b in char.encode()]
                start = i + 1
        return ids + [self.number[t] for t in self.backtrack(part[start:])]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end id."""
        parts = self.cut(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), "<i4")

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids; a byte that belongs to no character becomes U+FFFD."""
        if not self.silent.isdisjoint(ids):  # bytes on both sides of such a token don't join
            stretches = [list(g) for silent, g in groupby(ids, self.silent.__contains__) if not silent]
        else:
            stretches = [ids]
        first = next((s[0] for s in stretches if s), None)
        text = "".join(self.read(b"".join(map(self.surface.__getitem__, s))) for s in stretches)
        return text[1:] if first in self.spaced else text

    @staticmethod
    def read(raw: bytes) -> str:
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def merge_encoder(path: str) -> MergeEncoder:
    """The encoder of a file, loaded once in each Python process."""
    return MergeEncoder(os.path.expandvars(path))


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int, the end id last) of every row.

    ``model`` is the path of a SentencePiece BPE file on every machine;
    environment variables in it are expanded there.  The ids are those that
    the library gives for the whole text.  A null text counts as empty;
    repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encode(batches):
        encoder = merge_encoder(model)
        for batch in by_bytes(batches):
            ids = [np.append(encoder.encode(t), np.int32(encoder.end_id)) for t in texts(batch)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                                  ["key", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the ``text`` of their ``ids`` as last column; null ids give an empty text.

    A column that is already called ``text`` is replaced.
    """
    rows = rows.drop(text)
    at = rows.columns.index(ids)

    def decode(batches):
        decoder = merge_encoder(model)
        for batch in by_bytes(batches, at, ID_COUNT):
            sizes = pc.fill_null(pc.list_value_length(batch.column(at)), 0)
            each = np.split(batch.column(at).flatten().to_numpy(), np.cumsum(sizes)[:-1])
            found = [decoder.decode(i.tolist()) for i in each]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField(text, StringType())]))


def document_merge_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, ids and decoded text of all documents as hashes, to compare tokenizer versions by."""
    model = "$TOKENIZER_DIR/piece_bpe_32k.model"
    coded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
