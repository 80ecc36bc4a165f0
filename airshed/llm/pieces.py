"""Fast exact encoding of texts with a tokenizer file.

Words repeat far more often than they are new, so a text is cut at places
where no token can span, each distinct piece is encoded once by the
tokenizer library and its ids are kept in a bounded cache.  A byte-level
tokenizer always starts a token at a white-space character that follows a
non-white-space one; cutting there changes no id.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

# White space of the byte-level split rule other than the plain space.
OTHER_SPACE = "\t\n\x0b\x0c\r\x85\xa0                　"
# A text with one of these has white space before a plain space or line break.
RUNS = tuple(space + cut for space in " " + OTHER_SPACE for cut in " \n")
SAFE_CUT = re.compile(rf"(?<=[^ {OTHER_SPACE}])(?=[ {OTHER_SPACE}])")
# The usual piece: a word, with a line break or nothing before and marks behind.
PLAIN_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:#*$%&]*)")
CACHED_PIECES = 450_000  # twice as many are held, about 180 MB in a Python worker
LONG_PIECE = 64  # longer pieces hardly repeat and are not kept
LONG_TEXT = 1 << 20


def byte_alphabet() -> dict[int, int]:
    """Byte-level BPE writes bytes that don't print as characters from 256 on,
    so a space is ``Ġ`` and a line break ``Ċ``.
    """
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in prints]
    return {b: 256 + n for n, b in enumerate(rest)}


class PieceCache(dict):
    """Ids of pieces by text; a missing piece is encoded, and kept if it is short.

    When the cache is full, pieces not used since the last time go.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece)
        if len(piece) <= LONG_PIECE:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts to ids with one tokenizer file (``.json`` or ``.model``).

    ``ids`` gives the same ids as encoding the whole text without added
    special tokens, as little-endian unsigned integers of ``dtype``.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_file=path)
            size, self.by_piece = model.vocab_size(), False
            self.encode = lambda text: model.encode(text, num_threads=1)
        else:
            from tokenizers import Tokenizer
            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            with open(path, encoding="utf-8") as f:
                conf = json.load(f)
            split, added = conf.get("pre_tokenizer") or {}, conf.get("added_tokens", [])
            self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                             and not split.get("add_prefix_space") and not conf.get("normalizer")
                             and all(t["special"] and re.fullmatch(r"<\S+>", t["content"])
                                     and not t["lstrip"] and not t["rstrip"] for t in added))
            size = max(model.get_vocab(with_added_tokens=True).values()) + 1
            self.encode = lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids
            self.bpe, self.alphabet = model.model, byte_alphabet()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.raw = [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        self.pieces = PieceCache(self.piece)
        self.marks = PieceCache(self.whole)

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            if not text:
                yield b""
            elif not self.by_piece or any(run in text for run in RUNS):
                yield self.whole(text)
            else:
                first, *rest = text.replace("\n", " \n").split(" ")
                yield self.whole(first) + b"".join(map(self.pieces.__getitem__, rest))

    def whole(self, text: str) -> bytes:
        """Ids of a text encoded in one go, or in safe blocks if it is very long."""
        blocks = safe_blocks(text) if self.by_piece else [text]
        return b"".join(np.asarray(self.encode(block), self.dtype).tobytes() for block in blocks)

    def piece(self, piece: str) -> bytes:
        """Ids of a piece with the space that stood before it, unless it starts a line."""
        plain = PLAIN_WORD.fullmatch(piece)
        if not plain:
            return self.whole(piece if piece[:1] == "\n" else " " + piece)
        line, word, marks = plain.groups()
        if marks:  # the word alone is often known
            return self.pieces[line + word] + self.marks[marks]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.alphabet)
        tokens = self.bpe.tokenize(word if line else "Ġ" + word)
        if line:
            tokens = self.bpe.tokenize("Ċ") + tokens
        return b"".join([self.raw[t.id] for t in tokens])


def safe_blocks(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text into blocks of about ``size`` characters where no token can span.

    A stretch without such a place stays whole.
    """
    at = 0
    while at < len(text):
        cut = SAFE_CUT.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a file, loaded once in each Python process."""
    return PieceEncoder(path)
