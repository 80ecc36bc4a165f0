"""Tables of made-up rows for the corpus tests."""

from __future__ import annotations

import os

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string"


def make_docs(spark, rows):
    """A documents table from texts or (doc_id, text[, lang, source]) tuples, with an extra column."""
    full = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        [(r[0], r[1], *(r[2:] or ("en", "a")), len(r[1] or ""), "x") for r in full], DOCS)
