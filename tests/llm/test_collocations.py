"""Collocations against a plain count, and the filters behind them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airshed.llm import collocations, quotient_filter
from airshed.llm.collocations import mine_collocations
from made_rows import make_docs


def brute_force(rows, least, covered, kept):
    """The same result from Python counters over all phrases."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for q in (p[:2], p[1:]):
                if len(p) == 3:
                    longer[q] = max(longer[q], a)
        best = []
        for p, a in found.items():
            if not longer[p] or 100 * longer[p] < covered * a:
                score, _, left, right = min(
                    (1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                    for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(best)[:kept])]
    return sorted(out)


def made_texts():
    """Made-up texts of few words, with marks, repeated rows and nulls."""
    rng = random.Random(5)
    words = ["New", "york", "city", "is", "a\tbig", "Ärger", "été", "x y", "the", "the the"]
    ends = [" ", " ", " ", " ", ", ", ".", "\n", "\r\n", "  "]
    rows = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows += [None, "", " \t", "new york city " * 300, "same row", "same row"]
    return [(text, rng.choice(["en", "de", None, "und"])) for text in rows]


@pytest.mark.parametrize("block_words,kept", [(1 << 21, 2000), (200, 7)])
def test_equals_plain_count(spark, monkeypatch, block_words, kept):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(collocations, "RANGE_WORDS", block_words)
    rows = made_texts()
    docs = make_docs(spark, [(i, text, lang, "a") for i, (text, lang) in enumerate(rows)]).repartition(3)
    got = sorted(map(tuple, mine_collocations(docs, least=4, kept=kept).collect()))
    assert got == brute_force(rows, 4, 50, kept) and len(got) >= 3 * min(kept, 9)


def test_nothing_to_find(spark):
    assert mine_collocations(make_docs(spark, [])).collect() == []
    assert mine_collocations(make_docs(spark, ["", None, "one two three"])).collect() == []


@pytest.mark.parametrize("width", [7, 21, 23])
def test_filters_merge_without_loss(width):
    rng = np.random.default_rng(1)
    top = 1 << width
    phrases = rng.integers(0, top, (500, 3), dtype=np.uint64)
    drawn = phrases[rng.integers(0, 500, 20000)]
    want = Counter(map(tuple, drawn.tolist()))
    want[tuple(phrases[0].tolist())] += 10**12
    size = top // 2
    stored = []
    for part in (*np.array_split(drawn, 3), phrases[:1]):
        n = np.full(len(part), 10**12 if len(part) == 1 else 1)
        entries = quotient_filter.added(*quotient_filter.split(*part.T, width), n, width)
        for start in (0, size):
            inside = (entries[0] >= start) & (entries[0] < start + size)
            stored.append(quotient_filter.pack(*(e[inside] for e in entries), start, size, width))
    quotient, rest, counts = quotient_filter.merge(stored, width)
    words = zip(*(w.tolist() for w in quotient_filter.joined(quotient, rest, width)))
    assert dict(zip(words, counts.tolist())) == want
