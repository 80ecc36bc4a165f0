"""Quality measurements against a plain count, and policies over the ledger."""

import re
from collections import Counter

from airshed.llm.quality_rules import MEASURES, PROSE, ablation, rule_ledger
from made_rows import make_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = " ".join(f"word{i} and" for i in range(40))
ROWS = [None, "", "a b c a b c", "a\xa0b c\x1cd", "x\n\nx\n x\nx", "# * a|b", "ab " * 300, PLAIN,
        "\n".join(["one line here"] * 30), " ".join(f"W{i}X!!" for i in range(90)),
        " ".join(f"w{i}***" for i in range(60)), "é" * 20000, PLAIN, PLAIN]


def plainly(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeat = {i + s for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for s in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeat))


def test_measurements(spark):
    got = {r.doc_id: r for r in rule_ledger(make_docs(spark, ROWS)).collect()}
    for i, text in enumerate(ROWS):
        assert tuple(got[i][m] for m in MEASURES[:5]) == plainly(text), text
    assert rule_ledger(make_docs(spark, [])).collect() == []


def test_policy_and_ablation(spark):
    ledger = rule_ledger(make_docs(spark, ROWS)).cache()
    assert {r.doc_id for r in ledger.where(PROSE.keeps()).collect()} == {7, 12, 13}
    effect = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, PROSE).collect()}
    assert effect["symbols"][1] == 1 and effect["upper_case"][1] == 1
    assert effect["few_words"][0] == 7
