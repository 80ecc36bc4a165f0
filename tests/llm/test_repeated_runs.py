"""Periodic runs against a search over all periods."""

import random

import numpy as np
import pytest

from airshed.llm.repeated_runs import collapse_runs, find_runs, run_report
from made_rows import make_docs


def brute_force(x, least, times):
    """Longest stretches for each period, without those that a smaller period explains."""
    found = []
    for q in range(1, len(x) // times + 1):
        i = 0
        while i + q < len(x):
            end = i
            while end + q < len(x) and x[end] == x[end + q]:
                end += 1
            if end > i and end + q - i >= max(least, times * q):
                stretch = x[i:end + q]
                if all(stretch[d:] != stretch[:-d] for d in range(1, q)):
                    found.append((i, end + q - i, q))
            i = max(end, i + 1)
    return sorted(found)


@pytest.mark.parametrize("least,times", [(24, 3), (5, 2), (9, 4)])
def test_random_words(least, times):
    rng = random.Random(least)
    for _ in range(600):
        x = []
        while len(x) < rng.choice([0, 60, 150]):
            block = rng.choices([1, 2, 3], k=rng.randint(1, 9))
            x += (block * 20)[:rng.choice([len(block), rng.randint(5, 60)])]
        assert find_runs(np.array([*x, 0]), least, times) == brute_force(x, least, times)


def test_long_texts():
    assert find_runs(np.append(np.ones(300_000, np.int64), 0)) == [(0, 300_000, 1)]
    assert find_runs(np.append(np.tile(np.arange(1, 30_001), 4), 0)) == [(0, 120_000, 30_000)]


def test_tables(spark):
    line = "buy it\tnow "
    rows = [None, "", " \n", "plain words only", "so " + line * 9 + "end", "so " + line * 9 + "end", "a " * 23, "é " * 24]
    got = {r.doc_id: r for r in collapse_runs(make_docs(spark, rows)).collect()}
    assert [got[i].collapsed for i in range(8)] == [
        "", "", "", "plain words only", "so buy it now end", "so buy it now end", " ".join("a" * 23), "é"]
    assert [tuple(r) for r in got[4].runs] == [(1, 27, 3)]
    report = {r.doc_id: r for r in run_report(make_docs(spark, rows)).collect()}
    assert tuple(report[4])[1:6] == (1, 1, 27, 3, 9000)
    assert tuple(report[0])[1:6] == (0, None, None, None, None)
    assert report[0].runs_sha256 == report[3].runs_sha256 != report[4].runs_sha256
    assert collapse_runs(make_docs(spark, [])).collect() == []
