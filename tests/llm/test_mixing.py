"""Targets against sharing round by round, and the words taken against them."""

import random

from airshed.llm.mixing import mix, mix_thresholds, sized_rows, source_targets, with_times
from made_rows import make_docs


def shared(sizes, weights=(1, 2, 3)):
    """Share all words by weight, stop at three times a source's size, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while open_ and left > 0:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate >= 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3.0 * sizes[s] if full else weight[s] * rate
        left -= sum(target[s] for s in (full or open_))
        open_ -= full or open_
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 300, "é": 0, "Z": 70}, {"a": 0}, {None: 7}, {"a": 5, "b": 5}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        got = {r.source: r.target for r in rows.collect()}
        want = shared(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want), (got, want)


def test_taken_words_meet_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 60), "en", rng.choice(["hot", "hot", "hot", "b", "c", "d", None]))
            for i in range(3000)] + [(5000, None, "en", "empty"), (5001, "", "en", "b"), (5001, "", "en", "b")]
    sized = sized_rows(make_docs(spark, rows))
    taken = with_times(sized, mix_thresholds(sized)).collect()
    assert len(taken) == len(rows)
    assert all(0 <= r.times <= 3 for r in taken)
    by_source = {}
    for r in taken:
        by_source.setdefault(r.source, [r.target, 0])[1] += r.times * r.size
    for target, words in by_source.values():
        assert abs(target - words) <= 30
    docs = make_docs(spark, rows)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.times for r in taken)
    assert mix(make_docs(spark, [])).collect() == []


def test_rows_without_ids_and_clashing_columns(spark):
    rows = [(None, "ten words of one length " * 2, "en", source) for source in "ab" for _ in range(1000)]
    docs = make_docs(spark, rows).withColumnsRenamed({"key": "times", "lang": "place"})
    mixed = mix(docs)
    by_source = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert abs(by_source["a"] - 2000 / 3) < 80 and abs(by_source["b"] - 4000 / 3) < 80
    sized = sized_rows(docs)
    taken = with_times(sized, mix_thresholds(sized)).groupBy("source").agg({"times": "sum"}).collect()
    assert all(abs(r["sum(times)"] - {"a": 2000, "b": 4000}[r.source] / 3) < 2 for r in taken)
