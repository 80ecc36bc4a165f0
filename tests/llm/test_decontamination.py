"""The index against scoring every item, and planted items in made-up documents."""

import random

import numpy as np

from airshed.llm.benchmark_index import BenchmarkIndex
from airshed.llm.decontamination import BenchmarkMatcher, find_benchmark_items, without_benchmark_items
from made_rows import make_docs


def test_search_finds_all_above_threshold():
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(8000)]
    items = [words[i:i + rng.randint(5, 40)] for i in range(0, 7900, 40)]
    index = BenchmarkIndex(items)
    passages = [rng.choices(words, k=60) for _ in range(60)] + [items[i] + words[:30] for i in range(0, 190, 7)]
    pairs = sorted({(p, index.vocabulary[w]) for p, ws in enumerate(passages) for w in ws if w in index.vocabulary})
    dense = np.zeros((len(passages), len(items)))
    for p, t in pairs:
        a, b = index.start[t], index.start[t + 1]
        dense[p, index.item[a:b]] += index.score[a:b]
    for least in (0.2, 0.5, 0.9):
        p, i, s = index.search(*np.array(pairs).T, least)
        assert set(zip(p.tolist(), i.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(dense >= least))))
        assert np.allclose(s, dense[p, i])


def test_planted_items(spark):
    rng = random.Random(9)
    def text(n): return " ".join(f"{rng.choice(['the', 'x' + str(rng.randrange(900)), 'x' + str(rng.randrange(900))])}" for _ in range(n))
    items = [(i, text(20) + "?\n" + text(8) + ".") for i in range(150)] + [(200, text(700)), (201, None), (202, ""), (203, "?!")]
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    changed = items[5][1].split()
    changed[12] = "changed"
    rows = [text(300), text(110) + " " + items[3][1].upper() + " " + text(200), text(50) + " ".join(changed),
            text(9000) + "\n" + items[150][1], items[4][1][:60], None, "", items[7][1], items[7][1]]
    docs = make_docs(spark, rows)
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, bench).collect()}
    assert set(got) == {(1, 3), (2, 5), (3, 200), (7, 7), (8, 7)}
    assert got[1, 3].overlap == 1 and got[2, 5].overlap > 0.8
    clean = without_benchmark_items(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 4, 5, 6]
    assert find_benchmark_items(make_docs(spark, []), bench).count() == 0
    assert without_benchmark_items(docs, bench.limit(0)).count() == len(rows)


def test_whole_copy_across_a_border_beside_a_partial_one():
    item = [f"q{i}" for i in range(40)]
    matcher = BenchmarkMatcher([(1, " ".join(item)), (2, "some other item")])
    rest = [f"r{i}" for i in range(900)]
    partial = item[:30] + rest[:98]
    whole = rest[98:98 + 364] + item + rest[500:]  # 20 words on either side of the border at 512
    assert matcher.find([" ".join(partial)]) == []
    (_, found, _, overlap, *_), = matcher.find([" ".join(partial + whole)])
    assert (found, overlap) == (1, 1)


def test_changed_words_near_the_ends():
    item = [f"q{i}" for i in range(25)]
    matcher = BenchmarkMatcher([(1, " ".join(item[:12]) + "\n" + " ".join(item[12:])), (2, "some other item")])
    rest = [f"r{i}" for i in range(60)]
    def overlaps(words): return [h[3:] for h in matcher.find([" ".join(rest[:30] + words + rest[30:])])]
    def changed(*places): return ["new" if i in places else w for i, w in enumerate(item)]
    assert overlaps(changed(4, 20)) == [(23 / 25, 11 / 12, 12 / 13)]
    assert overlaps(changed(4, 9, 14, 19, 24)) == [(20 / 25, 10 / 12, 10 / 13)]
    assert overlaps(changed(1, 4, 9, 14, 19, 24)) == []
    assert overlaps(item[:3] + ["more"] + item[3:]) == [(1, 1, 1)]
    assert overlaps(changed(4)[:12] + rest[:20] + changed(14)[12:]) == [(23 / 25, 11 / 12, 12 / 13)]
    assert overlaps(item[::-1]) == []
