"""Signatures against exact bag overlaps, components against union-find, classes against all pairs."""

import random
from collections import Counter

import numpy as np

from airshed.llm.bag_minhash import PLACES, occurrences, shingle_bags, signatures, similarity
from airshed.operators.components import connected_components
from airshed.llm.near_duplicates import duplicate_classes, without_near_duplicates
from made_rows import make_docs


def bag(text):
    w = (text or "").lower().split()
    w += [""] * (5 - len(w))
    return Counter(zip(*(w[i:] for i in range(5))))


def overlap(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return " ".join(words)


def joined(links):
    group = {}
    def root(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {x: root(x) for x in list(group)}


def test_signatures_estimate_weighted_overlap():
    rng = random.Random(2)
    base = [f"w{i}" for i in range(60)] * 3 + [f"v{i}" for i in range(100)]
    texts = [edited(base, n, rng) for n in (0, 0, 5, 15)] + [" ".join(base[:90]), "a b", ""]
    found = shingle_bags(texts)
    bags = occurrences(*found, len(texts))
    estimates = []
    for seed in range(40):  # other shingle hashes give other signatures
        sig = signatures(found[0], found[1] + np.uint64(seed), found[2], len(texts))
        assert sig.shape == (len(texts), PLACES)
        estimates.append([(sig[0] == s).mean() for s in sig])
    for i, text in enumerate(texts):
        exact = overlap(bag(texts[0]), bag(text))
        assert abs(similarity(bags[0], bags[i]) - exact) < 1e-9
        assert abs(np.mean(estimates, 0)[i] - exact) < 0.03


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    links += [(5, i) for i in range(3000, 3200)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == joined([x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_classes_equal_all_pairs(spark):
    rng = random.Random(6)
    rows = [None, "", "two words", "two words", "Two  words"]
    for size, copies in ((60, 25), (200, 30), (400, 8)):
        base = [f"b{rng.random()}" for _ in range(size)]
        rows += [edited(base, rng.randint(0, max(1, size // 50)), rng) for _ in range(copies)] + [" ".join(base)] * 3
    rows += [" ".join(f"u{rng.random()}" for _ in range(80)) for _ in range(40)]
    bags = [bag(t) for t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i + 1) if overlap(bags[i], bags[j]) >= 0.8]
    want = joined(links)
    docs = make_docs(spark, rows)
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_ids_and_empty_table(spark):
    docs = make_docs(spark, [(1, "one text here"), (1, "one text here"), (1, "something else"), (None, "no key"), (None, "no key")])
    assert sorted(r.text for r in without_near_duplicates(docs).collect()) == ["no key", "one text here", "something else"]
    assert duplicate_classes(make_docs(spark, [])).count() == 0


def test_links_beside_closer_relatives(spark):
    """Chains: each text is near the next one only, so no single leader is near all."""
    rng = random.Random(9)
    rows, want = [], {}
    for chain in range(12):
        words = [f"c{rng.random()}" for _ in range(100)]
        for step in range(5):
            want[len(rows)] = chain * 5
            rows.append(" ".join(words))
            words[20 * step:20 * step + 6] = [f"e{rng.random()}" for _ in range(6)]
    assert 0.8 <= overlap(bag(rows[0]), bag(rows[1])) and overlap(bag(rows[0]), bag(rows[2])) < 0.8
    assert {r.doc_id: r.class_id for r in duplicate_classes(make_docs(spark, rows)).collect()} == want


def test_groups_that_share_only_large_buckets(spark):
    """Copies of one form with two of its 20 fields filled in anew: near the one other copy with the same two only."""
    rng = random.Random(12)
    form, rows, want = [f"f{rng.random()}" for _ in range(304)], [], {}
    for pair in rng.sample([(a, b) for a in range(20) for b in range(a)], 120):
        first = len(rows)
        for copy in range(2):
            want[len(rows)] = first
            words = list(form)
            for field in pair:
                words[15 * field + 4:15 * field + 15] = [f"e{rng.random()}" for _ in range(11)]
            rows.append(" ".join(words))
    bags = [bag(t) for t in rows]
    assert all((overlap(bags[i], bags[j]) >= 0.8) == (want[i] == want[j]) for i in range(0, len(rows), 40) for j in range(len(rows)))
    assert {r.doc_id: r.class_id for r in duplicate_classes(make_docs(spark, rows)).collect()} == want


def test_one_row_stays_of_copies_without_ids(spark):
    words = [f"w{i}" for i in range(300)]
    copies = [" ".join(words[:i] + ["other"] + words[i + 1:]) for i in (3, 90, 170, 280)]
    docs = make_docs(spark, [(None, t) for t in [*copies, copies[0]]] + [(None, "a text of its own")])
    assert sorted(r.text in copies for r in without_near_duplicates(docs).collect()) == [False, True]
