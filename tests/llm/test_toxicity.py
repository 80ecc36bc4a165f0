"""The typo automaton against edit distances, context effects, and ranking of held-out documents."""

import random

import numpy as np

from airshed.llm.toxicity import document_toxicity, fit_toxicity_model, score_toxicity
from airshed.llm.typo_automaton import TYPO_LETTERS, TypoAutomaton
from conftest import sf_dir
from made_rows import make_docs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, old = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(old[j] + (x != y), old[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms, rng = ["abcab", "abc", "bcaabc", "aabbcc"], random.Random(5)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(3000)] + terms
    codes = np.frombuffer(" ".join(words).encode("utf-32-le"), "<u4")
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    got = TypoAutomaton(terms).match(codes, ends - [len(w) for w in words], ends)
    for word, kind in zip(words, got):
        near = any(distance(word, t) <= 1 for t in terms if len(t) >= TYPO_LETTERS)
        assert kind == (2 if word in terms else int(near)), word


def test_context_and_odd_texts(spark):
    # Made-up training texts; "blockhead" and "dimwit" stand for abuse.
    rng, plain = random.Random(1), "we went to see the old town and the river with some of them".split()
    def text(extra): return " ".join(rng.choices(plain, k=30) + extra + rng.choices(plain, k=30))
    labelled = [(text(["you", rng.choice(["blockhead", "dimwit"])]), 1) for _ in range(60)]
    labelled += [(text([]), 0) for _ in range(200)]
    rng.shuffle(labelled)
    model = fit_toxicity_model(labelled)
    rows = [text(["blockhead"]), text(["blokhead"]), text(['"you', "blockhead", 'he"', "said"]), text([]), "", None,
            text([]) * 3000, "İ😀 ퟿", "dimwit"]
    got = {r.doc_id: r.score for r in score_toxicity(make_docs(spark, rows), model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert got[0] > 0.5 > got[2] and got[1] > got[3] and got[8] > 0.5
    assert max(got[i] for i in (3, 4, 5, 6, 7)) < 0.5
    assert fit_toxicity_model([]).scores(["a"]).shape == (1,)


def test_held_out_ranking(spark):
    found = document_toxicity(spark, sf_dir("sf0.1"))
    truth = spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet").select("doc_id", "toxic")
    rows = found.where("held_out").join(truth, "doc_id").toPandas()
    toxic, clean = rows[rows.toxic == 1].score.values, rows[rows.toxic == 0].score.values
    above = (toxic[:, None] > clean).mean() + 0.5 * (toxic[:, None] == clean).mean()
    assert above > 0.9
    assert rows[rows.predicted == 1].toxic.mean() > 0.9


def test_letters_beyond_the_basic_plane():
    # Made-up term in mathematical letters; the plain letter with the same low bits must stay apart.
    term, twin = "\U0001D521\U0001D526\U0001D52A", "픡픦픪"
    model = fit_toxicity_model([(f"you {term} {i}", 1) for i in range(40)] + [(f"we {i}", 0) for i in range(80)])
    assert term in model.terms
    scores = model.scores([f"a {term}", f"a {twin}", "a b"])
    assert scores[0] > scores[1] == scores[2]
