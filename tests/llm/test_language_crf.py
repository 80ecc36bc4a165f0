"""The chain model against summing over all labellings, and its accuracy on held-out documents."""

from itertools import product

import numpy as np

from airshed.llm.language_crf import (
    LanguageModel, document_languages, fit_language_model, label_languages, normal, words_of,
)
from conftest import sf_dir
from made_rows import make_docs

ENGLISH = "the weather is fine and the children are playing in the garden with their friends today "
GERMAN = "das wetter ist heute schön und die kinder spielen mit ihren freunden draußen im garten "


def test_posteriors_equal_brute_force():
    rng = np.random.default_rng(0)
    model = LanguageModel(["a", "b", "c"], rng.normal(size=(1 << 17, 3)).astype(np.float32), rng.normal(size=(3, 3)))
    lists = [["one"], ["two", "three", "x", "two"], [], ["two", "one", "four"]]
    p, text = model.posteriors(lists)
    for i, words in enumerate(lists):
        emit, want = normal(model.scores(words)) if words else np.zeros((0, 3)), np.zeros((len(words), 3))
        for path in product(range(3), repeat=len(words)):
            score = sum(emit[t, y] for t, y in enumerate(path)) + sum(model.switch[a, b] for a, b in zip(path, path[1:]))
            for t, y in enumerate(path):
                want[t, y] += np.exp(score)
        assert np.allclose(p[text == i], want / want.sum(1, keepdims=True), atol=1e-4)


def test_mixed_and_odd_texts(spark):
    model = fit_language_model([(ENGLISH * 5, "en"), (GERMAN * 5, "de")] * 3)
    rows = [None, "", "123 !?", "The", ENGLISH + GERMAN, GERMAN * 2000, ENGLISH, ENGLISH]
    got = {r.doc_id: r for r in label_languages(make_docs(spark, rows), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert [got[i].lang_pred for i in range(5, 8)] == ["de", "en", "en"]
    assert got[0].score == 0 and got[0].runs == [] and 0.9 < got[6].score <= 1
    assert [(r.lang, r.first_word) for r in got[4].runs] == [("en", 0), ("de", len(ENGLISH.split()))]
    nothing = fit_language_model([])
    assert label_languages(make_docs(spark, rows), nothing).where("lang_pred <> 'und'").count() == 0
    assert label_languages(make_docs(spark, []), model).count() == 0


def test_held_out_accuracy(spark):
    found = document_languages(spark, sf_dir("sf0.01"))
    truth = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").selectExpr("avg(cast(lang = lang_pred AS int))").first()[0]
    assert right > 0.97


def test_signs_are_no_letters_and_long_stretches_count_whole(spark):
    model = fit_language_model([(ENGLISH * 5, "en"), (GERMAN * 5, "de")] * 3)
    glued = GERMAN.replace(" ", "")
    rows = ["²½ Ⅳ", "Ⅳ the", "the" * 4 + glued * 20 + "the" * 4]
    got = {r.doc_id: r.lang_pred for r in label_languages(make_docs(spark, rows), model).collect()}
    assert got == {0: "und", 1: "en", 2: "de"}
    assert "".join(words_of(glued * 3)) == glued * 3
