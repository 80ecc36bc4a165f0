"""Language identification word by word with a linear-chain conditional random field.

A word is scored by its affixes, character n-grams and its own entry in a
hashed lexicon; learned transitions between neighbouring words decide where a
text switches language.  Labels and their certainty come from
forward-backward over the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.llm.samples import held_out, training_rows
from airshed.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
WIDTH = 24  # letters of the longest word that stays whole
PIECES = re.compile(".{1,9}").findall  # as many letters as bigrams are taken from
BITS = 17
SAMPLE_TEXTS = 1500
CHAIN_WORDS = 24  # training chains; decoding runs over whole texts


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; none if it has no letter, only signs such as fractions.

    Long stretches of letters, as in scripts without spaces, come in short pieces.
    """
    found = WORD.findall(text.lower())
    if not any(map(str.isalpha, found)) and not any(map(str.isalpha, "".join(found))):
        return []
    if max(map(len, found), default=0) <= WIDTH:
        return found
    return [piece for w in found for piece in ([w] if len(w) <= WIDTH else PIECES(w))]


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: prefixes and suffixes of 1 to 3 letters, letter bigrams, the word."""
    codes = np.array(words, dtype=f"<U{WIDTH}").view("<u4").reshape(len(words), WIDTH).astype(np.uint64)
    size = (codes > 0).sum(1)
    ends = np.take_along_axis(codes, (size[:, None] - np.arange(1, 4)) % WIDTH, 1)
    ends[np.arange(3) >= size[:, None]] = 0
    prime = np.uint64(0x100000001B3)

    def hashed(parts, kind):
        h = np.full(len(words), 0xCBF29CE484222325 + kind, np.uint64)
        for part in parts:
            h = (h ^ part) * prime
        return (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)

    columns = [hashed(codes[:, :n].T, n) for n in (1, 2, 3)] + [hashed(ends[:, :n].T, 3 + n) for n in (1, 2, 3)]
    columns += [hashed(codes[:, i:i + 2].T, 7) for i in range(8)] + [hashed(codes.T, 8)]
    return np.stack(columns, 1).astype(np.int64)


@dataclass
class LanguageModel:
    """``weights`` by feature and language, ``switch`` by previous and next language."""

    languages: list[str]
    weights: np.ndarray
    switch: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        return self.weights[word_features(words)].sum(1)

    def posteriors(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of all words of some texts, and the text of each row.

        Texts run side by side: row block t holds word t of every text that has
        one, the longest first.
        """
        sizes = np.array([len(w) for w in lists], np.int64)
        order = np.argsort(-sizes, kind="stable")
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        begins = np.concatenate([[0], np.cumsum(sizes)])[:-1][order]
        at = np.concatenate([begins[:n] + t for t, n in enumerate(running)] or [np.zeros(0, np.int64)])
        words = pa.array([w for ws in lists for w in ws], pa.string()).dictionary_encode()
        emit = np.exp(normal(self.scores(words.dictionary.to_pylist()))) if len(words) else np.zeros((0, 1))
        emit = emit.astype(np.float32)[words.indices.to_numpy()[at]]
        switch = np.exp(self.switch).astype(np.float32)
        blocks = np.concatenate([[0], np.cumsum(running)]).tolist()
        ahead = np.empty_like(emit)
        for t, (a, b) in enumerate(zip(blocks, blocks[1:])):
            p = emit[a:b] if not t else (ahead[last:last + b - a] @ switch) * emit[a:b]
            ahead[a:b] = p / p.sum(1, keepdims=True)
            last = a
        back = np.ones_like(emit)
        for a, b, c in reversed(list(zip(blocks, blocks[1:], blocks[2:]))):
            p = (back[b:c] * emit[b:c]) @ switch.T
            back[a:a + c - b] = p / p.sum(1, keepdims=True)
        both = ahead * back
        text = np.concatenate([order[:n] for n in running] or [np.zeros(0, np.int64)])
        return both / both.sum(1, keepdims=True), text


def normal(scores: np.ndarray) -> np.ndarray:
    """Scores with 0 for the best label, floored so that probabilities stay above zero."""
    return np.maximum(scores - scores.max(-1, keepdims=True), -20)


def fit_language_model(labelled: list[tuple[str, str]], passes: int = 4, rate: float = 0.3,
                       decay: float = 1e-4) -> LanguageModel:
    """Maximum-likelihood fit on (text, language) pairs by AdaGrad over short chains of words."""
    languages = sorted({lang for _, lang in labelled})
    k = len(languages)
    words, gold = [], []
    for text, lang in labelled:
        found = words_of(text)
        found = found[:len(found) // CHAIN_WORDS * CHAIN_WORDS] or (found * CHAIN_WORDS)[:CHAIN_WORDS]
        words += found
        gold += [languages.index(lang)] * (len(found) // CHAIN_WORDS)
    model = LanguageModel(languages, np.zeros((1 << BITS, k), np.float32), np.zeros((k, k)))
    if not words:
        return model
    coded = pa.array(words).dictionary_encode()
    features = word_features(coded.dictionary.to_pylist())
    chains, gold = coded.indices.to_numpy().reshape(-1, CHAIN_WORDS), np.array(gold)
    seen, seen_switch, rng = np.full_like(model.weights, 1e-2), np.full((k, k), 1e-2), np.random.default_rng(1)
    for _ in range(passes):
        for some in np.array_split(rng.permutation(len(chains)), -(-len(chains) // 1000)):
            used, local = np.unique(chains[some], return_inverse=True)
            local = local.reshape(len(some), CHAIN_WORDS)
            emit = np.exp(normal(model.weights[features[used]].sum(1)))[local]
            switch = np.exp(model.switch)
            ahead, back = emit.copy(), np.ones_like(emit)
            for t in range(CHAIN_WORDS):
                if t:
                    ahead[:, t] *= ahead[:, t - 1] @ switch
                ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            for t in range(CHAIN_WORDS - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * emit[:, t + 1]) @ switch.T
                back[:, t] /= back[:, t].sum(1, keepdims=True)
            wrong = ahead * back
            wrong /= wrong.sum(2, keepdims=True)
            pairs = ahead[:, :-1, :, None] * switch * (back * emit)[:, 1:, None, :]
            step_switch = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
            step_switch -= np.diag(np.bincount(gold[some], minlength=k) * (CHAIN_WORDS - 1.0))
            wrong[np.arange(len(some)), :, gold[some]] -= 1
            by_word = np.stack([np.bincount(local.ravel(), wrong[..., i].ravel(), len(used)) for i in range(k)], 1)
            flat = features[used].ravel()
            step = np.stack([np.bincount(flat, np.repeat(by_word[:, i], features.shape[1]), 1 << BITS)
                             for i in range(k)], 1) / len(some) + decay * model.weights
            seen += step ** 2
            model.weights -= (rate * step / np.sqrt(seen)).astype(np.float32)
            # Training texts hardly switch, so the pull to equal transitions is strong.
            step_switch = step_switch / len(some) + 0.5 * model.switch
            seen_switch += step_switch ** 2
            model.switch -= rate * step_switch / np.sqrt(seen_switch)
    return model


def learn_languages(docs: DataFrame, most: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on at most ``most`` labelled texts that are not held out."""
    chosen = training_rows(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id"), "doc_id", most)
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id")
    known = rows.where("text IS NOT NULL AND lang IS NOT NULL").orderBy("doc_id", "lang", F.xxhash64("text"))
    return fit_language_model([(r.text, r.lang) for r in known.limit(most).collect()])


def text_languages(m: LanguageModel, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By text the number of its language (that of ``und`` for none) and the score; then word posteriors."""
    n = len(lists)
    best, score = np.full(n, len(m.languages)), np.zeros(n)
    if not m.languages or not any(lists):
        return best, score, np.zeros((0, 1)), np.zeros(0, np.int64)
    p, text = m.posteriors(lists)
    mass = np.stack([np.bincount(text, p[:, i], n) for i in range(p.shape[1])], 1)
    known = mass.sum(1) > 0
    best[known] = mass[known].argmax(1)
    score[known] = np.minimum(1, mass[known].max(1) / mass[known].sum(1))
    return best, score, p, text


def label_languages(docs: DataFrame, model: LanguageModel, runs: bool = True) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and, if asked for, ``runs`` of every row.

    The prediction is the language with most probability mass over the words,
    the score its share.  ``runs`` lists stretches of words in one language
    (``lang``, ``first_word``, ``n_words``).  A text that is null or has no
    letter gets ``und``, score 0 and no runs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    run_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def label(batches):
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in by_bytes(batches):
            lists = [words_of(t) for t in texts(batch)]
            best, score, p, text = text_languages(m, lists)
            stretches = [[] for _ in lists]
            if runs and len(p):
                by_text = np.argsort(text, kind="stable")
                path = np.split(p.argmax(1)[by_text], np.cumsum([len(x) for x in lists])[:-1])
                for i, labels in enumerate(path):
                    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
                    stretches[i] = [{"lang": names[labels[a]], "first_word": a, "n_words": b - a}
                                    for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()), pa.array(score),
                                   pa.array(stretches, run_type)], ["doc_id", "lang_pred", "score", "runs"])

    out = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
               "runs array<struct<lang:string,first_word:int,n_words:int>>")
    return out if runs else out.drop("runs")


def known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with a score of at least ``least``.

    Null texts and texts without a letter go.  If no row has a language to
    learn from, none stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))
    column = docs.columns.index("text")

    def keep(batches):
        for batch in by_bytes(batches, column):
            best, score, *_ = text_languages(shared.value, [words_of(t) for t in texts(batch, column)])
            yield batch.filter(pa.array((best < len(shared.value.languages)) & (score >= least)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, with the fold that the model never saw marked."""
    docs = read_table(spark, data_dir, "documents")
    found = label_languages(docs, learn_languages(docs), runs=False)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
