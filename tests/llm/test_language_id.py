"""Language models against held-out texts, a plain computation of the smoothing, and odd rows."""

import random

import numpy as np

from tallyard.llm import language_id

# Made-up syllables stand for three languages.
SYLLABLES = {"xa": ["ba", "na", "to", "ki"], "yo": ["sch", "ung", "er", "ot"], "zu": ["lle", "que", "oi", "ba"]}


def _text(lang: str, rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


def test_held_out_texts_are_recognised_and_foreign_ones_rejected(spark, odd_docs):
    rng = random.Random(1)
    rows = [(i, _text(lang := "xa yo zu".split()[i % 3], rng), lang) for i in range(600)]
    schema = "doc_id long, text string, lang string"
    model = language_id.train(spark.createDataFrame(rows, schema), docs_per_language=100, check_docs=40)
    fresh = [(i, _text(lang := "xa yo zu".split()[i % 3], rng, 12), lang) for i in range(300)]
    found = language_id.identify(spark.createDataFrame(fresh, schema), model, carry=("lang",)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert np.mean([r.rejected for r in found]) < 0.01
    assert all(0 <= r.score <= 1 for r in found)
    names, score, rejected = model.predict(["wzx vwk gjf pdv " * 30, None, "", "12 34 !"])
    assert rejected.all() and names[1:] == ["und"] * 3 and not score[1:].any()
    odd = language_id.identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert {r.lang_pred for r in odd if r.doc_id in (100, 101, 102)} == {"und"}


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    grams = np.unique(rng.integers(97, 101, (60, language_id.ORDER)).astype(np.uint32), axis=0)
    counts = [(grams, rng.integers(1, 5, len(grams)))]
    chances, weights, floor = language_id.smooth(counts)
    model = language_id.Model(["a"], chances, weights, floor, np.zeros(1), 0.0, 1.0)
    for lead in ("aba", "ddd", "cab"):
        # The last letter's share is the difference that it makes to the sum.
        def total(text):
            return -model.entropies([text])[0][0, 0] * len(text)
        seen = sum(np.exp(total(lead + c) - total(lead)) for c in "abcd")
        assert 0.7 < seen <= 1.0001


def test_nothing_to_learn_from(no_docs, odd_docs):
    model = language_id.train(no_docs)
    assert {r.lang_pred for r in language_id.identify(odd_docs, model).collect()} == {"und"}
    assert language_id.identify(no_docs, model).count() == 0


def test_clashing_columns_and_rare_letters(spark):
    rng = random.Random(4)
    rows = [(i, _text("xa yo".split()[i % 2], rng), "xa yo".split()[i % 2], 1.0, 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, share double, count long")
    assert language_id.train(docs).languages == ["xa", "yo"]
    letters, _ = language_id.symbols_of(["\U00031350\U000323AF"])
    assert letters.tolist()[-2:] == [0x31350, 0x323AF]
