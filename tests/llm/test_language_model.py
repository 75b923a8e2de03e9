"""The network's slopes and probabilities, and scores against plain counts on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyard.llm import gated_network as net
from tallyard.llm.language_model import count_words, score_texts, train, vocabulary_of


def _small_weights():
    return {k: v.astype(np.float64) for k, v in net.initial(np.arange(1, net.TOKENS + 1)).items()}


def test_probabilities_of_all_tokens_sum_to_one():
    state = np.random.default_rng(1).normal(size=(1, net.HIDDEN)).astype(np.float32)
    weights = net.initial(np.arange(1, net.TOKENS + 1))
    found = net.log_probabilities(weights, np.repeat(state, net.TOKENS, 0), np.arange(net.TOKENS))
    assert abs(np.exp(found).sum() - 1) < 1e-4


def test_slopes_match_differences():
    weights = _small_weights()
    rng = np.random.default_rng(2)
    goal = rng.integers(0, net.TOKENS, (5, 3))
    given = np.vstack([np.full(3, net.START), goal[:-1]])
    slope, _ = net._slopes(weights, given, goal, np.zeros((3, net.HIDDEN)))
    for name, at in (("state", (3, 7)), ("classes", (2, 5)), ("inputs", (int(goal[1, 0]), 40)), ("class_bias", (9,))):
        values = []
        for step in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            values.append(-net.score(moved, list(goal.T)).sum())
        assert abs((values[0] - values[1]) / 2e-4 - slope[name][at]) < 1e-2


def test_state_is_carried_through_long_texts(monkeypatch):
    weights = net.initial(np.ones(net.TOKENS))
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, net.TOKENS, n) for n in (700, 1, 30, 30)]
    whole = net.score(weights, texts)
    monkeypatch.setattr(net, "_CHUNK", 8)
    assert np.allclose(whole, net.score(weights, texts), rtol=1e-4)
    assert np.allclose(whole, [net.score(weights, [t])[0] for t in texts], rtol=1e-4)


def test_every_token_is_learned_from_once(monkeypatch):
    monkeypatch.setattr(net, "_PART", 5000)
    texts = [np.arange(i, i + n) for i, n in enumerate((700, 1, 30, 4999, 333))]
    found = np.concatenate([goal.ravel() for _, goal in net._parts(texts)])
    assert sorted(found) == sorted(np.concatenate(texts))


def test_the_network_learns_from_every_text(spark):
    # Each made-up text has a word of its own, whose input weights move only if it is learned from.
    docs = spark.range(2000).select(F.xxhash64("id").alias("row"), F.concat(F.lit("w"), "id").alias("text"))
    vocabulary, _ = vocabulary_of(count_words(docs))
    moved = train(docs, vocabulary)["inputs"] != net.initial(vocabulary.shares())["inputs"]
    assert moved[1:2001].any(axis=1).all()


def test_scores_against_plain_counts(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = []
    for i in range(400):  # made-up texts in which each word foretells the next
        start = rng.randrange(50)
        texts.append((i, " ".join(f"Word{(start + k) % 50}" for k in range(40)) + f" rare{i}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    count = Counter(w for i, t in texts if i % 5 for w in [*t.lower().split(), None])
    size = sum(count.values()) + len(count) + 1
    for i, text in texts:
        tokens = [*text.lower().split(), None]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(count[t] > 0 for t in tokens))
        assert math.isclose(rows[i].base_score, sum(math.log10((count[t] + 1) / size) for t in tokens), rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    odd = score_texts(odd_docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 7 == 2).collect()
    assert len(odd) == odd_docs.count() and all(r.score < 0 for r in odd)
    assert {r.n_tokens for r in odd if r.doc_id in (100, 101, 102)} == {1}
    assert score_texts(no_docs, F.lit(False)).count() == 0
