"""Ranked word search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyard.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    holding, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(_terms(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * holding // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scored += [(-score, i is None, i or 0, i)] if score > 0 else []
        rows += [(item, rank + 1, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k])]
    return sorted(rows, key=str)


def _found(spark, docs, items, k):
    frame = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id string, text string"), k)
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 7)


def test_ranking_equals_plain_scoring(spark, small_blocks):
    draw = random.Random(3)
    words = [f"W{draw.randrange(10**4)}é"[:draw.randrange(2, 7)] for _ in range(300)]
    odds = [1 / (i + 1) for i in range(300)]

    def text(most):
        return draw.choice([" ", "-", "\n"]).join(draw.choices(words, odds, k=draw.randrange(most)))

    docs = [(i, text(60)) for i in range(900)] + [(900, None), (901, ""), (902, "--"), (None, text(30))]
    docs += [(1000 + i, docs[5][1]) for i in range(20)] + [(7, docs[7][1]), (2000, text(20_000))]
    items = [(str(i), text(25)) for i in range(30)] + [("3", text(9)), (None, text(9)), ("none", None), ("x", "zzz")]
    assert _found(spark, docs, items, 10) == plain_ranking(docs, items, 10)


def test_no_rows(spark):
    assert _found(spark, [], [("a", "b")], 3) == []
    assert _found(spark, [(1, "b")], [], 3) == []
    assert _found(spark, [(1, None)], [("a", "b")], 3) == []


def test_probing_skips_blocks_and_loses_nothing():
    draw = np.random.default_rng(1)
    ids = draw.permutation(3000).astype(np.int64)
    lists, whole = [], np.zeros(3000, np.int64)
    for t in range(12):
        places = np.sort(draw.choice(3000, draw.integers(5, 2900), replace=False)).astype("<u2")
        values = draw.integers(1, 1 << 19, len(places))
        most = np.maximum.reduceat(values, np.arange(0, len(places), lexical_search.BLOCK)).astype("<i8")
        weight = int(draw.integers(0, 5000 >> t))
        lists.append((weight, lexical_search.TermList(places.tobytes(), lexical_search._pack(values), most.tobytes())))
        whole[places] += weight * values
    found, score = lexical_search.search_shard(ids, lists, 10)
    best = np.lexsort((ids, -whole))[:10]
    assert found.tolist() == ids[best].tolist() and score.tolist() == whole[best].tolist()
