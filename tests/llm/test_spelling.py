"""Spelling variants against a comparison of all pairs."""

import random

from tallyard.llm import spelling


def _deletions(word):
    return {word[:i] + word[i + 1:] for i in range(len(word))}


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in _deletions(b) or b in _deletions(a)


def plain_variants(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def _found(spark, counts):
    return spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 16)
    draw = random.Random(2)
    words = {"".join(draw.choices("abcnéÿ÷", k=draw.randrange(5, 8))) for _ in range(500)}
    words |= {"".join(draw.sample("letrasin", 8)) for _ in range(200)}   # one block, as all letters are the same
    words |= {"x" * 5000, "x" * 5001, "x" * 4999 + "y", "aaaaa", "aaaaaa", "aaaaaaa"}
    counts = {w: draw.choice([3, 3, 4, 6, 6, 12, 25, 100, 1000]) for w in sorted(words)}
    found = _found(spark, counts)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == plain_variants(counts) and found.count() == len(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = {"b" * i + "a" * (30 - i): 3 * 2 ** i for i in range(31)}
    assert {tuple(r) for r in _found(spark, chain).collect()} == plain_variants(chain)
    assert _found(spark, {"alone": 3}).collect()[0][:] == ("alone", None, "alone", 3, 0, None)


def test_words_of_odd_rows(spark, odd_docs, no_docs):
    rows = spark.createDataFrame([("ÀB-Ab×c 1łé",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(spelling.lower_runs(rows.text)).collect()] == [["Àb", "ab×c", "é"], None, []]
    words = odd_docs.selectExpr("explode(split(text, ' ')) AS word")
    assert {r.word: r.n for r in spelling.count_words(words, 4, 4).collect()} == {"word": 60_000}
    empty = spelling.count_words(no_docs.selectExpr("text AS word"))
    assert spelling.group_variants(empty).count() == 0
