"""Fault counts against a plain count, and the classifier on held-out texts."""

import random
import re
from collections import Counter

from tallyard.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered)


def test_counts_match_a_plain_count_and_good_texts_stay(spark, odd_docs):
    rng = random.Random(2)

    def made_up(good: bool) -> str:
        words = [rng.choice(["sun", "rain", "über", "river", "stone", "cloud"]) + rng.choice("abcdefgh") * 2
                 for _ in range(rng.randint(5, 60))]
        words += words[:rng.choice([0, 0, 7])]
        return rng.choice([" ", "\n"]).join(w if good else w + rng.choice(["$$$", "###", "|"]) for w in words)

    rows = [(i, made_up(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    classifier = quality_rules.train(docs, labels)
    found = {r.doc_id: r for r in quality_rules.judge(docs, classifier).collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and i % 3 > 0)
    odd = quality_rules.judge(odd_docs, classifier).collect()
    texts = sorted((r.doc_id or -1, _plain(r.text or "")) for r in odd_docs.collect())
    assert sorted((r.doc_id or -1, tuple(r[1:6])) for r in odd) == texts


def test_without_labels_only_the_base_rules_count(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    classifier = quality_rules.train(odd_docs, none)
    assert all(r.kept != r.base_failed for r in quality_rules.judge(odd_docs, classifier).collect())
    assert quality_rules.judge(no_docs, classifier).count() == 0
