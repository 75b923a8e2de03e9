"""Patterns against plain regular expressions, the random field on held-out examples, and masking."""

import itertools
import random
import re

import numpy as np

from tallyard.llm import crf, personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain(text):
    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in found.split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and pd.passes_luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15}[kind]()
    return {k: [m.span() for m in re.finditer(p, text) if good(k, m[0])] for k, p in PLAIN.items()}


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["1", "25", "0", "9.", "1.2.3.4", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "é", "_",
             "4111111111111111", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pd.well_formed(text) == _plain(text), text


def test_field_adds_other_spellings_and_leaves_other_numbers_alone():
    chain = pd.default_chain()
    right = 0
    table = [(t, s) for t, s in pd.example_table(600, seed=77) if not s or s[0][0] == "phone"]
    for text, spans in table:
        (_, full), = pd.find_all([text], chain)
        right += [(k, a, b) for k in pd.KINDS for a, b in full[k]] == spans
    assert right > 0.95 * len(table)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    chain = crf.Chain(["A", "B", "O"], {"x": 1, "y": 2, "z": 3}, rng.normal(size=(4, 3)), rng.normal(size=(4, 3)))
    for tokens in itertools.product("xyz", repeat=4):
        def score(path):
            steps = [chain.weights[chain.features[t], k] for t, k in zip(tokens, path)]
            return sum(steps) + chain.moves[-1, path[0]] + sum(chain.moves[a, b] for a, b in zip(path, path[1:]))
        best = max(map(score, itertools.product(range(3), repeat=4)))
        found, = chain.decode([[[t] for t in tokens]])
        assert abs(score([chain.labels.index(x) for x in found]) - best) < 1e-9


def test_masking_and_odd_rows(spark, odd_docs, no_docs):
    # Made-up person and numbers.
    text = "Write to ann.b@mail.example.com, +1 (555) 010-9999 or 10.0.0.7; order 12345."
    docs = spark.createDataFrame([(1, text, "x"), (2, None, None)], "doc_id long, text string, spans string")
    kept = {r.doc_id: r for r in pd.mask_personal_data(docs).collect()}
    assert kept[1].text == "Write to [EMAIL], [PHONE] or [IP]; order 12345." and kept[1].spans == "x"
    assert kept[2].text is None
    found = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    assert found[1].spans == "email:9:31,ip:54:62,phone:33:50"
    assert pd.find_personal_data(odd_docs).count() == odd_docs.count()
    assert pd.find_personal_data(no_docs).count() == 0
