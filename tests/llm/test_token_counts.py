"""Token counts of whole texts and of all their beginnings against the tokenizer library."""

import json
import random

import pytest
from tokenizers import Tokenizer

from tallyard.llm import token_counts

ODD = ["", None, " ", "  two  blanks\t\n x  ", "we're they'll I've it's 'tis", "naïve café 東京 🙂🙂 ok", "a" * 3000,
       "<|endoftext|>", "one <|endoftext|>two<|endoftext|><|endoftext|> ", "x 　 y\x1c\x1f z", "№ 12345 + 67%\r\n\r\n",
       "don't  stop   ", "'re", "\u0000\u0001", "aaaa bbbbbb the thethe"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_counts.default_vocabulary())


def _tokens(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


def test_every_beginning_has_the_tokens_that_encoding_it_gives(library):
    with open(token_counts.default_vocabulary()) as file:
        counter = token_counts.PrefixCounter(json.load(file))
    draw = random.Random(5)
    parts = ["the", "ing", " ", "  ", "\n", "'s", "'re", "1", "23", "é", "🙂", "Th", "er", "!", "--", "ation", "<|", "|>"]
    made_up = ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(150)]
    for text in [t for t in ODD if t and len(t) < 500] + made_up:
        assert counter.counts(text).tolist() == [_tokens(library, text[:n + 1]) for n in range(len(text))], text


def test_rows_of_whole_texts(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(docs, limit=5).collect()
    assert len(found) == len(rows)
    for row, (i, text, _) in zip(sorted(found, key=lambda r: r.doc_id), sorted(rows, key=lambda r: r[0])):
        text = text or ""
        n = _tokens(library, text)
        assert (row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) == (i, len(text.encode()), n, n > 5)
        within = [k for k in range(len(text) + 1) if k < 600 and _tokens(library, text[:k]) <= 5]
        assert row.chars_in_limit == (len(text) if n <= 5 else max(within))


def test_stored_counts_answer_cuts_and_budgets(spark, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    stored = token_counts.count_prefixes(docs)
    asked = stored.select("doc_id", token_counts.tokens_of_cut(stored.counts, 7).alias("cut"),
                          token_counts.cut_to_budget(stored.counts, 3).alias("fits")).collect()
    for row in asked:
        text = ODD[row.doc_id] or ""
        assert row.cut == _tokens(library, text[:7])
        assert row.fits == max(k for k in range(min(len(text), 600) + 1) if _tokens(library, text[:k]) <= 3)


def test_odd_rows(odd_docs, no_docs):
    rows = token_counts.count_tokens(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.n_tokens for r in rows if r.doc_id in (100, 101)} == {0}
    assert token_counts.count_tokens(no_docs).count() == 0
