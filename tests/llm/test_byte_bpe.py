"""Token ids against the tiktoken library, and exact round trips."""

import random

import numpy as np
import pytest
import tiktoken

from tallyard.llm import byte_bpe


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.Tokenizer(byte_bpe.read_ranks(byte_bpe.default_ranks()))


def test_ids_match_the_library_and_decode_to_the_text(tokenizer):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", " ", "a" * 50_000, "ab" * 20_000, " \n" * 9000, "don't  stop\r\n\n x", "<|endoftext|>"]
    texts += ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(160, 0xD7FF), rng.randint(0x1F300, 0x1F6FF)]))
                      if rng.random() < 0.7 else rng.choice(" \n\t'1²Ⅷ\x85\xa0\x1c") for _ in range(rng.randint(1, 30)))
              for _ in range(3000)]
    for text in texts:
        ids = tokenizer.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert tokenizer.decode(ids) == text.encode()


def test_perfect_hash_is_minimal_and_exact():
    keys = [f"k{i}".encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.keys) == sorted(keys)
    assert table.find(keys) == list(range(5000))
    assert table.find([b"", b"k5000", b"other"]) == [-1] * 3


def test_odd_rows(odd_docs, no_docs):
    rows = byte_bpe.encode_texts(odd_docs, keep_ids=True).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_tokens == len(r.ids) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (100, 101)} == {0}
    assert byte_bpe.encode_texts(no_docs).count() == 0
