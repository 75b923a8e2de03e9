"""Exact token counts of a text and of each of its beginnings, without encoding any of them again.

The last token of an encoded byte-level BPE text is the only token that ends there and goes with
the last token before it.  So one pass over a pre-token finds the last token and the number of
tokens at every place from those at earlier places.  A text's counts follow from those of its
pre-tokens.  Stored, they answer how many tokens a cut text has and where a budget ends.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import map_slices

#: How the vocabulary's library splits texts before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_BLANKS = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")
#: Bytes of remembered pre-tokens and of remembered neighbours, after which a process starts anew.
REMEMBERED = 160 << 20
_NEVER = 1 << 40


def _letters_of_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files of this kind."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts by the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, vocabulary: dict):
        byte = _letters_of_bytes()

        def raw(token: str) -> bytes:
            return bytes(map(byte.__getitem__, token))

        model = vocabulary["model"]
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        size = max(self.ids.values()) + 1
        # A merged token comes from two others at a certain time, single bytes from none.
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merges: dict[int, int] = {}
        for when, pair in enumerate(model["merges"]):
            a, b = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            whole, one, other = self.ids[a + b], self.ids[a], self.ids[b]
            self.merges[one << 32 | other] = when
            self.made[whole], self.left[whole], self.right[whole] = when, one, other
        self.size = [0] * size
        self.ending = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.size[i] = len(token)
            self.ending.add_word(token.decode("latin-1"), i)
        self.ending.make_automaton()
        special = [t["content"] for t in vocabulary["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(PATTERN).findall
        self.together: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _neighbours(self, one: int, other: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged side by side.

        Goes back in time: undoes the later merge of the two, and looks whether the tokens that
        then touch would have been merged with each other first.
        """
        until, first = _NEVER, False
        while True:
            joined = self.merges.get(one << 32 | other, _NEVER)
            if joined < until or (joined == until < _NEVER and first):
                return False
            if self.made[one] > self.made[other]:
                until, first, one = self.made[one], False, self.right[one]
            elif self.made[other] >= 0:
                until, first, other = self.made[other], True, self.left[other]
            else:
                return True

    def _count(self, piece: str) -> bytes:
        """Tokens of every beginning of a pre-token, one 32-bit number for each code point."""
        data = piece.encode()
        last, count = [-1], [0]
        together, size, done = self.together, self.size, -1
        # All tokens that end at a place come one after the other; exactly one of them fits.
        for end, token in self.ending.iter(data.decode("latin-1")):
            if end == done:
                continue
            start = end + 1 - size[token]
            before = last[start]
            if before >= 0:
                pair = before << 32 | token
                if (fits := together.get(pair)) is None:
                    fits = together[pair] = self._neighbours(before, token)
                if not fits:
                    continue
            last.append(token)
            count.append(count[start] + 1)
            done = end
        if len(data) > len(piece):
            ends = np.append(np.frombuffer(data, np.uint8)[1:] & 0xC0 != 0x80, True)
            return np.array(count[1:], "<i4")[ends].tobytes()
        if piece in ("'re", "'ve", "'ll"):
            count[2] = 2  # without its last letter this is a mark and a word
        return array("i", count[1:]).tobytes()

    def _counts_of(self, pieces: list[str]) -> bytes:
        known = self.known
        if new := [p for p in set(pieces) if p not in known]:
            if self.held + 110 * len(self.together) > REMEMBERED:
                known.clear()
                self.together.clear()
                self.held, new = 0, list(set(pieces))
            for piece in new:
                known[piece] = found = self._count(piece)
                self.held += 200 + len(piece) + len(found)
        return b"".join(map(known.__getitem__, pieces))

    def _plain_counts(self, text: str) -> np.ndarray:
        """Counts for every beginning of a text without special tokens."""
        if not text:
            return np.zeros(0, np.int64)
        pieces = self.split(text)
        counts = np.frombuffer(self._counts_of(pieces), "<i4").astype(np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        own = counts[np.cumsum(sizes) - 1]
        counts += np.repeat(np.cumsum(own) - own, sizes)
        # White space before a word gives its last character to the word; cut there, it is whole.
        for blank in _BLANKS.finditer(text):
            start, end = blank.span()
            whole = np.frombuffer(self._counts_of([blank[0]]), "<i4")[-1]
            counts[end - 1] = whole + (counts[start - 1] if start else 0)
        return counts

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of text[:1], text[:2] and so on to the whole text."""
        if self.special is None or not (found := list(self.special.finditer(text))):
            return self._plain_counts(text)
        parts, base, start = [], 0, 0
        for special in found:
            before = text[start:special.start()]
            parts.append(base + self._plain_counts(before))
            # Cut inside, the special token is plain text that goes on from the last pre-token.
            tail = self.split(before)[-1] if before else ""
            cut = self._plain_counts(tail + special[0][:-1])[len(tail):]
            own = self._plain_counts(tail)
            base = int(parts[-1][-1]) if len(parts[-1]) else base
            parts += [base - (own[-1] if len(own) else 0) + cut, [base + 1]]
            base, start = base + 1, special.end()
        return np.concatenate([*parts, base + self._plain_counts(text[start:])]).astype(np.int64)


@lru_cache(maxsize=2)
def _counter(file: bytes) -> PrefixCounter:
    return PrefixCounter(json.loads(file))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _map_texts(docs: DataFrame, path: str | None, id_col: str, text_col: str, columns: dict[str, str],
               describe: Callable[[str, np.ndarray], tuple]) -> DataFrame:
    """Apply a function of a text and its counts to all texts; it returns the values of `columns`."""
    with open(path or default_vocabulary(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        counter = _counter(shared.value)

        def work(piece: pa.RecordBatch) -> dict:
            found = [describe(t, counter.counts(t)) for t in (t or "" for t in piece.column("text").to_pylist())]
            return {"doc_id": piece.column("doc_id")} | dict(zip(columns, map(list, zip(*found))))
        return work

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = named.schema["doc_id"].dataType.simpleString()
    return map_slices(named, "text", f"doc_id {kind}, " + ", ".join(map(" ".join, columns.items())), prepare)


def count_prefixes(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, counts): the number of tokens of every beginning of each text, to be stored.

    The n-th entry belongs to the first n code points.  A null text is empty and has no entries.
    Repeated rows are kept, and an empty table gives an empty result.
    """
    return _map_texts(docs, vocabulary, id_col, text_col, {"counts": "array<int>"}, lambda _, counts: (counts.astype(np.int32),))


def tokens_of_cut(counts: Column, characters: int) -> Column:
    """From stored counts: the tokens of the text cut after so many code points."""
    return F.when(F.lit(characters) < 1, 0).otherwise(
        F.coalesce(F.get(counts, F.least(F.lit(characters), F.size(counts)) - 1), F.lit(0)))


def cut_to_budget(counts: Column, tokens: int) -> Column:
    """From stored counts: the most code points that a text can keep within so many tokens."""
    fitting = F.transform(counts, lambda n, i: F.when(n <= tokens, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fitting), F.lit(0))


def count_tokens(docs: DataFrame, limit: int = 512, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, whether they are over a limit, and how much of it is within.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit and chars_in_limit, the code points of
    the longest beginning with at most `limit` tokens.  Special tokens that stand in a text count
    as one token each; none is added.  The driver reads the vocabulary file and sends it to the
    executors.  A null text is empty.  Repeated rows are kept, and an empty table gives an empty
    result.
    """
    def describe(text: str, counts: np.ndarray) -> tuple:
        total = int(counts[-1]) if len(counts) else 0
        within = len(text) if total <= limit else int(np.flatnonzero(np.append(0, counts) <= limit)[-1])
        return len(text.encode()), total, total > limit, within

    return _map_texts(docs, vocabulary, id_col, text_col,
                      {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean", "chars_in_limit": "long"},
                      describe)
