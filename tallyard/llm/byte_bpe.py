"""Byte-level BPE: encoding texts to token ids and decoding them, exactly and in bulk.

A text is split into pre-tokens.  A minimal perfect hash finds those that are tokens as a whole;
the others are merged from single bytes, which are linked to their neighbours, by a heap of
possible merges.  Either way a pre-token is worked out once and remembered within the process.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import map_slices

#: How texts are split before merging; the published pattern of the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 800_000


class PerfectHash:
    """A minimal perfect hash of byte strings: hash, displace and compare.

    Keys fall into small buckets.  Each bucket has a displacement that sends its keys to places
    of their own, so n keys fill n places.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        self.buckets = n // 3 + 1
        hashes = self._hash(keys)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff((hashes % np.uint64(self.buckets))[order])) + 1)
        self.displacement = np.zeros(self.buckets, np.uint64)
        taken = np.zeros(n, bool)
        self.keys: list[bytes] = [b""] * n
        self.place_of = np.zeros(n, np.int64)
        tries = np.arange(1, 257, dtype=np.uint64)
        for group in sorted(groups, key=len, reverse=True):
            if not len(group):
                continue
            start = 0
            while True:
                shift = tries + np.uint64(start)
                at = self._place(hashes[group][None, :], shift[:, None])
                free = ~taken[at].any(axis=1)
                if len(group) > 1:
                    free &= (np.diff(np.sort(at, axis=1), axis=1) != 0).all(axis=1)
                if free.any():
                    break
                start += len(tries)
            best = int(free.argmax())
            taken[at[best]] = True
            self.displacement[hashes[group[0]] % np.uint64(self.buckets)] = shift[best]
            for key, place in zip(group.tolist(), at[best].tolist()):
                self.keys[place] = keys[key]
                self.place_of[place] = key

    @staticmethod
    def _hash(keys: Iterable[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)

    def _place(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shift * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def find(self, wanted: list[bytes]) -> list[int]:
        """The number of each key in the order given at first, or -1."""
        if not wanted or not self.size:
            return [-1] * len(wanted)
        hashes = self._hash(wanted)
        at = self._place(hashes, self.displacement[hashes % np.uint64(self.buckets)]).tolist()
        return [int(self.place_of[a]) if self.keys[a] == w else -1 for a, w in zip(at, wanted)]


class Merger:
    """Merges a piece's bytes into tokens: always the neighbours of lowest rank, the first of equals."""

    def __init__(self, ranks: dict[bytes, int]):
        self.rank = ranks.get
        self.single = [ranks.get(bytes([b]), -1) for b in range(256)]
        self.double = [{b: r for b in range(256) if (r := ranks.get(bytes([a, b]))) is not None}
                       for a in range(256)]

    def merge(self, piece: bytes) -> list[int]:
        n, rank = len(piece), self.rank
        token = [self.single[b] for b in piece]    # that begins here; -1 once it is merged away
        end = list(range(1, n + 1))                # of the token that begins here
        before = list(range(-1, n))                # where the token before it begins
        joint = [self.double[a].get(b, -1) for a, b in zip(piece, piece[1:])]  # rank with the next
        joint.append(-1)
        heap = [r << 32 | i for i, r in enumerate(joint) if r >= 0]
        heapify(heap)
        while heap:
            least = heappop(heap)
            i, r = least & 0xFFFFFFFF, least >> 32
            if joint[i] != r:
                continue  # one of the two has been merged with another since
            middle = end[i]
            stop = end[i] = end[middle]
            token[i] = r
            token[middle] = joint[middle] = joint[i] = -1
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i:end[stop]])) is not None:
                    joint[i] = r
                    heappush(heap, r << 32 | i)
            if i:
                left = before[i]
                if (r := rank(piece[left:stop])) is not None:
                    joint[left] = r
                    heappush(heap, r << 32 | left)
                else:
                    joint[left] = -1
        return [t for t in token if t >= 0]


class Tokenizer:
    """Encodes texts by a table of token ranks, without special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.words = list(ranks)
        self.whole = PerfectHash(self.words)
        self.merge = Merger(ranks).merge
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers in a row."""
        pieces = self.split(text)
        known = self.known
        new = [p for p in set(pieces) if p not in known]
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(pieces))
            raw = [p.encode() for p in new]
            for piece, own, word in zip(new, raw, self.whole.find(raw)):
                ids = [self.ranks[self.words[word]]] if word >= 0 else self.merge(own)
                known[piece] = pack(f"<{len(ids)}I", *ids)
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of lines with a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def _tokenizer(packed: bytes) -> Tokenizer:
    lines = map(bytes.split, packed.splitlines())
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(docs: DataFrame, ranks_path: str | None = None, keep_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers)
    and decoded_sha256 (of the decoded bytes), and with keep_ids also the ids as array<int>.  The
    driver reads the vocabulary file and sends it to the executors.  A null text is empty and has
    no tokens.  Repeated rows are kept.
    """
    with open(ranks_path or default_ranks(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        tokenizer = _tokenizer(shared.value)

        def work(piece: pa.RecordBatch) -> dict:
            out: dict = {"doc_id": piece.column("doc_id"), "n_tokens": [], "ids_sha256": [],
                         "decoded_sha256": []}
            ids = []
            for text in piece.column("text").to_pylist():
                packed = tokenizer.encode(text or "")
                out["n_tokens"].append(len(packed) // 4)
                out["ids_sha256"].append(hashlib.sha256(packed).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(tokenizer.decode(packed)).hexdigest())
                if keep_ids:
                    ids.append(np.frombuffer(packed, "<i4"))
            return out | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {})
        return work

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = named.schema["doc_id"].dataType.simpleString()
    return map_slices(named, "text", f"doc_id {kind}, n_tokens long, ids_sha256 string, "
                      "decoded_sha256 string" + ", ids array<int>" * keep_ids, prepare)
