"""Near-duplicate texts by SimHash: all pairs of fingerprints within a few differing bits.

Fingerprints are compared exactly.  The distinct ones are dealt into blocks, and a task compares
two blocks.  In it, fingerprints with the same number of set bits in each quarter form a tile.
Two fingerprints differ in at least as many bits as their counts do, so tiles whose counts differ
beyond the radius are skipped; the others are compared with an exclusive or and a bit count.  A
task returns a spanning forest of the links that it finds, never all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import map_slices
from tallyard.operators.graph import connected_components

BLOCK = 1 << 18
LEAST_BLOCKS = 6
_SIDE = 17  # a quarter has 0 to 16 set bits
_TILE = 1 << 20


def fingerprint(text: bytes, words_per_shingle: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 of all word shingles; zero without a word."""
    words = text.lower().split()  # bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts, ends[words_per_shingle - 1:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every whole text; a null text is empty."""
    def work(piece: pa.RecordBatch) -> dict:
        found = np.array([fingerprint((t or "").encode(), words_per_shingle)
                          for t in piece.column("text").to_pylist()], np.uint64)
        return {"doc_id": piece.column("doc_id"), "fingerprint": found.view(np.int64)}

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_slices(named, "text", "doc_id long, fingerprint long", lambda: work)


def _quarters(prints: np.ndarray) -> np.ndarray:
    """Set bits in each quarter of the fingerprints."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int64)


def _nearby(radius: int) -> np.ndarray:
    """Differences of the first three counts within the radius, and what is left for the fourth."""
    span = np.arange(-radius, radius + 1)
    steps = np.stack(np.meshgrid(span, span, span, indexing="ij"), axis=-1).reshape(-1, 3)
    left = radius - np.abs(steps).sum(axis=1)
    return np.column_stack([steps, left])[left >= 0]


def close_pairs(one: np.ndarray, other: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all fingerprints of both arrays that differ in at most `radius` bits."""
    if not len(one) or not len(other):
        return
    place = _SIDE ** np.arange(3, -1, -1)
    codes = _quarters(other) @ place
    order = np.argsort(codes, kind="stable")
    codes, ranked = codes[order], other[order]
    own = _quarters(one)
    own_codes = own @ place
    own_order = np.argsort(own_codes, kind="stable")
    edges = [0, *(np.flatnonzero(np.diff(own_codes[own_order])) + 1).tolist(), len(one)]
    steps = _nearby(radius)
    for a, b in zip(edges, edges[1:]):
        rows = own_order[a:b]
        counts = own[rows[0]]
        lead = counts[:3] + steps[:, :3]
        fits = ((lead >= 0) & (lead < _SIDE)).all(axis=1)
        base = lead[fits] @ place[:3]
        low = np.searchsorted(codes, base + np.maximum(counts[3] - steps[fits, 3], 0))
        high = np.searchsorted(codes, base + np.minimum(counts[3] + steps[fits, 3], _SIDE - 1), "right")
        sizes = high - low
        total = int(sizes.sum())
        if not total:
            continue
        near = np.arange(total) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        tile = ranked[near]
        step = max(1, _TILE // total)
        for i in range(0, len(rows), step):
            x, y = np.nonzero(np.bitwise_count(one[rows[i:i + step], None] ^ tile) <= radius)
            if len(x):
                yield rows[i + x], order[near[y]]


def _join(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Merge the groups of linked places; root holds the smallest place of each group."""
    while True:
        u, v = root[u], root[v]
        apart = u != v
        if not apart.any():
            return
        u, v = u[apart], v[apart]
        np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def linked(one: np.ndarray, other: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what close pairs connect: fingerprints and the root of their group.

    Compares both arrays, or the pairs within the first if there is no other.
    """
    prints = one if other is None else np.concatenate([one, other])
    root = np.arange(len(prints))
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for x, y in close_pairs(one, one if other is None else other, radius):
        y = y if other is None else y + len(one)
        new = root[x] != root[y]
        if new.any():
            waiting.append((x[new], y[new]))
            held += len(waiting[-1][0])
        if held > _TILE:
            _join(root, *map(np.concatenate, zip(*waiting)))
            waiting, held = [], 0
    if waiting:
        _join(root, *map(np.concatenate, zip(*waiting)))
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def similar_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that connect all within the radius."""
    count = prints.count()
    blocks = max(LEAST_BLOCKS, -(-count // BLOCK))
    block = F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (prints.select("fingerprint", block.alias("block")).select("*", other.alias("other"))
             .select("fingerprint", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second"),
                     (F.col("block") > F.col("other")).alias("later")))

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        later = table.column("later").to_numpy()
        alone = table.column("first")[0] == table.column("second")[0]
        src, dst = linked(values[~later], None if alone else values[later], radius)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return dealt.groupBy("first", "second").applyInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's fingerprint and the smallest id that links of similar fingerprints reach.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, one row for each input
    row.  Texts without a word have the fingerprint zero and link like others.  Rows with a null
    id get the component of their fingerprint, null if all its ids are null.
    """
    found = fingerprints(docs, words_per_shingle, id_col, text_col).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    links = similar_prints(distinct, radius)
    groups = connected_components(distinct.select(F.col("fingerprint").alias("node")), links)
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_print = named.join(least, "component").select("fingerprint", "component_id")
    return found.join(of_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
