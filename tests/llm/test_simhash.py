"""Fingerprints and their groups against brute force."""

import random

import numpy as np
import xxhash

from tallyard.llm import simhash


def _plain(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lower.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark, odd_docs):
    rng = random.Random(5)
    rows = [r[:2] for r in odd_docs.collect()]
    for i in range(300):  # made-up texts, some of them with a word changed
        words = [f"w{rng.randint(0, 900)}" for _ in range(80)]
        for copy in range(rng.choice([1, 1, 3])):
            if copy:
                words[rng.randrange(80)] = "É"
            rows.append((1000 + 10 * i + copy, " ".join(words).title()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {t: _plain(t or "") for t in {t for _, t in rows}}
    assert sorted((r.doc_id or -1, r.fingerprint) for r in found) == sorted(
        (i or -1, f"{prints[t]:016x}") for i, t in rows)
    distinct = sorted(set(prints.values()))
    group = {p: p for p in distinct}
    changed = True
    while changed:
        changed = False
        for a in distinct:
            least = min(group[b] for b in distinct if (a ^ b).bit_count() <= 4)
            changed |= least < group[a]
            group[a] = min(least, group[a])
    smallest = {}
    for i, t in rows:
        if i is not None:
            smallest[group[prints[t]]] = min(i, smallest.get(group[prints[t]], i))
    assert all(r.component_id == smallest.get(group[int(r.fingerprint, 16)]) for r in found)


def test_no_close_pair_is_skipped():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 5), dtype=np.uint64), axis=1)
    other = np.concatenate([one ^ flips, one[:50]])
    want = {(i, j) for i in range(400) for j in range(450) if int(one[i] ^ other[j]).bit_count() <= 4}
    got = {p for x, y in simhash.close_pairs(one, other, 4) for p in zip(x.tolist(), y.tolist())}
    assert got == want and len(want) > 50


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
