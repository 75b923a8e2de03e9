"""Spelling variants among the words of all documents, by blocked Gram matrices of letter counts.

One edit changes how often letters stand in a word by little: the squared distance of the letter
counts is 1 for an inserted or deleted letter and 2 for a replaced one.  Products of blocks of such
counts give the distances of all their words at once, and only pairs that pass are compared letter
by letter.  Blocks hold words of one length with equally many letters from each of a few groups of
letters.  An edit leads to the same block or to a known neighbour, so other blocks never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = r"[a-zÀ-ÿ]+"
#: Letters are the characters a-z and U+00C0 to U+00FF, each of which is one Latin-1 byte.
_LETTER = np.zeros(256, np.int64)
_LETTER[0x61:0x7B], _LETTER[0xC0:] = np.arange(26), np.arange(26, 90)
LETTERS = 90
GROUPS = 6
#: A fuller block is dealt to several, each of which meets all that its neighbours hold.
BLOCK = 4096
_STRIPE = 1024    # words compared with a block at a time
TASK = 10_000     # words whose blocks make up a task, on average
_CELL = np.random.default_rng(11).integers(1, 1 << 63, GROUPS, dtype=np.uint64)
#: From a word's own block to those that a letter more, or another letter, can lead to.
_MOVES = np.concatenate([_CELL, np.subtract(*_CELL[np.array(np.triu_indices(GROUPS, 1))])])
_MEMBER, _FELLOW, _VISITOR = 0, 1, 2


def lower_runs(text: Column) -> Column:
    """The runs of letters in a text, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_RUN), F.lit(0))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for words that are long and frequent enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _letter_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each letter stands in each word, and the lengths of the words."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    letter = _LETTER[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    row = np.repeat(np.arange(len(words)), length)
    return np.bincount(row * LETTERS + letter, minlength=len(words) * LETTERS).reshape(-1, LETTERS), length


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word as a member of its block, as one that meets its fellows, and as a visitor of others."""
    group = np.arange(LETTERS) % GROUPS
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            piece = batch.slice(at, BLOCK)
            counts, _ = _letter_counts(piece.column("word").to_pylist())
            own = np.stack([counts[:, group == g].sum(axis=1) for g in range(GROUPS)], 1).astype(np.uint64) @ _CELL
            row = np.tile(np.arange(len(own)), 2 + len(_MOVES))
            cells = np.concatenate([own, own, *(own + move for move in _MOVES)]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "cell": cells, "part": np.minimum(np.arange(len(cells)) // len(own), _VISITOR).astype(np.int32),
                "word": piece.column("word").take(pa.array(row)), "n": piece.column("n").take(pa.array(row))})


def _characters(words: list[str]) -> np.ndarray:
    """Words as rows of bytes, which end in at least one zero."""
    encoded = np.array([word.encode("latin-1") for word in words])
    return np.pad(encoded.view(np.uint8).reshape(len(words), -1), ((0, 0), (0, 1)))


def _one_edit(one: np.ndarray, other: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether exactly one replaced character, or one more where the other word is longer, tells rows apart."""
    differs = one != other
    first = differs.argmax(axis=1)
    shifted = (one[:, :-1] != other[:, 1:]) & (np.arange(one.shape[1] - 1) >= first[:, None])
    return np.where(longer, ~shifted.any(axis=1), differs.sum(axis=1) == 1)


def _near(counts: np.ndarray, length: np.ndarray, visiting: np.ndarray, its_length: np.ndarray) -> tuple:
    """Pairs whose letter counts are as far apart as one edit takes them."""
    # Single precision is exact as long as the squares of the counts are small.
    exact = np.float32 if max(length.max(), its_length.max()) < 2000 else np.float64
    a, b = visiting.astype(exact), counts.astype(exact)
    distance = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.nonzero(distance == 2 - (its_length[:, None] != length))


def _pairs(words: list[str], counts: np.ndarray, length: np.ndarray, members: tuple, fellows: bool
           ) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words and of the members of a block that are one edit apart."""
    i, j = _near(members[2], members[3], counts, length)
    if fellows:   # they meet twice
        once = np.flatnonzero([words[a] < members[0][b] for a, b in zip(i.tolist(), j.tolist())])
        i, j = i[once], j[once]
    if not len(i):
        return i, j
    both = _characters([*words, *members[0]])
    near = np.zeros(len(i), bool)
    step = max(1, (1 << 22) // both.shape[1])
    for at in range(0, len(i), step):
        a, b = i[at:at + step], j[at:at + step]
        near[at:at + step] = _one_edit(both[a], both[len(words) + b], length[a] < members[3][b])
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of blocks that come one after the other, members before those that meet them."""
    held, members = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        words, n = batch.column("word").to_pylist(), batch.column("n").to_pylist()
        counts, length = _letter_counts(words)
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "tile", "part")]
        edges = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        pairs: list[tuple] = []
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(words)]):
            block, part = (keys[0][a], keys[1][a]), keys[2][a]
            if part == _MEMBER:
                own = words[a:b], n[a:b], counts[a:b], length[a:b]
                members = own if block != held else (
                    members[0] + own[0], members[1] + own[1], *map(np.concatenate, zip(members[2:], own[2:])))
                held = block
            elif block == held:
                for at in range(a, b, _STRIPE):
                    to = min(b, at + _STRIPE)
                    near = _pairs(words[at:to], counts[at:to], length[at:to], members, part == _FELLOW)
                    pairs += [(words[at + i], n[at + i], members[0][j], members[1][j])
                              for i, j in zip(*map(np.ndarray.tolist, near))]
        if pairs:
            yield pa.RecordBatch.from_pydict(dict(zip(("one", "one_n", "other", "other_n"), map(list, zip(*pairs)))))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that are one edit apart, once each: one, one_n, other, other_n."""
    placed = words.select("word", "n").mapInArrow(_place, "cell long, part int, word string, n long")
    tiles = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    crowded = (placed.where(F.col("part") == _MEMBER).groupBy("cell").agg(tiles.alias("tiles")).where("tiles > 1"))
    some_tile = F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1))).cast("int")
    all_tiles = F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)
    # At most one row for every BLOCK words, so it is small beside them.
    dealt = (placed.join(F.broadcast(crowded), "cell", "left")
             .select("cell", "part", "word", "n",
                     F.explode(F.when(F.col("part") == _MEMBER, F.array(some_tile)).otherwise(all_tiles))
                     .alias("tile")))
    # The work of a task is in comparing, so its number of bytes says little.
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), words.count() // TASK)
    return (dealt.repartition(tasks, "cell", "tile").sortWithinPartitions("cell", "tile", "part")
            .mapInArrow(_compare, "one string, one_n long, other string, other_n long"))


def _follow(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): where the forms of forms end.

    A form is at least twice as frequent as its word, which bounds the steps; each round doubles
    the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(max(2.0, math.log2(max(most, 2)))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = roots.checkpoint()
    return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The likely right form of each word, and the root where such forms end.

    Takes (word, n) with different words of the letters a-z and U+00C0 to U+00FF.  A word's form is
    its most frequent near word, one edit away, if that is at least `times` as frequent, `times`
    being 2 or more; of equally frequent ones it is the first in code point order.  Returns word,
    form, root, n, n_near and form_n.  An empty table gives an empty result.
    """
    words = words.checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("one").alias("word"), F.col("other").alias("near"), F.col("other_n").alias("near_n")
                        ).unionByName(pairs.select(F.col("other").alias("word"), F.col("one").alias("near"),
                                                   F.col("one_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    right = -F.col("best.less") >= times * F.col("n")
    judged = (words.join(best, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(right, F.col("best.near")).alias("form"),
                      F.when(right, -F.col("best.less")).alias("form_n"))).checkpoint()
    roots = _follow(judged.where("form IS NOT NULL"), judged.agg(F.max("n")).first()[0] or 0)
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
