"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of four-character sequences.  All models share sorted arrays of
sequence hashes whose rows hold one log probability for each language, so one search scores a
character in every language.  The language with the lowest cross-entropy per character wins; a
text that even the winner finds more surprising than texts of that language ever are is rejected.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import map_slices

ORDER = 4
UNKNOWN = "und"
_START, _BLANK = 1, 32
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, ORDER, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache
def _symbols() -> np.ndarray:
    """For each code point its lower-case letter, or a blank."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _BLANK
                     for i in range(0x34000)], np.uint32)   # no letters lie beyond


def symbols_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with single blanks between words, and the text of each.

    Every text follows ORDER - 1 start marks, so no sequence spans two texts.
    """
    lead = "\x00" * (ORDER - 1)
    raw = np.frombuffer((lead + lead.join(t or "" for t in texts)).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(t or "") + ORDER - 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    table = _symbols()
    found = table[np.minimum(raw, len(table) - 1)]
    marks = np.zeros(len(raw), bool)
    first = np.cumsum(sizes) - sizes
    for i in range(ORDER - 1):
        marks[first + i] = True
    found[marks] = _START
    keep = np.ones(len(raw), bool)
    keep[1:] = (found[1:] != _BLANK) | (found[:-1] != _BLANK)
    return found[keep], owner[keep]


def _mixed(total: np.ndarray) -> np.ndarray:
    total ^= total >> np.uint64(29)
    total *= _MIX
    return total


def _ending_at(found: np.ndarray, at: np.ndarray | slice, length: int, back: int = 0) -> np.ndarray:
    """Hashes of the `length` symbols that end `back` places before each place."""
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total += found[at - (i + back)].astype(np.uint64) * _FACTORS[i]
    return _mixed(total)


class Sorted(NamedTuple):
    """Rows by hash: the sorted hashes, their rows, and the first place of each leading part."""
    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, hashes: np.ndarray, rows: np.ndarray) -> "Sorted":
        order = np.argsort(hashes)
        hashes = hashes[order]
        bits = max(1, int(len(hashes)).bit_length() + 1)
        shift = np.uint64(64 - bits)
        first = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << shift)
        return cls(np.append(hashes, np.uint64(2**64 - 1)), np.concatenate([rows[order], rows[:1] * 0]),
                   first.astype(np.int32), shift)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash and whether it is there."""
        at = self.first[wanted >> self.shift]
        late = np.flatnonzero(self.hashes[at] < wanted)
        while len(late):
            at[late] += 1
            late = late[self.hashes[at[late]] < wanted[late]]
        return at, self.hashes[at] == wanted


class Model(NamedTuple):
    languages: list[str]
    sequences: list[Sorted]  # by length - 1: log probability of the last symbol
    contexts: list[Sorted]   # by length of the sequence - 1: log weight of the shorter sequence
    floor: float
    limit: np.ndarray        # highest cross-entropy of accepted texts
    spread: float            # added to the limit, over the root of the length
    sharpness: float

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability of a symbol in each language, and the letters of each text."""
        found, owner = symbols_of(texts)
        at = np.flatnonzero(found != _START)
        total = np.zeros((len(at), len(self.languages)), np.float32)
        left = np.arange(len(at))
        for length in range(ORDER, 0, -1):
            table = self.sequences[length - 1]
            place, there = table.find(_ending_at(found, at[left], length))
            total[left[there]] += table.rows[place[there]]
            left = left[~there]
            if length > 1 and len(left):
                weights = self.contexts[length - 1]
                place, there = weights.find(_ending_at(found, at[left], length - 1, 1))
                total[left[there]] += weights.rows[place[there]]
        total[left] += self.floor
        owner = owner[at]
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        upto = np.zeros((len(at) + 1, total.shape[1]))
        np.cumsum(total, axis=0, dtype=np.float64, out=upto[1:])
        symbols = np.maximum(np.diff(edges), 1)
        letters = np.bincount(owner[found[at] != _BLANK], minlength=len(texts))
        return -(upto[edges[1:]] - upto[edges[:-1]]) / symbols[:, None], letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        gap = (entropy - lowest[:, None]) * np.sqrt(np.maximum(letters, 1))[:, None] * self.sharpness
        score = 1 / np.exp(-np.minimum(gap, 700)).sum(axis=1)
        none = letters == 0
        rejected = none | (lowest > self.limit[best] + self.spread / np.sqrt(np.maximum(letters, 1)))
        names = [UNKNOWN if n else self.languages[b] for n, b in zip(none, best)]
        return names, np.where(none, 0.0, score), rejected


def _count_sequences(piece: pa.RecordBatch) -> dict:
    """How often each sequence of ORDER symbols occurs in each language of the piece."""
    langs = piece.column("lang").to_pylist()
    texts = piece.column("text").to_pylist()
    out = {"lang": [], "sequence": [], "n": []}
    for lang in sorted(set(langs)):
        found, _ = symbols_of([t for t, x in zip(texts, langs) if x == lang])
        at = np.flatnonzero(found != _START)
        grams = np.stack([found[at - i] for i in range(ORDER)], axis=1)
        unique, n = np.unique(np.ascontiguousarray(grams).view(f"V{4 * ORDER}").ravel(), return_counts=True)
        out["lang"] += [lang] * len(unique)
        out["sequence"] += [x.tobytes() for x in unique]
        out["n"] += n.tolist()
    return {"lang": pa.array(out["lang"], pa.string()), "sequence": pa.array(out["sequence"], pa.binary()),
            "n": pa.array(out["n"], pa.int64())}


def _hash_rows(grams: np.ndarray) -> np.ndarray:
    """The hash that _ending_at gives to these symbols, the last symbol first."""
    total = np.zeros(len(grams), np.uint64)
    for i in range(grams.shape[1]):
        total += grams[:, i].astype(np.uint64) * _FACTORS[i]
    return _mixed(total)


def _grouped(hashes: np.ndarray, values: np.ndarray) -> Sorted:
    """Sums of the rows of values by hash."""
    unique, inverse = np.unique(hashes, return_inverse=True)
    return Sorted.of(unique, np.stack(
        [np.bincount(inverse, v, len(unique)) for v in values.T], axis=1))


def smooth(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[Sorted], list[Sorted], float]:
    """Interpolated Kneser-Ney tables from the sequences (last symbol first) and counts by language."""
    grams_by_length: list[np.ndarray] = []
    chances, weights = [], []
    alphabet = len(np.unique(np.concatenate([g[:, 0] for g, _ in counts]))) + 1
    per_language = [{ORDER: (g, n.astype(float))} for g, n in counts]
    for own in per_language:
        for length in range(ORDER - 1, 0, -1):  # shorter ones count the symbols that precede them
            unique, n = np.unique(own[length + 1][0][:, :length], axis=0, return_counts=True)
            own[length] = (unique, n.astype(float))
    below: list[np.ndarray] | None = None
    previous: Sorted | None = None
    for length in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([own[length][0] for own in per_language]), axis=0)
        key, context = _hash_rows(grams), _hash_rows(grams[:, 1:])
        if length == 1:
            lower = np.full((len(grams), len(counts)), 1 / alphabet)
        else:
            place, _ = previous.find(_hash_rows(grams[:, :-1]))
            lower = np.exp(previous.rows[place])
        chance, weight = np.empty_like(lower), np.empty_like(lower)
        for k, own in enumerate(per_language):
            g, n = own[length]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            seen = _grouped(_hash_rows(g), n[:, None])
            before = _grouped(_hash_rows(g[:, 1:]), np.stack([n, np.ones_like(n)], axis=1))
            at, there = seen.find(key)
            own_n = np.where(there, seen.rows[at, 0], 0)
            at, there = before.find(context)
            total = np.where(there, before.rows[at, 0], 1)
            weight[:, k] = np.where(there, discount * before.rows[at, 1] / total, 1)
            chance[:, k] = np.maximum(own_n - discount, 0) / total + weight[:, k] * lower[:, k]
        previous = Sorted.of(key, np.log(chance))
        chances.append(Sorted(previous.hashes, previous.rows.astype(np.float32), *previous[2:]))
        unique, first = np.unique(context, return_index=True)
        weights.append(Sorted.of(unique, np.log(weight[first]).astype(np.float32)))
        grams_by_length.append(grams)
    return chances, weights, float(-np.log(alphabet) + weights[0].rows[0].mean())


def train(labelled: DataFrame, docs_per_language: int = 1500, check_docs: int = 300) -> Model:
    """Models of all languages in (doc_id, text, lang).

    Each language is learned from about docs_per_language whole texts, drawn by a hash of their
    id, and its limit is set on about check_docs others.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    wanted = docs_per_language + check_docs
    shares = (labelled.groupBy("lang").count()
              .select("lang", (F.lit(float(wanted)) / F.col("count")).alias("share")))

    def chance(purpose: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(purpose)), F.lit(1 << 30)) / (1 << 30)

    drawn = (labelled.join(F.broadcast(shares), "lang").where(chance("language") < F.col("share"))
             .select("lang", "text", (chance("limit") < check_docs / wanted).alias("check")))
    counted = (map_slices(drawn.where("not check").drop("check"), "text",
                          "lang string, sequence binary, n long", lambda: _count_sequences, 1 << 23)
               .groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow())
    table = counted.column("lang").to_pylist()
    languages = sorted(set(table))
    if not languages:
        return Model([], [], [], 0.0, np.zeros(0), 0.0, 1.0)
    grams = np.frombuffer(b"".join(counted.column("sequence").to_pylist()), np.uint32).reshape(-1, ORDER)
    n, langs = counted.column("n").to_numpy(), np.array(table)
    chances, weights, floor = smooth([(grams[langs == x], n[langs == x]) for x in languages])
    model = Model(languages, chances, weights, floor, np.full(len(languages), np.inf), 0.0, 1.0)
    return _calibrate(model, drawn.where("check"))


def _calibrate(model: Model, checked: DataFrame) -> Model:
    """Set the limits and the sharpness of the confidence on texts that were not learned from."""
    shared = checked.sparkSession.sparkContext.broadcast(model)

    def measure(piece: pa.RecordBatch) -> dict:
        entropy, letters = shared.value.entropies(piece.column("text").to_pylist())
        return {"lang": piece.column("lang"), "entropy": pa.array(entropy.tolist(), pa.list_(pa.float64())),
                "letters": pa.array(letters, pa.int64())}

    rows = [r for r in map_slices(checked, "text", "lang string, entropy array<double>, letters long",
                                  lambda: measure).collect()
            if r["letters"] and r["lang"] in model.languages]
    if not rows:
        return model
    entropy = np.array([r["entropy"] for r in rows])
    letters = np.array([r["letters"] for r in rows])
    truth = np.array([model.languages.index(r["lang"]) for r in rows])
    own = entropy[np.arange(len(rows)), truth]
    spread = 5.0
    limit = np.full(len(model.languages), np.log(1e9))
    for k in range(len(limit)):
        if (truth == k).any():
            # Two thirds of the way from texts of the language to texts of others.
            usual, others = own[truth == k], entropy[truth != k, k]
            gap = np.median(others) - np.median(usual) if len(others) else 1.5
            limit[k] = max(usual.max() + 0.3, np.median(usual) + gap * 2 / 3)
    gap = (entropy - entropy.min(axis=1)[:, None]) * np.sqrt(letters)[:, None]

    def loss(sharpness: float) -> float:
        p = np.exp(-np.minimum(gap * sharpness, 700))
        return -np.log(np.maximum(p[np.arange(len(rows)), truth] / p.sum(axis=1), 1e-12)).mean()

    return model._replace(limit=limit, spread=spread, sharpness=min((0.25, 0.5, 1, 2, 4, 8), key=loss))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Each row's language: doc_id, lang_pred, score (0 to 1) and rejected, then the carried columns.

    Null texts and texts without a letter are "und" with score 0, and rejected.  Repeated rows
    are kept, one result each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carry)
    kept = [c for c in named.schema if c.name != "text"]
    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in kept)

    def judge(piece: pa.RecordBatch) -> dict:
        lang, score, rejected = shared.value.predict(piece.column("text").to_pylist())
        return {c.name: piece.column(c.name) for c in kept} | {
            "lang_pred": pa.array(lang, pa.string()), "score": score, "rejected": rejected}

    return map_slices(named, "text", f"{schema}, lang_pred string, score double, rejected boolean",
                      lambda: judge)


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether the checksum of the id as text leaves the given remainder."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
