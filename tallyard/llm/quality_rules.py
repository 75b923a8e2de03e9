"""Quality rules: counts of a text's faults and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on the frequencies of hashed words, word pairs and
four-byte sequences.  It learns from a bounded sample of labelled texts, and its probabilities are
calibrated on labelled texts that it did not learn from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import SPACE, Words, map_slices, per_text, text_bytes, words_of

BITS = 12  # of each of the two hashed feature spaces
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_STEP = np.uint64(0x9FB21C651E98DF25)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _features(data: np.ndarray, edges: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features in a row and the edges of the texts in them: words with pairs, sequences."""
    after = np.append(words.hashes[1:], np.uint64(0))
    after[words.edges[1:][words.edges[1:] > 0] - 1] = 0  # no pair reaches into the next text
    pairs = (words.hashes * _PAIR + after) * _STEP
    mixed = np.empty(2 * len(pairs), np.int32)
    mixed[::2] = words.hashes >> np.uint64(64 - BITS)
    mixed[1::2] = pairs >> np.uint64(64 - BITS)
    wide = np.zeros(len(data) + 3, np.uint32)
    wide[:len(data)] = data
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    four *= np.uint32(0x9E3779B1)
    for i in range(1, 4):  # sequences that reach into the next text count as one feature
        ends = edges[1:] - i
        four[ends[ends >= 0]] = 0
    return [(mixed, 2 * words.edges), ((four >> np.uint32(32 - BITS)).astype(np.int32), edges)]


class Classifier(NamedTuple):
    weights: np.ndarray  # a row for each of the two feature spaces
    bias: float

    def probabilities(self, data: np.ndarray, edges: np.ndarray, words: Words) -> np.ndarray:
        """Of each text, the probability of good quality."""
        total = np.full(len(edges) - 1, self.bias)
        for weights, (feature, at) in zip(self.weights, _features(data, edges, words)):
            total += per_text(weights[feature], at) / np.maximum(np.diff(at), 1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _frequencies(piece: pa.RecordBatch) -> dict:
    data, edges = text_bytes(piece.column("text"))
    words = words_of(data, edges)
    rows = np.zeros((len(edges) - 1, 2 << BITS), np.float32)
    for k, (feature, at) in enumerate(_features(data, edges, words)):
        for i, (a, b) in enumerate(zip(at, at[1:])):
            rows[i, k << BITS:(k + 1) << BITS] = np.bincount(feature[a:b], minlength=1 << BITS) / max(b - a, 1)
    return {"quality": piece.column("quality"), "row": pa.array([r.tobytes() for r in rows], pa.binary())}


def train(docs: DataFrame, labels: DataFrame, most: int = 2000) -> Classifier:
    """Learn from at most about `most` labelled texts, drawn by a hash of their id, and calibrate.

    docs has doc_id and text, labels has doc_id and quality (0 or 1).  Without both kinds of
    labels every text gets the same even probability.
    """
    labelled = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = labelled.groupBy("quality").agg((F.lit(most / 2) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.join(F.broadcast(share), "quality").where(chance < F.col("share")).drop("share")
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = map_slices(sample.select("text", "quality"), "text", "quality int, row binary",
                      lambda: _frequencies).toArrow()
    y = rows.column("quality").to_numpy().astype(np.float32)
    if len(np.unique(y)) < 2:
        return Classifier(np.zeros((2, 1 << BITS)), 0.0)
    x = np.frombuffer(b"".join(rows.column("row").to_pylist()), np.float32).reshape(len(y), -1)
    return fit(x, y)


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> Classifier:
    """Logistic regression on four fifths of the rows; the others set scale and bias."""
    order = np.random.default_rng(5).permutation(len(y))
    held, used = order[:max(1, len(y) // 5)], order[max(1, len(y) // 5):]
    scale = 1 / (x[used].std(axis=0) + 1e-4)
    middle = x[used].mean(axis=0)
    rows = (x[used] - middle) * scale
    balance = np.where(y[used] == 1, 0.5 / max(y[used].mean(), 1e-6), 0.5 / max(1 - y[used].mean(), 1e-6))
    w, speed, bias = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.0
    rate = 4.0 / (np.square(rows).sum(axis=1).mean() + 1)
    for _ in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(rows @ w + bias, -50, 50))) - y[used])
        speed = 0.9 * speed - rate * (error.astype(np.float32) @ rows / len(used) + penalty * w)
        w = w + speed
        bias -= 0.5 * error.mean()
    raw = ((x[held] - middle) * scale) @ w + bias
    # Platt's calibration with his smoothed targets.
    good = y[held] == 1
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * raw + b, -50, 50)))
        v = np.maximum(p * (1 - p), 1e-6)
        h = np.array([[v @ np.square(raw), v @ raw], [v @ raw, v.sum()]]) + 1e-3 * np.eye(2)
        da, db = np.linalg.solve(h, [(aim - p) @ raw, (aim - p).sum()])
        a, b = max(0.05, a + np.clip(da, -1, 1)), b + np.clip(db, -1, 1)
    w = (a * w * scale).astype(np.float64)
    return Classifier(w.reshape(2, -1), float(a * bias + b - middle @ w))


def repeated_words(words: Words, window: int = 5) -> np.ndarray:
    """For each word, whether it lies in a window of words that its text holds twice or more."""
    n = len(words.hashes)
    covered = np.zeros(n, bool)
    if n < window:
        return covered
    key = np.zeros(n - window + 1, np.uint64)
    for i in range(window):
        key = (key + words.hashes[i:n - window + 1 + i]) * _PAIR
        key ^= key >> np.uint64(31)
    owner = np.repeat(np.arange(len(words.edges) - 1), np.diff(words.edges))
    whole = np.flatnonzero(owner[:n - window + 1] == owner[window - 1:])
    key = key[whole] + owner[whole].astype(np.uint64) * _STEP
    ranked = np.sort(key)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if len(twice):
        at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
        begins = whole[twice[at] == key]
        for i in range(window):
            covered[begins + i] = True
    return covered


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, classifier: Classifier, threshold: float = 0.1, least_words: int = 10,
          most_repeated: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of faults and the verdict on every whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and probability (of good quality).  A text fails the base rules with fewer than
    least_words words or more than most_repeated percent repeated ones; else it is kept if its
    probability reaches the threshold.  A null text counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def work(piece: pa.RecordBatch) -> dict:
        data, edges = text_bytes(piece.column("text"))
        words = words_of(data, edges)
        n_words = np.diff(words.edges)
        repeated = per_text(repeated_words(words), words.edges)
        failed = (n_words < least_words) | (100 * repeated > most_repeated * n_words)
        probability = shared.value.probabilities(data, edges, words)
        whole = data.tobytes()
        return {
            "doc_id": piece.column("doc_id"), "n_words": n_words,
            "word_chars": per_text(~SPACE[data] & (data & 0xC0 != 0x80), edges),
            "n_symbols": per_text(_SYMBOL[data], edges),
            "n_dup_lines": np.array([_repeated_lines(whole[a:b]) for a, b in zip(edges, edges[1:])], np.int64),
            "n_repeat_words": repeated, "base_failed": failed,
            "kept": ~failed & (probability >= threshold), "probability": probability}

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = named.schema["doc_id"].dataType.simpleString()
    return map_slices(named, "text", f"doc_id {kind}, n_words long, word_chars long, n_symbols long, "
                      "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
                      "probability double", lambda: work)
