"""Scoring whole texts with a gated recurrent language model learned from the corpus.

Words are counted over all learning texts.  The most frequent ones are the network's tokens; it
gives all others one token in common, and their counts share out its probability.  Each partition
trains the network on its texts, and the results are averaged.  The counts of words too
rare to be sent to every task reach the scores by a join.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm import gated_network as net
from tallyard.llm.text_arrays import map_slices, slices

END = b""              # the token after the last word; no word is empty
SENT_WORDS = 100_000   # most words whose counts go to every task
OTHER = net.TOKENS - 1
_SEED = 42             # of the hash that Spark's xxhash64 computes
_HELD_WORDS = 300_000
_BLOCK = 1 << 12       # weights that are averaged together
_FAN = 256


def words_in(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case; only ASCII white space separates them."""
    return (text or "").encode().lower().split()


class Vocabulary(NamedTuple):
    """Frequent words by falling count, the end first, with the corpus totals."""
    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int

    def shares(self) -> np.ndarray:
        """Counts of the network's tokens."""
        shares = np.zeros(net.TOKENS)
        top = self.counts[:OTHER]
        shares[:len(top)] = top
        shares[OTHER] = max(self.tokens - top.sum(), 1)
        return shares

    def other_size(self) -> float:
        """What the counts of the words without a token of their own add up to, each raised by one."""
        top = self.counts[:OTHER]
        return float(self.tokens - top.sum() + self.distinct - (top > 0).sum() + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over whole texts, the end of each text counted as a word."""
    def run(batches):
        def flush():
            yield pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.binary()),
                                              "n": pa.array(held.values(), pa.int64())})
            held.clear()

        held: Counter[bytes] = Counter()
        for piece in slices(batches, "text"):
            for text in piece.column("text").to_pylist():
                held.update(words_in(text))
            held[END] += piece.num_rows
            if len(held) > _HELD_WORDS:
                yield from flush()
        yield from flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The frequent words, and the count from which a word is one of them."""
    sizes = sorted((r["n"], r["count"]) for r in counts.groupBy("n").count().collect())
    tokens, distinct = sum(n * c for n, c in sizes), sum(c for _, c in sizes)
    least, held = 1 << 62, 0
    for n, c in reversed(sizes):
        if held + c > SENT_WORDS:
            break
        least, held = n, held + c
    rows = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(END))).toArrow()
    words, n = rows.column("word").to_pylist(), rows.column("n").to_pylist()
    if END not in words:  # there are no texts to learn from
        words, n = [*words, END], [*n, 0]
    order = sorted(range(len(words)), key=lambda i: (words[i] != END, -n[i], words[i]))
    return Vocabulary([words[i] for i in order], np.array([n[i] for i in order], np.int64), tokens, distinct), least


def _tokens(words: list[bytes], place: dict[bytes, int]) -> np.ndarray:
    """Places of the words in the vocabulary, the end last; -1 for others."""
    return np.array([*map(place.get, words, repeat(-1)), 0], np.int64)


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> net.Weights:
    """Train the network in every partition and average the weights, once a round.

    The texts are dealt over the rounds, so the network learns from each of them once.  docs has
    row, a hash of the text's id, and text.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary.words[:OTHER])
    weights = net.initial(vocabulary.shares())
    for turn in range(rounds):
        start = context.broadcast(net.packed(weights))

        def run(batches):
            place = {w: i for i, w in enumerate(shared.value)}
            own = 0

            def texts():
                nonlocal own
                for piece in slices(batches, "text"):
                    for text in piece.column("text").to_pylist():
                        found = _tokens(words_in(text), place)
                        own += len(found)
                        yield np.where(found < 0, OTHER, found)

            learned = net.packed(net.learn(net.unpacked(start.value), texts()))
            if own:
                blocks = [learned[i:i + _BLOCK].tobytes() for i in range(0, len(learned), _BLOCK)]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(range(len(blocks)), pa.int32()),
                    "part": pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
                    "size": [float(own)] * len(blocks), "weights": pa.array(blocks, pa.binary())})

        drawn = docs.where(F.pmod(F.xxhash64("row", F.lit("learn")), F.lit(rounds)) == turn).select("text")
        schema = "block int, part int, size double, weights binary"
        parts = drawn.mapInArrow(run, schema)
        for _ in range(2):  # in two steps, so that no group grows with the number of partitions
            parts = (parts.withColumn("part", F.floor(F.col("part") / _FAN).cast("int"))
                     .groupBy("block", "part").applyInArrow(_average, schema))
        found = {r["block"]: r["weights"] for r in parts.collect()}
        if found:
            weights = net.unpacked(np.frombuffer(b"".join(found[i] for i in sorted(found)), np.float32))
    return weights


def _average(rows: pa.Table) -> pa.Table:
    """One row whose weights are the mean of the rows', by size."""
    size = rows.column("size").to_numpy()
    total = sum(s * np.frombuffer(w, np.float32).astype(np.float64)
                for s, w in sorted(zip(size.tolist(), rows.column("weights").to_pylist())))
    return pa.table({"block": rows.column("block")[:1], "part": rows.column("part")[:1], "size": [size.sum()],
                     "weights": pa.array([(total / size.sum()).astype(np.float32).tobytes()], pa.binary())})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of every whole text under the network and under plain word counts.

    Learns from the texts that are not held out.  Returns doc_id, held_out, n_tokens (words and
    the end), n_known (those seen in learning texts), train_tokens, base_score (by counts raised
    by one) and score (by the network), both as decimal logarithms.  A null text counts as an
    empty one, which has its end alone.  Repeated rows are kept, one result each.
    """
    context = docs.sparkSession.sparkContext
    named = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    learning = named.where(~F.col("held_out"))
    counts = count_words(learning).checkpoint()
    vocabulary, least = vocabulary_of(counts)
    weights = train(learning.select(F.xxhash64("doc_id").alias("row"), "text"), vocabulary)
    shared = context.broadcast((vocabulary, net.packed(weights)))
    kind = named.schema["doc_id"].dataType.simpleString()

    def prepare():
        known, values = shared.value
        place = {w: i for i, w in enumerate(known.words)}
        raised = np.log10(np.append(known.counts, 0) + 1.0)  # a word that is not there is at the end
        seen = np.append(known.counts > 0, False)
        network = net.unpacked(values)
        per_token, per_other = np.log10(known.tokens + known.distinct + 1.0), np.log10(known.other_size())

        def work(piece: pa.RecordBatch) -> dict:
            texts, rare, sums = [], [], []
            for text in piece.column("text").to_pylist():
                words = words_in(text)
                found = _tokens(words, place)
                missing = np.flatnonzero(found < 0).tolist()
                rare.append(np.array([xxhash.xxh64_intdigest(words[i], _SEED) for i in missing],
                                     np.uint64).view(np.int64))
                other = (found < 0) | (found >= OTHER)
                sums.append((len(found), int(seen[found].sum()), raised[found].sum() - len(found) * per_token,
                             raised[found[other]].sum() - other.sum() * per_other))
                texts.append(np.where(other, OTHER, found))
            n, n_known, base, spread = map(np.array, zip(*sums))
            return {"doc_id": piece.column("doc_id"), "held_out": piece.column("held_out"),
                    "n_tokens": n, "n_known": n_known, "base_score": base,
                    "score": net.score(network, texts) / np.log(10) + spread,
                    "rare": pa.array(rare, pa.list_(pa.int64()))}
        return work

    scored = (map_slices(named, "text", f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                         "base_score double, score double, rare array<long>", prepare, 1 << 24)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare_counts = counts.where(F.col("n") < least).select(F.xxhash64("word").alias("word"), "n")
    added = (scored.select("row", F.explode("rare").alias("word")).join(rare_counts, "word")
             .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
