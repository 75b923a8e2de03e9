"""Exact top-k search by inner product with MaxScore.

Components are the terms of a vector, and the vectors of a shard are postings by term.  For each
query the terms are ranked by the most that they can add to a score.  Essential terms are those
without which no vector could reach the k-th best score; their postings are traversed in full.  The
others are probed only for vectors that can still compete.  Shards are searched alone and merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_SHARDS = 12
SHARD = 1 << 16
QUERY_BLOCK = 1 << 13
_PROBE = 8            # terms that are added between two looks at what still competes
_LONG = 1 << 63


class Postings:
    """Integer vectors by term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(vectors[order].T)
        self.most = self.terms.max(axis=1, initial=0)
        self.least = self.terms.min(axis=1, initial=0)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but those with the query's own id, best first."""
        if not len(self.ids):
            return self.ids, self.ids
        query = query[:len(self.terms)]
        bound = np.maximum(query * self.most[:len(query)], query * self.least[:len(query)])
        order = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # most that terms from here on add
        score = np.zeros(len(self.ids), self.terms.dtype)
        others = np.flatnonzero(self.ids != own)

        # The whole scores of the vectors that lead after a few terms give a first k-th best score.
        lead = min(2 * _PROBE, len(order))
        for t in order[:lead]:
            score += query[t] * self.terms[t]
        if len(others) > k:
            ahead = others[np.argpartition(-score[others], k - 1)[:k]]
            reached = (query @ self.terms[:len(query), ahead]).min()
        else:
            reached = -np.inf
        essential = max(lead, int(np.searchsorted(-rest, -reached, "left")) if reached > 0 else len(order))
        for t in order[lead:essential]:
            score += query[t] * self.terms[t]
        alive = others
        at = min(essential, len(order))
        while True:
            alive = alive[score[alive] + rest[at] >= reached]
            if at == len(order):
                break
            chunk = order[at:at + _PROBE]
            score[alive] += query[chunk] @ self.terms[chunk[:, None], alive]
            at += len(chunk)
        # The ids are in order already, so equal scores stay so.
        best = alive[np.argsort(-score[alive], kind="stable")[:k]]
        if len(best) and not -_LONG <= score[best[0]] < _LONG or len(best) and score[best[-1]] < -_LONG:
            raise ValueError(f"a score of vector {own} does not fit 64 bits")
        return self.ids[best], score[best].astype(np.int64)


def scaled(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector): components times the scale, rounded down to whole numbers.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    usable = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    # Whole numbers beyond 64 bits stay exact as doubles, unlike as integers.
    double = F.transform(vector_col, lambda x: x.cast("double") * scale)
    whole = F.transform(double, lambda x: F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x))
    return vectors.where(usable).select(F.col(id_col).alias("vec_id"), whole.alias("vector"))


def _whole(*matrices: np.ndarray) -> list[np.ndarray]:
    """Whole numbers in 64 bits, or Python's own where sums of products could need more."""
    highest = [max(float(np.abs(m).max(initial=0)), 1.0) for m in matrices]
    if np.prod(highest) * max(m.shape[1] for m in matrices) < 2.0 ** 62:
        return [m.astype(np.int64) for m in matrices]
    return [np.array([[int(x) for x in row] for row in m.tolist()], object).reshape(m.shape) for m in matrices]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query, without its own id.

    Both frames have vec_id and vector, as `scaled` makes them.  Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id.  Queries that share an id are one, with the vector
    that comes first in order; stored vectors that share one are all found.  A score that doesn't fit
    64 bits fails the job.  Without vectors or queries the result is empty.  Every block of queries meets every shard, so the
    work is that of an exact search, and no task holds more than one shard and one block.
    """
    vectors = vectors.checkpoint()
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def part(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = vectors.select("vec_id", "vector", part(shards).alias("shard")).select("*", each(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", part(blocks).alias("block")).select("*", each(shards).alias("shard"))

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if own.num_rows and asking.num_rows:
            stored, asked = _whole(_matrix(own.column("vector")), _matrix(asking.column("vector")))
            postings = Postings(own.column("vec_id").to_numpy(), stored)
            for query, vector in zip(asking.column("vec_id").to_pylist(), asked):
                ids, scores = postings.search(vector, query, k)
                out.append((np.full(len(ids), query), ids, scores))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
