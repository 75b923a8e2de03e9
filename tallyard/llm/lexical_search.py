"""Exact ranked word search over all documents with Block-Max MaxScore.

Documents are indexed in shards.  For every asked term a shard keeps a list of its documents with
what the term adds to their scores, packed in blocks whose highest value is known.  A query reads
the lists that can add most (the essential ones) in full.  The others can't lift a new document
among the best, so they are only probed for documents that can still compete, and a block is not
unpacked where even its highest value is too little.  The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import Words, map_slices, slices, text_bytes, words_of

SHARD_DOCS = 1 << 16      # places in a shard fit 16 bits
SHARD_POSTINGS = 1 << 21
BLOCK = 64                # postings of a block
QUERY_BLOCK = 1 << 12
#: Asked terms are marked in a table of fixed size by the first bits of their hashes.
MARKS = 20
_IDS = 0                  # the "term" under which a shard keeps its document ids
_NO_ID = np.iinfo(np.int64).max

_LETTERS = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTERS[_first:_last + 1] = np.arange(_first, _last + 1)
_LETTERS[0x41:0x5B] += 0x20


def _terms(texts: pa.Array) -> Words:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    data, edges = text_bytes(texts)
    return words_of(_LETTERS[data], edges)


def _asked_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, term) for each different term of an item; a term is known by its 64-bit hash."""
    def prepare():
        def work(piece: pa.RecordBatch) -> dict:
            terms = _terms(piece.column("text"))
            rows = np.repeat(np.arange(piece.num_rows), np.diff(terms.edges))
            return {"item_id": piece.column("item_id").take(pa.array(rows)), "term": terms.hashes.view(np.int64)}
        return work
    named = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    kind = named.schema["item_id"].dataType.simpleString()
    return map_slices(named, "text", f"item_id {kind}, term long", prepare).distinct()


def _sizes(docs: DataFrame) -> tuple[int, int]:
    """How many documents hold a term, and how many terms all of them hold together."""
    def prepare():
        def work(piece: pa.RecordBatch) -> dict:
            n = np.diff(_terms(piece.column("text")).edges)
            return {"docs": [int((n > 0).sum())], "terms": [int(n.sum())]}
        return work
    found = map_slices(docs.select("text"), "text", "docs long, terms long", prepare).agg(
        F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def _pack(values: np.ndarray) -> bytes:
    """Values below 2^20 as three bytes each."""
    return np.ascontiguousarray(values.astype("<u4")).view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _unpack(packed: np.ndarray) -> np.ndarray:
    parts = packed.reshape(-1, 3).astype(np.int64)
    return parts[:, 0] | parts[:, 1] << 8 | parts[:, 2] << 16


_INDEX = "shard long, term long, docs long, places binary, values binary, most binary"


def _shard_rows(shard: int, ids: list[np.ndarray], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each term of a shard, and one for the ids of its documents."""
    term, place, value = map(np.concatenate, zip(*parts))
    order = np.argsort(term, kind="stable")
    term, place, value = term[order], place[order].astype("<u2"), value[order]
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
    rows = [(shard, _IDS, 0, np.concatenate(ids).tobytes(), b"", b"")]
    for a, b in zip(starts, np.append(starts[1:], len(term))):
        most = np.maximum.reduceat(value[a:b], np.arange(0, b - a, BLOCK))
        rows.append((shard, int(term[a]), int(b - a), place[a:b].tobytes(), _pack(value[a:b]),
                     most.astype("<i8").tobytes()))
    names = [column.split()[0] for column in _INDEX.split(", ")]
    return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))


def _build_index(docs: DataFrame, marked: np.ndarray, holding: int, total: int) -> DataFrame:
    """The lists of all marked terms, in shards that each come from one partition of the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        shard = TaskContext.get().partitionId() << 32
        ids, parts, size, postings = [], [], 0, 0
        for piece in slices(batches, "text"):
            for at in range(0, piece.num_rows, SHARD_DOCS):
                own = piece.slice(at, SHARD_DOCS)
                if size and (size + own.num_rows > SHARD_DOCS or postings > SHARD_POSTINGS):
                    yield _shard_rows(shard, ids, parts)
                    shard, ids, parts, size, postings = shard + 1, [], [], 0, 0
                terms = _terms(own.column("text"))
                n = np.diff(terms.edges)
                length = 10 + 90 * n * holding // max(total, 1)
                asked = np.flatnonzero(marks[terms.hashes >> np.uint64(64 - MARKS)])
                term, place = terms.hashes[asked].view(np.int64), np.repeat(np.arange(len(n)), n)[asked]
                order = np.lexsort((place, term))
                term, place = term[order], place[order]
                first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (place[1:] != place[:-1]))[:len(term)])
                times = np.diff(np.append(first, len(term)))
                term, place = term[first], place[first]
                value = 1_000_000_000 * times // (1000 * times + 8 * length[place])
                ids.append(own.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
                parts.append((term, place + size, value))
                size += own.num_rows
                postings += len(term)
        if size:
            yield _shard_rows(shard, ids, parts)

    return docs.mapInArrow(build, _INDEX)


class TermList:
    """The documents of a shard that hold a term."""

    def __init__(self, places: bytes, values: bytes, most: bytes):
        self.places = np.frombuffer(places, "<u2")
        self.values = np.frombuffer(values, np.uint8)
        self.most = np.frombuffer(most, "<i8")
        self.first = self.places[::BLOCK]
        self.highest = int(self.most.max())

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.places, _unpack(self.values)

    def probe(self, docs: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the term adds to some documents, in order, and which can get what they need at least."""
        block = np.searchsorted(self.first, docs, "right") - 1
        fits = np.where(block >= 0, self.most[block], 0) >= least
        inside = np.flatnonzero(fits & (block >= 0))
        added = np.zeros(len(docs), np.int64)
        if len(inside):
            at = (np.unique(block[inside])[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[at < len(self.places)]
            places = self.places[at]
            found = np.minimum(np.searchsorted(places, docs[inside]), len(places) - 1)
            hit = places[found] == docs[inside]
            added[inside[hit]] = _unpack(self.values.reshape(-1, 3)[at[found[hit]]])
        return added, fits


def search_shard(ids: np.ndarray, lists: list[tuple[int, TermList]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best documents of a shard for terms with their weights, best first."""
    lists = sorted(lists, key=lambda pair: -pair[0] * pair[1].highest)
    bounds = np.array([weight * term.highest for weight, term in lists] + [0], np.int64)
    rest = np.cumsum(bounds[::-1])[::-1]   # the most that the lists from here on add
    score = np.zeros(len(ids), np.int64)
    reached, at = 0, 0
    while at < len(lists) and rest[at] >= max(reached, 1):
        weight, term = lists[at]
        places, values = term.whole()
        score[places] += weight * values
        at += 1
        if len(ids) > k:
            reached = int(np.partition(score, len(ids) - k)[len(ids) - k])
    alive = np.flatnonzero((score > 0) & (score + rest[at] >= reached))
    for i in range(at, len(lists)):
        weight, term = lists[i]
        missing = reached - score[alive] - rest[i + 1]
        added, fits = term.probe(alive, -(-missing // weight) if weight else np.where(missing > 0, _NO_ID, 0))
        score[alive] += weight * added
        alive = alive[fits]
        if len(alive) > k:
            reached = max(reached, int(np.partition(score[alive], len(alive) - k)[len(alive) - k]))
        alive = alive[score[alive] + rest[i + 1] >= reached]
    best = alive[np.lexsort((ids[alive], -score[alive]))[:k]]
    return ids[best], score[best]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k documents with the highest scores for the terms of each item: item_id, rank, doc_id, score.

    A term is worth more the fewer documents hold it, and adds more the more often it stands in a
    document and the shorter that is.  Scores are whole numbers; equal ones go by document id, and
    documents without any score are not listed.  Items that share an id are one item with the
    terms of all their texts.  Document ids are whole numbers; a null one comes last among equal
    scores, and repeated rows are documents of their own.  Null texts have no terms.  Without
    documents or items the result is empty.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = _asked_terms(items, item_col, item_text_col).checkpoint()
    holding, total = _sizes(docs)
    marked = np.zeros(1 << MARKS, bool)
    marks = asked.select(F.shiftrightunsigned("term", 64 - MARKS).cast("int").alias("mark")).distinct()
    marked[marks.toPandas()["mark"].to_numpy(np.int64)] = True   # no more numbers than the table has places
    index = _build_index(docs, marked, holding, total).checkpoint()

    blocks = max(1, -(-asked.select("item_id").distinct().count() // QUERY_BLOCK))
    weight = F.floor(1000 * F.log((2.0 * holding + 2) / (2 * F.col("df") + 1)))
    worth = (index.where(F.col("docs") > 0).groupBy("term").agg(F.sum("docs").alias("df"))
             .select("term", weight.alias("weight")))
    weighted = (asked.join(worth, "term")
                .withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")).checkpoint())
    queries = weighted.groupBy("block", "item_id").agg(F.collect_list("term").alias("terms"),
                                                       F.collect_list("weight").alias("weights"))
    of_blocks = weighted.select("term", "block").distinct()
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    lists = (index.join(of_blocks, "term").select("shard", "block", "term", "places", "values", "most")
             .unionByName(index.where(F.col("docs") == 0)
                          .select("shard", every_block.alias("block"), "term", "places", "values", "most")))
    # Every block of queries meets every shard.
    asking = queries.join(index.where(F.col("docs") == 0).select("shard", every_block.alias("block")), "block")
    asking = asking.select(F.col("shard").alias("of_shard"), F.col("block").alias("of_block"), "item_id", "terms",
                           "weights")

    kind = asked.schema["item_id"].dataType.simpleString()

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        ids, terms = np.zeros(0, np.int64), {}
        for term, *packed in zip(*[own.column(c).to_pylist() for c in ("term", "places", "values", "most")]):
            if packed[2]:
                terms[term] = TermList(*packed)
            else:
                ids = np.frombuffer(packed[0], "<i8")
        rows, found = [], [(ids[:0], ids[:0])]
        for i, (wanted, weights) in enumerate(zip(asking.column("terms").to_pylist(),
                                                  asking.column("weights").to_pylist())):
            best = search_shard(ids, [(w, terms[t]) for t, w in zip(wanted, weights) if t in terms], k)
            rows += [i] * len(best[0])
            found.append(best)
        doc_id, score = map(np.concatenate, zip(*found))
        return pa.table({"item_id": asking.column("item_id").take(pa.array(rows, pa.int64())),
                         "doc_id": pa.array(doc_id, mask=doc_id == _NO_ID), "score": score})

    found = (lists.groupBy("shard", "block").cogroup(asking.groupBy("of_shard", "of_block"))
             .applyInArrow(search, f"item_id {kind}, doc_id long, score long"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
