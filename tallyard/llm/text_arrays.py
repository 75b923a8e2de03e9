"""Texts of Arrow batches as numpy arrays: slices of bounded size, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about `most` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size.astype(np.int64) + 8) // most
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def map_slices(frame: DataFrame, text: str, schema: str,
               prepare: Callable[[], Callable[[pa.RecordBatch], dict]], most: int = 1 << 20) -> DataFrame:
    """Apply a function to slices of a frame; it returns the columns of `schema` by name.

    `prepare` runs once in each task and returns that function.
    """
    def run(batches):
        work = prepare()
        for piece in slices(batches, text, most):
            yield pa.RecordBatch.from_pydict(work(piece))
    return frame.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[places[0]:places[-1]], places - places[0]


def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring edges."""
    upto = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=upto[1:])
    return upto[edges[1:]] - upto[edges[:-1]]


class Words(NamedTuple):
    start: np.ndarray   # first byte of each word
    hashes: np.ndarray  # 64-bit hash of its bytes
    edges: np.ndarray   # the words of text i lie between edges[i] and edges[i + 1]


def words_of(data: np.ndarray, edges: np.ndarray) -> Words:
    """The words, runs of bytes that are not white space, of texts laid end to end."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = edges[:-1][edges[:-1] < len(data)]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    if not len(start):
        return Words(start, np.zeros(0, np.uint64), np.zeros(len(edges), np.int64))
    # The hash is a polynomial in the place within the word, so that sums of bytes give it.
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    tail = data[start[0]:]
    powers = np.full(int(place[inside[start[0]:]].max()) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    value = _BYTE_CODES[tail]
    value *= powers[np.minimum(place, len(powers) - 1)]
    value[~inside[start[0]:]] = 0
    hashes = np.add.reduceat(value, start - start[0])
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BASE
    return Words(start, hashes, np.searchsorted(start, edges))
