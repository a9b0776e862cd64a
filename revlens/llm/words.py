"""Vectorised splitting of Arrow text columns into words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """All words of a batch of texts, in order.

    ``codes`` index ``distinct``; the words of text i are ``codes[starts[i]:starts[i + 1]]``.
    """

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space. Nulls count as empty texts; no word is empty."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    ends = np.asarray(parts.offsets, dtype=np.int64)
    encoded = flat.dictionary_encode()
    return drop_empty(np.asarray(encoded.indices), encoded.dictionary, ends - ends[0])


def drop_empty(codes: np.ndarray, distinct: pa.Array, starts: np.ndarray) -> Words:
    """Remove empty words and move the text boundaries accordingly."""
    empty = np.asarray(pc.equal(pc.binary_length(distinct), 0))
    if not empty.any():
        return Words(codes, distinct, starts)
    keep = ~empty[codes]
    before = np.concatenate([[0], np.cumsum(keep)])
    return Words(codes[keep], distinct, before[starts])


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of large binary values one at a time, so that only one is held as Python objects."""
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of ``column``, one row at least.

    Arrow's own allocator keeps freed memory; workers live long and share their machine, so
    memory goes back to the system instead.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // max_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    begin = 0
    for end in [*edges.tolist(), len(sizes)]:
        if end > begin:
            yield batch.slice(begin, end - begin)
        begin = end


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
