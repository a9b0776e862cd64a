"""Exact deduplication: two passes with a Bloom filter, so that unique texts never shuffle.

The first pass streams 64-bit text hashes through a pair of Bloom filters: a hash that the
first filter already holds goes into the second. The second pass tests every row against the
second filter. Rows it rules out are unique and pass straight through; only the others, true
repeats and a few false alarms, are grouped by their full SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\f\r"

BITS_PER_ROW = 16
SEGMENT_BITS = 1 << 20
#: Up to 32 MB of filter are broadcast. Beyond about 16 million rows it fills up more, so more
#: unique rows are grouped than need be; the result stays the same.
MAX_SEGMENTS = 256


def text_keys(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: a row number, the id, the text's length and the SHA-256 of the text without white space."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.length(text).cast("bigint").alias("length"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("key"),
    )


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    """The first eight bytes of every key."""
    keys = b"".join(k[:8] for k in batch.column("key").to_pylist())
    return np.frombuffer(keys, dtype="<u8")


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a hash within its filter segment."""
    return (hashes >> np.uint64(8)) % np.uint64(SEGMENT_BITS), (hashes >> np.uint64(36)) % np.uint64(SEGMENT_BITS)


def repeated_filter(keys: DataFrame) -> list[bytes]:
    """Bloom filter of the hashes that occur at least twice, as packed bits per segment."""
    rows = keys.count()
    n = min(MAX_SEGMENTS, -(-max(rows, 1) * BITS_PER_ROW // SEGMENT_BITS))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one entry per distinct hash and batch, so that a text with very many copies stays small
        for batch in batches:
            hashes, counts = np.unique(_hashes(batch), return_counts=True)
            segment = hashes % np.uint64(n)
            found = [(int(s), segment == s) for s in np.unique(segment)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([s for s, _ in found], pa.int32()),
                    pa.array([hashes[own].tobytes() for _, own in found], pa.binary()),
                    pa.array([(counts[own] > 1).tobytes() for _, own in found], pa.binary()),
                ],
                names=["segment", "hashes", "twice"],
            )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, again = None, None, None

        def done():
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())], names=["segment", "bits"])

        for entry in (row for batch in batches for row in batch.to_pylist()):
            if entry["segment"] != current:
                if current is not None:
                    yield done()
                current = entry["segment"]
                seen, again = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
            a, b = _cells(np.frombuffer(entry["hashes"], dtype="<u8"))
            known = np.frombuffer(entry["twice"], dtype=bool) | (seen[a] & seen[b])
            again[a[known]] = again[b[known]] = True
            seen[a] = seen[b] = True
        if current is not None:
            yield done()

    entries = keys.select("key").mapInArrow(compact, "segment int, hashes binary, twice binary")
    built = entries.repartition("segment").sortWithinPartitions("segment").mapInArrow(build, "segment int, bits binary")
    bits = dict(built.collect())  # at most MAX_SEGMENTS rows of 128 KB
    return [bits.get(s, b"") for s in range(n)]


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts that are equal apart from white space.

    Returns one row per input row: ``id``, ``keep_id`` (the row of its group that stays: the
    longest original text, then the smallest id), ``group_size``, ``kept`` and ``key`` (SHA-256
    of the text without white space). Null texts equal empty ones. Of rows that repeat both id
    and text one is kept, and a null id loses ties. An empty table gives an empty result.
    """
    keys = saved(text_keys(docs, id_column, text_column), "exact-duplicates")
    segments = keys.sparkSession.sparkContext.broadcast(repeated_filter(keys))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(segments.value)
        bits = [np.unpackbits(np.frombuffer(s, np.uint8)).astype(bool) if s else None for s in segments.value]
        for batch in batches:
            hashes = _hashes(batch)
            maybe = np.zeros(len(hashes), bool)
            segment = hashes % np.uint64(n)
            for s in np.unique(segment):
                if bits[s] is not None:
                    own = segment == s
                    a, b = _cells(hashes[own])
                    maybe[own] = bits[s][a] & bits[s][b]
            yield batch.append_column("maybe", pa.array(maybe))

    id_type = keys.schema["id"].dataType.simpleString()
    tested = keys.mapInArrow(test, f"row bigint, id {id_type}, length bigint, key binary, maybe boolean")
    unique = tested.where("NOT maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "key")
    repeated = tested.where("maybe")
    groups = repeated.groupBy("key").agg(
        F.count("*").alias("group_size"),
        # struct order: longest text first, then the smallest id, then the first row
        F.max_by(F.struct("id", "row"), F.struct("length", F.col("id").isNotNull(), F.negative(F.col("id").cast("decimal(20,0)")), F.negative("row"))).alias("keep"),
    )
    rest = repeated.join(groups, "key").select("id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "key")
    return unique.unionByName(rest)
