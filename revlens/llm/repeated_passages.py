"""Removing passages that already occurred earlier in the corpus, byte for byte.

A byte goes if a 100-byte string that covers it also starts at an earlier place. To find such
strings without a suffix array of the whole corpus, every 100-byte window names an anchor: the
position in it whose 32-byte hash is smallest. Equal windows have equal anchors, and about one
position in 35 is an anchor. Anchors that occur once cannot belong to a repeated window. The
surroundings of the others meet by anchor hash in one task, which sorts their suffixes and so
finds every window that stands earlier elsewhere, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.llm.suffixes import equal_strings
from revlens.llm.words import mix64, slices
from revlens.llm.words import rows as rows_of

WINDOW = 100
GRAM = 32
#: Windows that can share an anchor, and the longest stretch they cover.
SPAN = WINDOW - GRAM + 1
STRETCH = SPAN + WINDOW - 1

SLICE_BYTES = 2 << 20
CHUNK_BYTES = 8 << 20
POSITION_BITS = 24
FACTOR = 0x9E3779B97F4A7C15
#: Bytes of text per bucket that anchors are spread over.
BUCKET_BYTES = 8 << 20
#: Suffixes that one task sorts at a time, unless a single anchor has more.
SORTED_SUFFIXES = 1 << 20


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window start of one stretch of bytes: the anchor's position and its hash."""
    powers = np.full(len(data), FACTOR, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    inverse = np.full(len(data), pow(FACTOR, -1, 2**64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(data.astype(np.uint64) + np.uint64(FACTOR)) * powers)])
    grams = mix64((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    # the smallest hash of each window, ties to the left, from minima within blocks
    ranked = (grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // SPAN) * SPAN, 2**64 - 1, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, SPAN)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - WINDOW + 1
    place = (np.minimum(backward[:n], forward[SPAN - 1 : SPAN - 1 + n]) & np.uint64(2**POSITION_BITS - 1)).astype(np.int64)
    return place, grams[place]


def anchored_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share an anchor: first start, number of windows, anchor hash.

    ``starts`` are the texts' boundaries; no window crosses them.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(starts) >= WINDOW
    inside[starts[:-1][long]] += 1
    np.subtract.at(inside, starts[1:][long] - WINDOW + 1, 1)
    valid = np.cumsum(inside[:-1]) > 0
    found = []
    for begin in range(0, max(0, len(data) - WINDOW + 1), CHUNK_BYTES):
        place, hashes = _anchors(data[begin : begin + CHUNK_BYTES + WINDOW - 1])
        own = valid[begin : begin + len(place)]
        # two texts may share an anchor position only through a window that crosses both
        first = np.flatnonzero(own & np.concatenate([[True], (np.diff(place) != 0) | ~own[:-1]]))
        last = np.flatnonzero(own & np.concatenate([(np.diff(place) != 0) | ~own[1:], [True]]))
        found.append((first + begin, last - first + 1, hashes[first]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a slice as one compressed run of bytes."""
    import zstandard
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    compressor = zstandard.ZstdCompressor(level=3)
    for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
        texts = pc.fill_null(part.column("text"), "").cast(pa.binary())
        starts = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))])
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([int(starts[-1])]), pa.array([part.column("id").to_pylist()], pa.list_(part.schema.field("id").type)), pa.array([starts.astype("<i8").tobytes()]), pa.array([compressor.compress(b"".join(texts.to_pylist()))])],
            names=["slice", "n_bytes", "ids", "starts", "content"],
        )
        number += 1


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    import zstandard

    content = zstandard.ZstdDecompressor().decompress(row["content"]) if row["n_bytes"] else b""
    return np.frombuffer(content, np.uint8), np.frombuffer(row["starts"], "<i8")


def _to_buckets(slice_: int, hashes: np.ndarray, buckets: int, columns: dict[str, np.ndarray], packed: str | None = None) -> pa.RecordBatch:
    """One row per bucket with this slice's share of each column, that of ``packed`` compressed."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    own = np.flatnonzero(np.diff(edges))
    shares = {k: [v[order[edges[b] : edges[b + 1]]].tobytes() for b in own] for k, v in columns.items()}
    share = {k: pa.array(map(pack, v) if k == packed else v, pa.binary()) for k, v in shares.items()}
    return pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), slice_)), *share.values()], names=["bucket", "slice", *share])


def _per_bucket(table: DataFrame, buckets: int, answer: Callable, schema: str) -> DataFrame:
    """Run ``answer(rows)`` on all rows of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for row in rows_of(batches):
            if rows and row["bucket"] != bucket:
                yield from answer(rows)
                rows = []
            bucket = row["bucket"]
            rows.append(row)
        if rows:
            yield from answer(rows)

    return table.repartition(buckets, "bucket").sortWithinPartitions("bucket", "slice").mapInArrow(run, schema)


def _with_answers(texts: DataFrame, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Run ``use(text row, its answers)`` on every slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[dict] = []
        for row in rows_of(batches):
            if row["bucket"] >= 0:
                own.append(row)
            else:
                yield from use(row, own)
                own = []

    together = answers.unionByName(texts.withColumn("bucket", F.lit(-1).cast("bigint")), allowMissingColumns=True)
    return together.repartition("slice").sortWithinPartitions("slice", F.desc("bucket")).mapInArrow(run, schema)


def _repeated_anchors(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Per slice, one bit for each anchor it sent: whether the corpus has another one like it."""
    hashes = [np.frombuffer(r["hashes"], "<u8") for r in rows]
    _, place, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again, at = times[place] > 1, 0
    for row, own in zip(rows, hashes):
        yield pa.RecordBatch.from_arrays([pa.array([row["bucket"]]), pa.array([row["slice"]]), pa.array([np.packbits(again[at : at + len(own)]).tobytes()])], names=["bucket", "slice", "again"])
        at += len(own)


def _whole_groups(items: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Cut items sorted by group into parts of bounded total size that keep groups whole."""
    group_ends = np.flatnonzero(np.diff(groups, append=-1)) + 1
    part = np.cumsum(sizes)[group_ends - 1] // SORTED_SUFFIXES if len(items) else group_ends
    begin = 0
    for end in group_ends[np.diff(part, append=-1) != 0].tolist():
        yield items[begin:end]
        begin = end


def _earlier_windows(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Per slice, the runs of windows whose string starts earlier elsewhere."""
    import zstandard

    column = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
    hashes, first, windows = column("hashes", "<u8"), column("first", "<i4").astype(np.int64), column("windows", np.uint8).astype(np.int64)
    expand = zstandard.ZstdDecompressor().decompress
    text = np.frombuffer(b"".join(expand(r["text"]) for r in rows), np.uint8).reshape(-1, STRETCH)
    owner = np.repeat(np.arange(len(rows)), [len(r["windows"]) for r in rows])
    # places in corpus order: by id, then row, then position
    rank = np.empty(len(first), np.int64)
    rank[np.lexsort((first, np.array([r["slice"] for r in rows])[owner], column("id", "<i8")))] = np.arange(len(first))

    # equal surroundings are compared once, on behalf of the earliest
    _, chosen, same = np.unique(text.view(f"V{STRETCH}").ravel(), return_index=True, return_inverse=True)
    earliest = np.full(len(chosen), len(rank))
    np.minimum.at(earliest, same, rank)
    groups = np.unique(hashes[chosen], return_inverse=True)[1]
    contested = np.flatnonzero(np.bincount(groups)[groups] > 1)
    contested = contested[np.argsort(groups[contested], kind="stable")]
    data = np.concatenate([text[chosen].ravel(), np.zeros(8, np.uint8)])
    repeated = np.zeros((len(chosen), SPAN + 2), np.int8)
    for part in _whole_groups(contested, groups[contested], windows[chosen[contested]]):
        n = windows[chosen[part]]
        context = np.repeat(part, n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        classes = equal_strings(data, context * STRETCH + offset, groups[context], WINDOW)
        best = np.full(len(classes), len(rank))
        np.minimum.at(best, classes, earliest[context])
        repeated[context, offset + 1] = best[classes] < earliest[context]

    marks = repeated[same]
    later = rank > earliest[same]
    marks[later, 1:-1] = np.arange(SPAN) < windows[later, None]
    edge = np.diff(marks, axis=1)
    item, begin = np.nonzero(edge == 1)
    _, end = np.nonzero(edge == -1)
    for k, row in enumerate(rows):
        a, b = np.searchsorted(owner[item], [k, k + 1])
        if a < b:
            runs = np.stack([first[item[a:b]] + begin[a:b], first[item[a:b]] + end[a:b]]).astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([row["bucket"]]), pa.array([row["slice"]]), pa.array([runs.tobytes()])], names=["bucket", "slice", "runs"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Cut every byte that lies in a 100-byte string with an earlier start in the corpus.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed), ``kept_sha256``
    and, unless switched off, ``kept`` (the remaining bytes; a cut may split a character). Texts
    are compared as UTF-8 in ascending id order, null ids first; strings are judged on the input
    and never cross texts. Null and empty texts have no bytes. Ids are integers. Of rows that
    repeat an id, the one read first counts as earlier. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = saved(source.mapInArrow(_packed, "slice bigint, n_bytes bigint, ids array<bigint>, starts binary, content binary"), "packed-texts")
    buckets = int(1 + (texts.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES)

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, _, hashes = anchored_windows(*_unpacked(row))
            yield _to_buckets(row["slice"], hashes, buckets, {"hashes": hashes})

    sent = texts.mapInArrow(send_hashes, "bucket bigint, slice bigint, hashes binary")
    repeated = _per_bucket(sent, buckets, _repeated_anchors, "bucket bigint, slice bigint, again binary")

    def send_text(row: dict, answers: list[dict]) -> Iterator[pa.RecordBatch]:
        data, starts = _unpacked(row)
        first, windows, hashes = anchored_windows(data, starts)
        bucket, again = (hashes % np.uint64(buckets)).astype(np.int64), np.zeros(len(hashes), bool)
        for answer in answers:
            own = np.flatnonzero(bucket == answer["bucket"])
            again[own] = np.unpackbits(np.frombuffer(answer["again"], np.uint8), count=len(own)).astype(bool)
        first, windows, hashes = first[again], windows[again], hashes[again]
        at = first[:, None] + np.arange(STRETCH)
        text = np.where(np.arange(STRETCH) < windows[:, None] + WINDOW - 1, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8) if len(first) else np.zeros((0, STRETCH), np.uint8)
        ids = np.array([-(2**63) if i is None else i for i in row["ids"]], dtype="<i8")[np.searchsorted(starts, first, side="right") - 1]
        yield _to_buckets(row["slice"], hashes, buckets, {"hashes": hashes, "first": first.astype("<i4"), "windows": windows.astype(np.uint8), "id": ids, "text": text}, packed="text")

    surroundings = _with_answers(texts, repeated, send_text, "bucket bigint, slice bigint, hashes binary, first binary, windows binary, id binary, text binary")
    earlier = _per_bucket(surroundings, buckets, _earlier_windows, "bucket bigint, slice bigint, runs binary")

    def cut(row: dict, answers: list[dict]) -> Iterator[pa.RecordBatch]:
        data, starts = _unpacked(row)
        change = np.zeros(len(data) + 1, np.int32)
        for answer in answers:
            begin, end = np.frombuffer(answer["runs"], "<i8").reshape(2, -1)
            np.add.at(change, begin, 1)
            np.subtract.at(change, end + WINDOW - 1, 1)
        removed = np.cumsum(change[:-1]) > 0
        out = []
        for id_, a, b in zip(row["ids"], starts[:-1], starts[1:]):
            own = removed[a:b]
            kept = data[a:b][~own].tobytes()
            spans = int((own[1:] > own[:-1]).sum() + own[:1].sum())
            out.append((id_, int(b - a), int(own.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        columns = list(zip(*out))[: 6 if with_text else 5]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names[: len(columns)])

    return _with_answers(texts, earlier, cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * with_text)
