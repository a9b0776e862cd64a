"""Near-duplicate detection with ProbMinHash signatures.

A document is the set of its five-word shingles; how often one occurs does not matter. Every
shingle sends out random arrivals at the same rate, spread over the signature's registers; each
register keeps the earliest. Two documents agree in a register with a probability equal to the
Jaccard similarity of their sets. A shingle is dropped as soon as its next arrival is later
than what all registers hold, so the work per document hardly depends on its length.

Signatures are cut into bands. Documents that agree in a whole band are compared by signature,
the most similar ones by their exact shingle sets, and verified links join them into groups.
That joins most copies cheaply. Documents that share a band but still stand in different groups
are then compared with each other until every pair is either joined or checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import saved
from revlens.llm.words import drop_empty, mix64, slices, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

#: A pair with similarity 0.8 agrees in at least one of these bands with probability 0.998.
BANDS, BAND_REGISTERS = 16, 5
REGISTERS = BANDS * BAND_REGISTERS

#: Pairs whose signatures agree less than this are far from 0.8 and not worth an exact check.
MIN_ESTIMATE = 0.6
#: Closest documents per band that each document is checked against first.
NEIGHBOURS = 4
#: Documents of one band value compared with each other at a time; larger groups are split
#: by the next band, and each part keeps a few documents of the one before.
BLOCK = 4096
SHARED_WITH_NEXT_BLOCK = 64
#: Documents of one band value on each side when the groups left over are compared.
SIDE = 1024

#: Text that one task hashes at a time.
SKETCHED_BYTES = 6 << 20

GOLDEN = 0x9E3779B97F4A7C15
VALUE_BITS = 44


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: owning text and hash, sorted.

    Words are compared without case, punctuation and symbols. A text of one to four words is a
    shingle of its own; a text without words has none.
    """
    import xxhash

    split = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    plain = pc.replace_substring_regex(split.distinct, r"[^\p{L}\p{M}\p{N}]+", "")
    codes, distinct, starts = drop_empty(split.codes, plain, split.starts)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct.to_numpy(zero_copy_only=False)], dtype=np.uint64)
    words = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    factor = np.uint64(GOLDEN)

    def runs(at: np.ndarray, k: int) -> np.ndarray:
        total = words[at]
        for j in range(1, k):
            total = total * factor + words[at + j]
        return mix64(total)

    position = np.arange(len(words)) - starts[:-1][owner]
    full = np.flatnonzero(position + SHINGLE_WORDS <= lengths[owner])
    found = [(owner[full], runs(full, SHINGLE_WORDS))]
    for k in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(lengths == k)
        found.append((short, runs(starts[short], k)))
    # one integer per shingle, owner first, so that a single sort brings repeats together
    keys = np.concatenate([(o.astype(np.uint64) << np.uint64(VALUE_BITS)) | (h >> np.uint64(64 - VALUE_BITS)) for o, h in found])
    keys.sort()
    keys = keys[np.diff(keys, prepend=np.uint64(2**64 - 1)) != 0]
    return (keys >> np.uint64(VALUE_BITS)).astype(np.int64), keys & np.uint64(2**VALUE_BITS - 1)


def signatures(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` documents: per register the shingle with the first arrival."""
    times = np.full(n * REGISTERS, np.inf)
    winners = np.zeros(n * REGISTERS, dtype=np.uint32)
    total = np.bincount(owner, minlength=n)
    # by this time all registers are filled with probability 0.997; otherwise it is doubled
    horizon = np.divide((np.log(REGISTERS) + 6) * REGISTERS, total, out=np.zeros(n), where=total > 0)
    pending = total > 0
    while pending.any():
        own = pending[owner]
        doc, value = owner[own], values[own]
        clock, state, limit, level = np.zeros(len(doc)), mix64(value + np.uint64(GOLDEN)), horizon.copy(), 0
        while len(doc):
            clock = clock - np.log(((state >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52)
            alive = clock <= limit[doc]
            doc, value, clock, state = doc[alive], value[alive], clock[alive], state[alive]
            register = ((state & np.uint64(4095)) * np.uint64(REGISTERS) >> np.uint64(12)).astype(np.int64)
            slot = doc * REGISTERS + register
            np.minimum.at(times, slot, clock)
            first = clock == times[slot]
            winners[slot[first]] = value[first].astype(np.uint32)
            state = mix64(state + np.uint64(GOLDEN))
            if level < 8:  # later arrivals than the slowest register cannot matter any more
                limit = np.minimum(limit, times.reshape(n, REGISTERS).max(axis=1))
            level += 1
        pending = pending & np.isinf(times.reshape(n, REGISTERS)).any(axis=1)
        horizon *= 2
    return winners.reshape(n, REGISTERS)


def band_values(signature: np.ndarray) -> np.ndarray:
    """One 64-bit value per band; bands never share values."""
    bands = signature.reshape(len(signature), BANDS, BAND_REGISTERS).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_REGISTERS):
        total = mix64(total * np.uint64(GOLDEN) + bands[:, :, k])
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch, "text", SKETCHED_BYTES)):
        n = len(part)
        owner, values = shingles(part.column("text"))
        signature = signatures(owner, values, n)
        edges = np.searchsorted(owner, np.arange(n + 1))
        size = np.diff(edges)
        some = size > 0
        digest = np.zeros((n, 2), dtype=np.uint64)
        if some.any():
            for k in range(2):
                digest[some, k] = np.add.reduceat(mix64(values + np.uint64((k + 1) * 2**VALUE_BITS)), edges[:-1][some])
        small = values.astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [
                part.column("row"), part.column("id"), pa.array(size),
                pa.array([d.tobytes() for d in digest], pa.binary()),
                pa.array(list(band_values(signature)), pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in signature], pa.binary()),
                pa.array([small[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            ],
            names=["row", "id", "n", "digest", "bands", "signature", "shingles"],
        )


def _closest(rows: np.ndarray, signature: np.ndarray) -> list[np.ndarray]:
    """Pairs of the most similar signatures of one band value, at most a few per document."""
    n = len(rows)
    pairs = []
    for begin in range(0, n, 64):
        own = signature[begin : begin + 64]
        same = (own[:, None, :] == signature[None, :, :]).mean(axis=2)
        same[np.arange(len(own)), np.arange(begin, begin + len(own))] = 0
        best = np.argpartition(-same, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS] if n > NEIGHBOURS else np.broadcast_to(np.arange(n), (len(own), n))
        i, j = np.nonzero(np.take_along_axis(same, best, axis=1) >= MIN_ESTIMATE)
        pairs.append(np.stack([rows[begin + i], rows[best[i, j]]]))
    return pairs


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by band value; only one block of a group is held at a time."""

    def flush(rows, signature):
        found = np.concatenate(_closest(rows, signature), axis=1)
        low, high = np.unique(np.sort(found, axis=0), axis=1) if found.shape[1] else found
        return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["a", "b"])

    group, rows, signature = None, np.zeros(0, np.int64), np.zeros((0, REGISTERS), np.uint32)
    for batch in batches:
        keys = np.stack([np.asarray(batch.column("value")), np.asarray(batch.column("part"))])
        own_rows = np.asarray(batch.column("row"))
        own = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(len(batch), REGISTERS)
        edges = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            key = tuple(keys[:, a].tolist())
            if key != group:
                if len(rows) > 1:
                    yield flush(rows, signature)
                group, rows, signature = key, rows[:0], signature[:0]
            while a < b:
                end = min(b, a + BLOCK - len(rows))
                rows, signature = np.concatenate([rows, own_rows[a:end]]), np.concatenate([signature, own[a:end]])
                if len(rows) == BLOCK:
                    yield flush(rows, signature)
                    rows, signature = rows[:SHARED_WITH_NEXT_BLOCK], signature[:SHARED_WITH_NEXT_BLOCK]
                a = end
    if len(rows) > 1:
        yield flush(rows, signature)


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two shingle sets have a Jaccard similarity of at least ``MIN_SIMILARITY``."""
    shared = len(np.intersect1d(x, y))
    return shared >= MIN_SIMILARITY * (len(x) + len(y) - shared)


def _missing_links(rows: np.ndarray, groups: np.ndarray, second: np.ndarray, signature: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join different groups; no similar pair is left between groups that stay apart.

    If some documents are on the second side, only pairs across the sides are compared.
    """
    groups, found = groups.copy(), []
    left, right = np.flatnonzero(~second), np.flatnonzero(second) if second.any() else np.arange(len(rows))
    for begin in range(0, len(left), 64):
        own = left[begin : begin + 64]
        apart = groups[own, None] != groups[None, right]
        if not second.any():
            apart &= own[:, None] < right[None, :]
        i, j = np.nonzero(apart)
        same = np.concatenate([(signature[own[i[k : k + 65536]]] == signature[right[j[k : k + 65536]]]).mean(axis=1) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        close = np.flatnonzero(same >= MIN_ESTIMATE)
        for k in close[np.argsort(-same[close], kind="stable")]:
            a, b = own[i[k]], right[j[k]]
            if groups[a] != groups[b] and _similar(sets[a], sets[b]):
                groups[groups == groups[b]] = groups[a]
                found.append((rows[a], rows[b]))
    return found


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Missing links from rows sorted by band value and pair of sides; one pair is held at a time."""

    def flush(parts):
        held = pa.Table.from_batches(parts)
        signature = np.frombuffer(b"".join(held["signature"].to_pylist()), np.uint32).reshape(len(held), REGISTERS)
        sets = [np.frombuffer(s, "<u4") for s in held["shingles"].to_pylist()]
        found = np.array(_missing_links(held["row"].to_numpy(), held["root"].to_numpy(), held["second"].to_numpy(), signature, sets), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    group, parts = None, []
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(k)) for k in ("value", "x", "y")])
        edges = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                key = tuple(keys[:, a].tolist())
                if key != group and parts:
                    yield flush(parts)
                    parts = []
                group = key
                parts.append(batch.slice(a, b - a))
    if parts:
        yield flush(parts)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets have a Jaccard similarity of at least ``MIN_SIMILARITY``."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for i, (x, y) in enumerate(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())):
            keep[i] = _similar(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"))
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _facing_sides(values: DataFrame, roots: DataFrame) -> DataFrame:
    """Documents of each band value that holds several groups, dealt so that all groups meet.

    A value with few documents is one side, compared with itself. Otherwise its largest group and
    the remaining documents are cut into sides, and each side of the remaining ones (``x``) meets
    itself and every later side (``y``). The largest group is never compared with itself.
    """
    grouped = values.join(roots, values["row"] == roots["node"], "left").select("row", "value", F.coalesce("root", "row").alias("root"))
    sizes = grouped.groupBy("value", "root").agg(F.count("*").alias("n"))
    several = sizes.groupBy("value").agg(F.sum("n").alias("members"), F.max(F.struct("n", "root")).alias("largest")).where("members > largest.n")
    rest = F.when(F.col("members") > SIDE, F.ceil((F.col("members") - F.col("largest.n")) / SIDE)).otherwise(1)
    main = F.when(F.col("members") > SIDE, F.ceil(F.col("largest.n") / SIDE)).otherwise(0)
    place = F.xxhash64("row")
    dealt = grouped.join(several.select("value", F.col("largest.root").alias("largest"), rest.cast("int").alias("rest"), main.cast("int").alias("main")), "value")
    side = F.when((F.col("main") > 0) & (F.col("root") == F.col("largest")), F.col("rest") + F.pmod(place, F.greatest("main", F.lit(1)))).otherwise(F.pmod(place, "rest")).cast("int")
    before = F.transform(F.sequence(F.lit(0), F.least("side", F.col("rest") - 1)), lambda x: F.struct(x.alias("x"), F.col("side").alias("y")))
    after = F.transform(F.sequence(F.col("side") + 1, F.col("rest") + F.col("main") - 1), lambda y: F.struct(F.col("side").alias("x"), y.alias("y")))
    pairs = F.when((F.col("side") < F.col("rest")) & (F.col("side") + 1 < F.col("rest") + F.col("main")), F.concat(before, after)).otherwise(before)
    met = dealt.withColumn("side", side).select("row", "root", "value", "side", F.explode(pairs).alias("pair"))
    return met.select("row", "root", "value", "pair.x", "pair.y", (F.col("pair.x") < F.col("side")).alias("second"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.8 or more.

    Returns one row per input row: ``id``, ``group_id`` (the smallest id of its group),
    ``group_size`` and ``kept`` (true for one row of each group). Documents with equal shingle
    sets are grouped first and searched as one. Null and empty texts, and texts without any
    letter or digit, are never duplicates. Null ids are allowed and lose to others. An empty
    table gives an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketch, f"row bigint, id {id_type}, n bigint, digest binary, bands array<bigint>, signature binary, shingles binary"), "sketches")

    # equal sets have one representative each
    worded = sketches.where("n > 0")
    sets = saved(worded.groupBy("digest").agg(F.min("row").alias("set")), "shingle-sets")
    banded = worded.select("row", "bands").join(sets.select(F.col("set").alias("row")), "row", "left_semi")
    following = F.get("bands", F.pmod(F.col("band") + 1, F.lit(BANDS)))
    values = saved(banded.select("row", "bands", F.posexplode("bands").alias("band", "value")).select("row", "value", following.alias("next")), "bands")
    shared = values.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    candidates = values.join(shared, "value").select("row", "value", "next", F.pmod("next", F.ceil(F.col("members") / BLOCK)).cast("bigint").alias("part"))
    signed = candidates.join(worded.select("row", "signature"), "row")
    compared = signed.repartition("value", "part").sortWithinPartitions("value", "part", "next").drop("next").mapInArrow(_compare, "a bigint, b bigint")
    pairs = saved(compared.distinct(), "candidate-pairs")

    bags = worded.select("row", "shingles")
    known = pairs.join(bags.toDF("a", "x"), "a").join(bags.toDF("b", "y"), "b")
    links = known.select("a", "b", "x", "y").mapInArrow(_verify, "a bigint, b bigint")
    roots = saved(connected_components(links), "first-groups")

    apart = _facing_sides(values.join(shared, "value").select("row", "value"), roots).join(worded.select("row", "signature", "shingles"), "row")
    missing = apart.repartition("value", "x", "y").sortWithinPartitions("value", "x", "y").mapInArrow(_join_groups, "a bigint, b bigint")
    roots = connected_components(roots.toDF("a", "b").unionByName(missing))

    grouped_sets = sets.join(roots, sets["set"] == roots["node"], "left").select("digest", F.coalesce("root", "set").alias("root"))
    members = sketches.select("row", "id", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(grouped_sets, "digest", "left").select("row", "id", F.coalesce("root", "row").alias("root"))
    members = saved(members, "near-duplicates")
    groups = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("group_size"))
    return members.join(groups, "root").select("id", F.col("first.id").alias("group_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, with its own columns.

    Rows that share an id are one document and stay or go together; rows with a null id stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column)
    dropped = groups.groupBy("id").agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("id")
    return docs.join(dropped, docs[id_column] == dropped["id"], "left_anti")
