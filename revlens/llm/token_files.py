"""Tokenised corpora as flat binary files with document offsets.

Layout of a token folder, one group of files per partition of the corpus in id order:

- ``*.tokens``  token ids back to back, unsigned 16-bit where the vocabulary fits, else 32-bit;
- ``*.offsets`` unsigned 64-bit positions of each document's first token within the partition,
  followed by the partition's length;
- ``*.ids``     signed 64-bit document ids (a null id is the smallest 64-bit integer);
- ``manifest``  a Parquet table naming each partition's files, their width and the number of
  tokens before them, so that a document's place in the whole corpus is base + offset.

All numbers are little-endian. Files can be memory-mapped by a training job.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.words import slices

NULL_ID = -(2**63)

MANIFEST = "part int, path string, width int, n_docs bigint, n_tokens bigint"

#: Text that one task encodes at a time, and words it remembers.
ENCODED_BYTES = 4 << 20
MAX_KNOWN_WORDS = 1_000_000

# A space followed by white space or by the end of a text; RE2's \s covers only part of Unicode.
LOOSE_SPACE = r" ([\s\x0B\x{85}\p{Z}]|$)"


class CorpusTokenizer:
    """Encodes batches of texts with a tokenizer definition of the tokenizers library.

    Byte-level definitions start a new piece at every single space, so each space-separated
    word always gets the same ids. Such words are encoded once and looked up after that. Texts
    with runs of white space, and other kinds of tokenizer, are encoded whole.
    """

    def __init__(self, definition: str):
        # Spark already keeps every core busy; threads of the library's own would only add memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        before = parsed.get("pre_tokenizer") or {}
        self.by_word = (
            parsed.get("normalizer") is None
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parsed["added_tokens"])
        )
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.n_bytes[i] = len(token)  # byte-level tokens spell one byte per character
        for token in parsed["added_tokens"]:
            self.n_bytes[token["id"]] = len(token["content"].encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and the number of ids of each."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._whole(texts)
        loose = np.asarray(pc.match_substring_regex(texts, LOOSE_SPACE))
        if not loose.any():
            return self._words(texts)
        ids, counts = [None, None], np.zeros(len(texts), dtype=np.int64)
        for k, (rows, encode) in enumerate(((~loose, self._words), (loose, self._whole))):
            ids[k], counts[rows] = encode(texts.filter(pa.array(rows)))
        # put the two groups' ids back into the order of the rows
        owner_is_loose = np.repeat(loose, counts)
        out = np.empty(counts.sum(), dtype=np.uint32)
        out[~owner_is_loose], out[owner_is_loose] = ids
        return out, counts

    def _whole(self, texts) -> tuple[np.ndarray, np.ndarray]:
        out = []
        values = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        for k in range(0, len(values), 64):
            encoded = self.tokenizer.encode_batch_fast(values[k : k + 64], add_special_tokens=False)
            out += [np.array(e.ids, dtype=np.uint32) for e in encoded]
        counts = np.array([len(x) for x in out], dtype=np.int64)
        return np.concatenate(out) if out else np.zeros(0, np.uint32), counts

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        parts = pc.split_pattern(texts, " ")
        starts = np.asarray(parts.offsets, dtype=np.int64)
        starts = starts - starts[0]
        flat = parts.flatten().dictionary_encode()
        codes, distinct = np.asarray(flat.indices).astype(np.int64), flat.dictionary
        # a text's first word has no space before it
        first = starts[:-1]
        opening = distinct.take(pa.array(codes[first])).dictionary_encode()
        head_ids, head_counts = self._whole(opening.dictionary)
        codes[first] = len(distinct) + np.asarray(opening.indices)
        known = self._places(distinct)
        ids = np.concatenate([self.ids, head_ids])
        counts = np.concatenate([self.counts[known], head_counts])
        begins = np.concatenate([self.begins[known], len(self.ids) + np.cumsum(head_counts) - head_counts])
        n = counts[codes]
        shift = (begins[codes] - (np.cumsum(n) - n)).astype(np.int32)  # a portion stays far below 2**31 ids
        out = ids[np.arange(n.sum(), dtype=np.int32) + np.repeat(shift, n)]
        return out, np.add.reduceat(n, first)

    def _places(self, distinct: pa.Array) -> np.ndarray:
        """Where each word's ids are remembered; words not met before are encoded first."""
        if self.words is None or len(self.words) > MAX_KNOWN_WORDS:
            self._forget()
            self.words = distinct[:0]
        found = pc.index_in(distinct, value_set=self.words)
        added, new = distinct.filter(found.is_null()), np.asarray(found.is_null())
        places = np.asarray(found.fill_null(0)).astype(np.int64)
        places[new] = len(self.words) + np.arange(len(added))
        self.words = pa.concat_arrays([self.words, added])
        # encoded as long runs, each word with a space before it, and told apart by their bytes
        edges = pa.array([*range(0, len(added), 512), len(added)], pa.int32())
        runs = pc.binary_join(pa.ListArray.from_arrays(edges, added), " ")
        ids, _ = self._whole([f" {run}" for run in runs.to_pylist()])
        ends = np.cumsum(np.asarray(pc.binary_length(added), dtype=np.int64) + 1)
        upto = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right")
        counts = np.diff(upto, prepend=0)
        self.begins = np.concatenate([self.begins, len(self.ids) + upto - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])
        return places

    def _forget(self) -> None:
        self.words: pa.Array | None = None
        self.ids, self.begins, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI (file, hdfs, s3, ...)."""
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` to each and write the corpus in ascending id order.

    ``definition`` is the JSON of a tokenizers file. Null texts count as empty, null ids come
    first, and rows that share an id are ordered by text. An empty table gives an empty
    manifest. Every attempt of a task writes its own files and only those of the attempt
    that finished are named in the manifest, so lost executors leave no wrong data behind.
    Returns the manifest.
    """
    width = 2 if max(end_id, *(v for v in _vocabulary_ids(definition))) < 2**16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, system, part = None, None, TaskContext.get().partitionId()
        n_tokens, offsets, ids = 0, [np.zeros(1, np.uint64)], []
        out = path = None
        for batch in batches:
            for piece in slices(batch, "text", ENCODED_BYTES):
                if tokenizer is None:
                    tokenizer = CorpusTokenizer(definition)
                    system, root = _open_folder(folder)
                    system.create_dir(root, recursive=True)
                    path = f"part-{part:06d}-{uuid.uuid4().hex}"
                    out = system.open_output_stream(f"{root}/{path}.tokens")
                tokens, counts = tokenizer.encode(piece.column("text"))
                ends = np.cumsum(counts + 1)
                with_end = np.full(len(tokens) + len(counts), end_id, dtype=f"<u{width}")
                keep = np.ones(len(with_end), dtype=bool)
                keep[ends - 1] = False
                with_end[keep] = tokens
                out.write(with_end)
                offsets.append((ends + n_tokens).astype("<u8"))
                n_tokens += len(with_end)
                ids.append(np.asarray(pc.fill_null(piece.column("id"), NULL_ID), dtype="<i8"))
        if out is None:
            return
        out.close()
        for suffix, values in (("offsets", np.concatenate(offsets)), ("ids", np.concatenate(ids))):
            with system.open_output_stream(f"{root}/{path}.{suffix}") as f:
                f.write(values)
        row = {"part": [part], "path": [path], "width": [width], "n_docs": [sum(map(len, ids))], "n_tokens": [n_tokens]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    spark = docs.sparkSession
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/parts")
    # one row per partition, so the running total is a small window
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(MANIFEST).parquet(f"{folder}/parts")
    parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def _vocabulary_ids(definition: str) -> list[int]:
    parsed = json.loads(definition)
    vocab = parsed["model"]["vocab"]
    return [*(vocab.values() if isinstance(vocab, dict) else range(len(vocab))), *(t["id"] for t in parsed["added_tokens"])]


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per partition: its files, width, documents, tokens and the tokens before it."""
    return spark.read.schema(f"{MANIFEST}, base bigint").parquet(f"{folder}/manifest")


def _numbers(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array, memory-mapped where it is a local or mounted file."""
    place = urlparse(folder)
    if place.scheme in ("", "file"):
        path = f"{unquote(place.path) if place.scheme else folder}/{name}"
        try:
            return np.memmap(path, dtype=dtype, mode="r")
        except ValueError:  # an empty file cannot be mapped
            return np.zeros(0, dtype)
    system, root = _open_folder(folder)
    with system.open_input_file(f"{root}/{name}") as f:
        return np.frombuffer(f.read(), dtype=dtype)


def _read(spark: SparkSession, folder: str, fields: str, kind: pa.DataType, value) -> DataFrame:
    """One row per document from the files, with ``value(ids)`` as the last column."""
    names = [x.split()[0] for x in fields.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = _numbers(folder, f"{part['path']}.tokens", f"<u{part['width']}")
            offsets = _numbers(folder, f"{part['path']}.offsets", "<u8").astype(np.int64)
            ids = _numbers(folder, f"{part['path']}.ids", "<i8")
            for k in range(0, len(ids), 1000):
                own = ids[k : k + 1000]
                edges = offsets[k : k + len(own) + 1]
                values = [value(tokens[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=np.asarray(own == NULL_ID)), pa.array(edges[:-1] + part["base"]), pa.array(np.diff(edges)), pa.array(values, kind)],
                    names=names,
                )

    manifest = read_manifest(spark, folder)
    return manifest.repartitionByRange(max(1, manifest.count()), "part").mapInArrow(read, fields)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: id, first position in the corpus, length and token ids."""
    return _read(spark, folder, "doc_id bigint, start bigint, n_tokens bigint, ids array<bigint>", pa.list_(pa.int64()), lambda ids: ids.astype(np.int64))


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_documents`` with the CRC-32 of each document's ids as 32-bit integers."""
    return _read(spark, folder, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4")))
