"""Token-id shards: raw id payloads with a perfect-hash index from document key to offset.

A shard file holds, in this order:

* the ids of its documents, one after the other, as little-endian unsigned
  integers (2 bytes if the vocabulary fits, else 4);
* the arrays named in the footer: ``keys`` and ``ends`` by document (its key,
  and the number of ids up to its end), the ``bits`` of the perfect hash and
  the ``ranks`` of their blocks, and by hash number ``marks`` (key
  fingerprints), ``first`` (the key's first document) and ``runs`` (its number
  of documents);
* the footer (JSON), its length (8 bytes) and ``IDSHARD1``.

Documents are in ascending key order over the shards, null keys first, so the
manifest leads from a key to its shards.  There the ids of a key are found with
a few small reads, however large the shard is.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.llm.perfect_hash import PerfectHash, build, fingerprints, places
from airshed.llm.pieces import piece_encoder
from airshed.session import work_folder
from airshed.sources.tables import read_table

MAGIC = b"IDSHARD1"
END_ID = 0
READ_IDS = 1 << 21
BLOCK_BITS = 512  # bits of the perfect hash with one stored rank
MANIFEST = "shard int, file string, n_docs long, n_tokens long, first_key long, last_key long"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = re.sub(r"^s3[an]:", "s3:", path)  # names of Hadoop connectors for the same store
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def index_arrays(keys: np.ndarray, n_null: int) -> dict[str, np.ndarray]:
    """Perfect-hash index over the sorted ``keys`` that follow ``n_null`` null ones."""
    distinct, first, runs = np.unique(keys[n_null:], return_index=True, return_counts=True)
    levels = build(distinct)
    order = np.argsort(PerfectHash(levels).numbers(distinct))
    taken = np.concatenate([*levels, np.zeros(0, bool)])
    # A key's number is the count of taken places before its own, over all levels.
    ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(taken, np.arange(0, len(taken), BLOCK_BITS), dtype="<i8"))
                            if len(taken) else np.zeros(0)]).astype("<i8")
    return {"level_sizes": np.array([len(x) for x in levels], "<i8"), "bits": np.packbits(taken), "ranks": ranks,
            "marks": fingerprints(distinct)[order], "first": (first[order] + n_null).astype("<i8"),
            "runs": runs[order].astype("<i8")}


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                       text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the shards; returns their manifest.

    ``key`` must be an integer column.  Rows are range-partitioned by key, a
    repeated key also by its texts, so no key fills one shard.  A null text
    has only the end id.  Each attempt writes a file of its own and the
    manifest (``folder/manifest``) names the files that count, so tasks can be
    repeated.  An empty table gives an empty manifest.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    order = ("key", F.xxhash64("text"))
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches):
        encoder = piece_encoder(os.path.expandvars(tokenizer))
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex}"
        keys, sizes, n_null, out = [], [], 0, None
        for batch in by_bytes(batches):
            if out is None:
                system, path = storage(name)
                out = system.open_output_stream(path)
            ids = [x + end for x in encoder.ids(texts(batch))]
            out.write(b"".join(ids))
            sizes.append(np.array([len(x) for x in ids], "<i8") // encoder.dtype.itemsize)
            keys.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
            n_null += batch.column(0).null_count
        if out is None:
            return
        keys, ends = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
        footer = {"id_bytes": encoder.dtype.itemsize, "n_tokens": int(ends[-1]), "n_null": n_null, "arrays": []}
        for array_name, array in {"keys": keys, "ends": ends, **index_arrays(keys, n_null)}.items():
            footer["arrays"].append([array_name, array.dtype.str, len(array)])
            out.write(array.tobytes())
        tail = json.dumps(footer).encode()
        out.write(tail + len(tail).to_bytes(8, "little") + MAGIC)
        out.close()
        known = keys[n_null:].tolist()
        yield pa.RecordBatch.from_pylist([{
            "shard": shard, "file": name, "n_docs": len(keys), "n_tokens": int(ends[-1]),
            "first_key": known[0] if known else None, "last_key": known[-1] if known else None}],
            pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()),
                       ("n_tokens", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64())]))

    sorted_rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class ShardReader:
    """Reads one shard file: single keys by offset, or all documents with the whole index in memory."""

    def __init__(self, path: str):
        system, inner = storage(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        length, magic = np.frombuffer(self.file.read_at(16, size - 16), "<u8,S8")[0].tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id shard")
        footer = json.loads(self.file.read_at(length, size - 16 - length))
        self.dtype, self.n_null = np.dtype(f"<u{footer['id_bytes']}"), footer["n_null"]
        at, self.places = footer["n_tokens"] * self.dtype.itemsize, {}
        for name, kind, n in footer["arrays"]:
            self.places[name] = at, np.dtype(kind), n
            at += n * np.dtype(kind).itemsize
        self.level_sizes = self.part("level_sizes", 0, self.places["level_sizes"][2])

    def part(self, name: str, first: int, last: int) -> np.ndarray:
        """Entries ``first`` up to, not including, ``last`` of an index array, read from the file."""
        at, kind, n = self.places[name]
        last = min(last, n)
        return np.frombuffer(self.file.read_at((last - first) * kind.itemsize, at + first * kind.itemsize), kind)

    def __getattr__(self, name: str) -> np.ndarray:
        """An index array as a whole, loaded when it is first used."""
        if name not in self.__dict__.get("places", ()):
            raise AttributeError(name)
        self.__dict__[name] = self.part(name, 0, self.places[name][2])
        return self.__dict__[name]

    @cached_property
    def hash(self) -> PerfectHash:
        bits = np.unpackbits(self.bits)[:self.level_sizes.sum()].astype(bool)
        return PerfectHash(np.split(bits, np.cumsum(self.level_sizes)[:-1]) if len(self.level_sizes) else [])

    def number(self, key: np.ndarray) -> int | None:
        """The perfect hash of one key, from one block of bits on each level that it passes."""
        for place, start in zip(places(key, self.level_sizes.tolist()), np.cumsum([0, *self.level_sizes]).tolist()):
            block, inside = divmod(start + place, BLOCK_BITS)
            taken = np.unpackbits(self.part("bits", block * BLOCK_BITS // 8, (block + 1) * BLOCK_BITS // 8))
            if taken[inside]:
                return int(self.part("ranks", block, block + 1)[0]) + int(taken[:inside].sum())
        return None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key (0 if the key is absent)."""
        number = self.hash.numbers(keys)
        if not len(self.marks):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        known = (number >= 0) & (self.marks[number] == fingerprints(keys))
        return np.where(known, self.first[number], 0), np.where(known, self.runs[number], 0)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` up to, not including, ``last``."""
        a = int(self.ends[first - 1]) if first else 0
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((int(self.ends[last - 1]) - a) * width, a * width), self.dtype)

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of each document with this key."""
        wanted = np.array([key], np.int64)
        n = self.number(wanted)
        if n is None or self.part("marks", n, n + 1)[0] != fingerprints(wanted)[0]:
            return []
        first, runs = int(self.part("first", n, n + 1)[0]), int(self.part("runs", n, n + 1)[0])
        ends = self.part("ends", max(0, first - 1), first + runs).tolist()
        starts = ends[:-1] if first else [0, *ends[:-1]]
        width = self.dtype.itemsize
        return [np.frombuffer(self.file.read_at((b - a) * width, a * width), self.dtype)
                for a, b in zip(starts, ends[-runs:])]

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """All documents as (numbers, starts, ids), found by key through the index, in bounded blocks."""
        first, runs = self.find(np.unique(self.keys[self.n_null:]))
        found = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        numbers = np.concatenate([np.arange(self.n_null), found])
        starts = np.concatenate([[0], self.ends])
        group = starts[numbers] // READ_IDS
        for block in np.split(numbers, np.flatnonzero(np.diff(group)) + 1):
            if len(block):
                a, b = int(block[0]), int(block[-1]) + 1
                yield block, starts[block], np.split(self.ids(a, b), self.ends[a:b - 1] - starts[a])


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Digest of every stored document, read back from the shard files.

    ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(row["file"])
                for numbers, starts, ids in reader.documents():
                    yield pa.record_batch([
                        pa.array(reader.keys[numbers], pa.int64(), mask=numbers < reader.n_null),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()),
                    ], ["key", "start", "n_tokens", "ids_crc32"])

    # One row a shard: deal them out so that every core reads some.
    spread = placed.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def document_ids(manifest: DataFrame, key: int) -> list[np.ndarray]:
    """The ids of each document with ``key``: the manifest names its shards, their indexes its offsets."""
    found = manifest.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).orderBy("shard")
    return [ids for row in found.select("file").collect() for ids in ShardReader(row.file).get(key)]


def token_shard_digest(docs: DataFrame, tokenizer: str = "$TOKENIZER_DIR/byte_bpe_50k.json") -> DataFrame:
    """Write ``docs`` as token-id shards in the shared work folder and digest what was written."""
    manifest = write_token_shards(docs, work_folder(docs.sparkSession, "token-shards"), tokenizer)
    return read_token_shards(manifest).withColumnRenamed("key", "doc_id")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id shards of all documents."""
    return token_shard_digest(read_table(spark, data_dir, "documents"))
