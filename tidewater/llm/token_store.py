"""Token ids in binary shard files with constant-time access by document key.

A shard file holds, one after another: the raw ids of its documents in key
order, the documents' keys and bounds, and a minimal perfect hash index. The
index maps a key to its document's number without storing the keys a second
time; a fingerprint at each slot tells keys that are not there. Layout, all
little-endian: ids (16 or 32 bits each), ``keys`` int64[n], ``bounds``
int64[n + 1] counted in ids, ``slots`` int64[m] (document numbers), ``prints``
uint32[m], the index's bit levels, and a footer of ``FOOTER`` int64 values.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import count_parts, slices
from tidewater.llm.tokens import SLICE_BYTES, word_coder
from tidewater.session import scratch_path
from tidewater.sources.tables import table_path

FOOTER = ("id_bytes", "documents", "unkeyed", "ids", "slots", "levels", "level_bytes")
SHARDS = "file string, shard int, documents long, ids long"
STORED = "doc_id long, shard int, place long, n_tokens long, ids_crc32 long"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key; another one for each seed."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct keys.

    Level by level, keys hash into twice as many bits as there are keys left.
    A bit hit by one key belongs to it; keys that collide go to the next
    level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        bits = np.concatenate([np.zeros(1, bool), *levels])
        self.rank = np.cumsum(bits)
        self.first = np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            at = (_mix(left, len(levels)) % np.uint64(2 * len(left))).astype(np.int64)
            hits = np.bincount(at, minlength=2 * len(left))
            levels.append(hits == 1)
            left = left[hits[at] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where no level has a bit for it."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            at = (_mix(keys[left], number) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            out[left[hit]] = self.rank[self.first[number] + at[hit]]
            left = left[~hit]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1000) >> np.uint64(32)).astype("<u4")


def _index(keys: np.ndarray) -> list[bytes]:
    """Slots, fingerprints and levels for sorted keys; repeated keys point to their first row."""
    distinct, first = np.unique(keys, return_index=True)
    index = PerfectHash.build(distinct)
    at = index.slots(distinct)
    slots, prints = np.empty(len(distinct), "<i8"), np.empty(len(distinct), "<u4")
    slots[at], prints[at] = first, _fingerprints(distinct)
    sizes = np.array([len(x) for x in index.levels], "<i8")
    bits = np.packbits(np.concatenate([np.zeros(0, bool), *index.levels]))
    return [slots.tobytes(), prints.tobytes(), sizes.tobytes(), bits.tobytes()]


class TokenShard:
    """One shard file, read back."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        with filesystem.open_input_file(path) as f:
            data = f.read()
        footer = dict(zip(FOOTER, np.frombuffer(data[-8 * len(FOOTER):], "<i8").tolist()))
        at = 0

        def take(count: int, dtype: str) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, dtype, count, at)
            at += out.nbytes
            return out

        self.ids = take(footer["ids"], f"<u{footer['id_bytes']}")
        self.unkeyed = footer["unkeyed"]
        self.keys = take(footer["documents"] - self.unkeyed, "<i8")
        self.bounds = take(footer["documents"] + 1, "<i8")
        self.slots = take(footer["slots"], "<i8")
        self.prints = take(footer["slots"], "<u4")
        sizes = take(footer["levels"], "<i8")
        bits = np.unpackbits(take(footer["level_bytes"], "u1"))[:sizes.sum()].astype(bool)
        self.index = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's document number, the first of several with that key, or -1."""
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _fingerprints(keys[known])
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.slots[slots[known]] + self.unkeyed
        return out

    def document(self, number: int) -> np.ndarray:
        return self.ids[self.bounds[number]:self.bounds[number + 1]]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and write them to shard files under ``path``, in key order.

    Returns one row per file. ``path`` is any address that pyarrow's file
    systems know and that all executors reach. A task writes under a name of
    its own and renames the file at the end, so a repeated or parallel attempt
    leaves one whole file. Null texts hold only the end id. Rows without a key
    come first and are found by number, not by key; repeated keys all stay.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer)
        end = np.array([end_id], coder.dtype)
        filesystem, folder = fs.FileSystem.from_uri(path)
        shard = TaskContext.get().partitionId()
        file = f"{folder}/tokens-{shard:07d}.bin"
        own = f"{folder}/.{uuid.uuid4().hex}"
        keys, lengths, unkeyed = [], [0], 0
        filesystem.create_dir(folder, recursive=True)
        with filesystem.open_output_stream(own) as out:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    for ids in coder.encode(part["text"]):
                        out.write(ids.tobytes() + end.tobytes())
                        lengths.append(len(ids) + 1)
                    unkeyed += part["doc_id"].null_count
                    keys.append(part["doc_id"].drop_null().to_numpy())
            sorted_keys = np.concatenate([np.zeros(0, "<i8"), *keys])
            bounds = np.cumsum(np.array(lengths, "<i8"))
            parts = _index(sorted_keys)
            footer = [end.itemsize, len(lengths) - 1, unkeyed, bounds[-1], len(parts[0]) // 8,
                      len(parts[2]) // 8, len(parts[3])]
            for part in (sorted_keys, bounds, *parts, np.array(footer, "<i8")):
                out.write(part if isinstance(part, bytes) else part.tobytes())
        filesystem.move(own, file)
        yield pa.RecordBatch.from_pydict({
            "file": [file], "shard": pa.array([shard], pa.int32()),
            "documents": [len(lengths) - 1], "ids": [int(bounds[-1])]})

    parts = count_parts(docs, text)
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
            .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
            .mapInArrow(write, SHARDS))


def read_token_shards(shards: DataFrame, path: str) -> DataFrame:
    """One row per stored document, each with a key fetched through the index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(path)
        for batch in batches:
            for file, number in zip(batch["file"].to_pylist(), batch["shard"].to_pylist()):
                shard = TokenShard(filesystem, file)
                count = len(shard.bounds) - 1
                repeat = np.arange(len(shard.keys)) - np.searchsorted(shard.keys, shard.keys)
                found = np.concatenate([np.arange(shard.unkeyed), shard.find(shard.keys) + repeat])
                documents = [shard.document(i) for i in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([None] * shard.unkeyed + shard.keys.tolist(), pa.int64()),
                    pa.array(np.full(count, number, np.int32)), pa.array(shard.bounds[found]),
                    pa.array([len(x) for x in documents], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4")) for x in documents], pa.int64()),
                ], ["doc_id", "shard", "place", "n_tokens", "ids_crc32"])

    return shards.repartition(max(1, shards.count()), "shard").mapInArrow(read, STORED)


def store_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the shards, read them back, and count ``start`` over all of them."""
    spark = docs.sparkSession
    manifest = f"{path}/manifest"
    write_token_shards(docs, path, tokenizer, end_id).write.parquet(manifest)
    shards = spark.read.parquet(manifest)
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids"))
                           .alias("before"))
    return (read_token_shards(shards, path).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens",
                    "ids_crc32", "shard"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum as its token file holds them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = scratch_path(spark, "token-store")
    return store_documents(docs, path if ":" in path else f"file://{path}",
                           os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
