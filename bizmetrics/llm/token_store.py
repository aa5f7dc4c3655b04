"""Token ids in binary files with keyed access.

A shard file holds the ids of its documents one after another, then an index:
a minimal perfect hash gives each document key a slot, and the slot holds a
fingerprint of the key and the document's number, from which its place in the
ids follows.  A look-up takes the same few steps however many documents there
are, and keys that were never stored are told apart by their fingerprints.

Files are written by the tasks themselves through ``pyarrow.fs``, so the folder
may be any store that it can reach.  A task that runs again writes a new file;
only files listed in the manifest count.
"""

from __future__ import annotations

import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .. import session
from .common import written
from .perfect_hash import PerfectHash, mix
from .tokenizing import encoder

#: Documents in a shard, on average.
SHARD_DOCS = 20_000
#: Ids that a reader holds at once.
READ_IDS = 4_000_000

_SECTIONS = {"keys": "<i8", "named": "u1", "ends": "<i8", "sizes": "<i8", "bits": "u1", "prints": "<u4", "docs": "<u4"}


class ShardWriter:
    """Writes one shard: documents in order, then the index."""

    def __init__(self, path: str, id_type: str):
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.file, self.id_type = store.open_output_stream(name), id_type
        self.keys: list[int | None] = []
        self.ends: list[int] = []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.file.write(ids.astype(self.id_type).tobytes())
        self.keys.append(key)
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids))

    def close(self) -> None:
        keys = np.array([k or 0 for k in self.keys], "<i8")
        # a repeated key leads to its first document; documents without a key are only read in order
        named = np.array([k is not None for k in self.keys], bool)
        unique, at = np.unique(keys[named], return_index=True)
        docs = np.flatnonzero(named)[at]
        index = PerfectHash.build(unique)
        slots = index.slots(unique)
        prints, places = np.zeros(len(unique), "<u4"), np.zeros(len(unique), "<u4")
        prints[slots], places[slots] = mix(unique, -2) >> np.uint64(32), docs
        own = np.zeros(len(keys), "u1")
        own[docs] = 1
        parts = {"keys": keys, "named": own + 2 * (~named).astype("u1"), "ends": np.array(self.ends, "<i8"), "sizes": index.sizes, "bits": np.packbits(index.bits), "prints": prints, "docs": places}
        for name, kind in _SECTIONS.items():
            self.file.write(parts[name].astype(kind).tobytes())
        foot = json.dumps({"id_type": self.id_type, "n_bits": len(index.bits), "lengths": {n: len(parts[n]) for n in _SECTIONS}}).encode()
        self.file.write(foot + len(foot).to_bytes(8, "little"))
        self.file.close()


class Shard:
    """A shard file opened for reading."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        foot = json.loads(self.file.read_at(length, size - 8 - length))
        self.id_type = np.dtype(foot["id_type"])
        sizes = {n: foot["lengths"][n] * np.dtype(kind).itemsize for n, kind in _SECTIONS.items()}
        at = size - 8 - length - sum(sizes.values())
        for section, kind in _SECTIONS.items():
            setattr(self, section, np.frombuffer(self.file.read_at(sizes[section], at), kind))
            at += sizes[section]
        self.starts = np.r_[0, self.ends[:-1]] if len(self.ends) else self.ends
        self.index = PerfectHash(self.sizes, np.unpackbits(self.bits, count=foot["n_bits"]).astype(bool))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's document number, or -1 if the shard has no such key."""
        slots = self.index.slots(keys)
        found = slots >= 0
        found[found] = self.prints[slots[found]] == (mix(keys[found], -2) >> np.uint64(32)).astype(np.uint32)
        out = np.full(len(keys), -1)
        out[found] = self.docs[slots[found]]
        found[found] = self.keys[out[found]] == keys[found]
        return np.where(found, out, -1)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end``, counted from the start of the shard."""
        width = self.id_type.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.id_type)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None."""
        doc = int(self.find(np.array([key], np.int64))[0])
        return None if doc < 0 else self.ids(int(self.starts[doc]), int(self.ends[doc]))


def write_tokens(df: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 2, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Write the token ids of all texts in ascending order of ``key``; return the manifest.

    It has a row for each shard: ``shard, path, n_docs, n_tokens, first_key,
    last_key, start`` (ids in the shards before it).  A null text is a document
    of only its end token, and documents without a key come first.
    """
    docs = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    shards = 1 + docs.count() // shard_docs
    id_type = "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 65_536 else "<u4"

    def write(batches):
        encode, writer = encoder(tokenizer).encode, None
        for batch in batches:
            for name, body in zip(batch["key"].to_pylist(), batch["text"]):
                if writer is None:
                    path = f"{folder}/{uuid.uuid4().hex}.ids"
                    writer = ShardWriter(path, id_type)
                writer.add(name, np.append(encode(body.as_py()), np.uint32(end_id)))
        if writer:
            writer.close()
            names = [k for k in writer.keys if k is not None]
            row = {"shard": TaskContext.get().partitionId(), "path": path, "n_docs": len(writer.keys), "n_tokens": writer.ends[-1], "first_key": min(names, default=None), "last_key": max(names, default=None)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64())]))

    ordered = docs.repartitionByRange(shards, "key").sortWithinPartitions("key")
    manifest = written(ordered.mapInArrow(write, "shard int, path string, n_docs bigint, n_tokens bigint, first_key bigint, last_key bigint"), "tokens")
    # one row for each shard, so one task can hold the running total
    before = F.sum("n_tokens").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1))
    return manifest.withColumn("start", F.coalesce(before, F.lit(0)))


def read_tokens(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """``<key>, start, n_tokens, ids_crc32`` of every stored document, read from the files."""

    def read(batches):
        for shard_row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(shard_row["path"])
            doc = np.arange(len(shard.keys))
            own = shard.named == 1
            doc[own] = shard.find(shard.keys[own])
            starts, ends, first = shard.starts[doc], shard.ends[doc], 0
            while first < len(doc):
                last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_IDS, side="right")))
                base = int(starts[first])
                ids = shard.ids(base, int(ends[last - 1])).astype("<u4")
                sums = [zlib.crc32(ids[a - base : b - base]) for a, b in zip(starts[first:last].tolist(), ends[first:last].tolist())]
                rows = slice(first, last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys[rows], mask=shard.named[rows] >= 2), pa.array(starts[rows] + shard_row["start"]), pa.array(ends[rows] - starts[rows]), pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )
                first = last

    shards = max(1, manifest.count())
    files = manifest.select("path", "start").repartition(shards)
    return files.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("key", key)


def store_folder(df: DataFrame) -> str:
    """A new folder for shards in the shared work folder, as a URI."""
    path = session.fresh_dir(df.sparkSession, "tokens")
    return path if "://" in path or path.startswith("/") else f"file://{path}"
