"""Token ids of documents in binary files, with constant-time access by document key.

``write_token_files`` sorts the documents by key and writes pairs of files:

* ``<name>.ids``: the raw ids of all its documents, one after the other, as little-endian unsigned
  integers of 2 bytes if the vocabulary allows it, else of 4.
* ``<name>.idx``: where each document begins and ends, its key, and a minimal perfect hash: bit
  arrays in which every key owns one set bit. The bit's rank is the key's slot; the slot holds the
  document's row and a fingerprint that tells almost every unknown key from a known one.

A Parquet table in ``manifest`` lists the files in key order with the number of ids before each.
Only files of tasks that succeeded are listed, so repeated attempts leave no trace in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replika.llm.encoding import encoder
from replika.llm.words import mixed, text_slices

END_ID = 2
BITS_PER_KEY = 2
READ_BYTES = 4 << 20
MAGIC = 0x31304B4F54


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys, with a fingerprint and a row per key."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, marks: np.ndarray, rows: np.ndarray):
        self.sizes, self.bits, self.marks, self.rows = sizes, bits, marks, rows
        self.rank = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        """Keys that share a spot with another go on to the next, smaller bit array."""
        keys, left, sizes, arrays = keys.view(np.uint64), keys.view(np.uint64), [], []
        while len(left):
            size = 64 * (len(left) * BITS_PER_KEY // 64 + 1)
            spot = cls._spot(left, len(sizes), size)
            alone = np.bincount(spot, minlength=size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[spot]]
        bits = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
        index = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        slots = index._slots(keys)
        index.marks[slots], index.rows[slots] = mixed(~keys).astype(np.uint32), rows
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        out, base, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            spot = self._spot(keys[open_], level, size) + base
            word, bit = self.bits[spot >> 6], (spot & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[here]] = (self.rank[spot >> 6] + below)[here]
            open_, base = open_[~here], base + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's row, or -1 if the index does not hold it."""
        keys = keys.view(np.uint64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.marks[slots[known]] == mixed(~keys[known]).astype(np.uint32)
        return np.where(known, self.rows[slots] if len(self.rows) else -1, -1)


def _save(store: fs.FileSystem, path: str, keys: list[np.ndarray], lengths: list[np.ndarray], nulls: int) -> None:
    key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    length = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    known = key[nulls:]
    first = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]])) if len(known) else np.zeros(0, np.int64)
    index = KeyIndex.build(known[first], first + nulls)
    head = np.array([MAGIC, len(key), nulls, len(first), len(index.sizes), len(index.bits)], "<i8")
    with store.open_output_stream(path) as out:
        for x in (head, key, length, index.sizes, index.bits, index.rows, index.marks):
            out.write(np.ascontiguousarray(x).tobytes())


def _write(batches: Iterator[pa.RecordBatch], path: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    store, folder = fs.FileSystem.from_uri(path)
    part = TaskContext.get().partitionId()
    name, kind = f"part-{part:06d}-{uuid.uuid4().hex}", encoder(tokenizer).kind
    keys, lengths, nulls, n_ids = [], [], 0, 0
    out = None
    for batch in batches:
        for rows in text_slices(batch, "text"):
            out = out or store.open_output_stream(f"{folder}/{name}.ids")
            ids, bounds = encoder(tokenizer).encode(rows.column("text"))
            out.write(np.insert(ids.astype(kind), bounds[1:], end_id).tobytes())
            nulls += rows.column("doc_id").null_count
            keys.append(rows.column("doc_id").fill_null(0).to_numpy())
            lengths.append(np.diff(bounds) + 1)
            n_ids += int(lengths[-1].sum())
    if out:
        out.close()
        _save(store, f"{folder}/{name}.idx", keys, lengths, nulls)
        row = {"part": part, "name": name, "width": kind.itemsize, "n_ids": n_ids}
        yield pa.RecordBatch.from_pylist([row], pa.schema(
            [("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_ids", pa.int64())]))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` and write the files below ``path``, in ascending key order.

    ``path`` must be a new folder on storage that all executors share. ``end_id`` follows each
    document. Null texts count as empty. Rows without a key come first and can only be scanned;
    rows that repeat a key are all kept, next to each other, and the index leads to the first.
    """
    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = rows.mapInArrow(partial(_write, path=path, tokenizer=tokenizer, end_id=end_id),
                            "part int, name string, width int, n_ids long")
    files.write.parquet(f"{path}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.sparkSession.read.schema(files.schema).parquet(f"{path}/files")
    files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/manifest")


class TokenFile:
    """One pair of files, opened for access by key or row."""

    def __init__(self, path: str, name: str, width: int):
        self.store, folder = fs.FileSystem.from_uri(path)
        self.kind = np.dtype(f"<u{width}")
        with self.store.open_input_stream(f"{folder}/{name}.idx") as file:
            data = file.read()
        magic, n, self.nulls, distinct, levels, words = np.frombuffer(data, "<i8", 6).tolist()
        if magic != MAGIC:
            raise ValueError(f"{name}.idx is not an index of token files")
        at, parts = 48, []
        for kind, count in (("<i8", n), ("<i8", n), ("<i8", levels), ("<u8", words), ("<i8", distinct), ("<u4", distinct)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        self.keys, lengths, sizes, bits, rows, marks = parts
        self.ends = np.concatenate([[0], np.cumsum(lengths)])
        self.index = KeyIndex(sizes, bits, marks, rows)
        self.ids_file = self.store.open_input_file(f"{folder}/{name}.ids")

    def ids(self, row: int, to: int | None = None) -> np.ndarray:
        """The ids of a row, or of all rows from it up to ``to``."""
        first, last = int(self.ends[row]), int(self.ends[row + 1 if to is None else to])
        return np.frombuffer(self.ids_file.read_at((last - first) * self.kind.itemsize, first * self.kind.itemsize), self.kind)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this key, or None."""
        row = int(self.index.find(np.array([key], np.int64))[0])
        return None if row < 0 else self.ids(row)


def _read(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            file = TokenFile(path, part["name"], part["width"])
            known = file.keys[file.nulls :]
            nth = np.arange(len(known))
            new = np.concatenate([[True], known[1:] != known[:-1]])[: len(known)]
            row = file.index.find(known) + nth - np.maximum.accumulate(np.where(new, nth, 0))
            row = np.concatenate([np.arange(file.nulls), row]).astype(np.int64)
            if not np.array_equal(row, np.arange(len(row))):
                raise ValueError(f"{part['name']}: the index leads to wrong rows")
            at = 0
            while at < len(row):
                limit = file.ends[at] + READ_BYTES // 4
                to = max(at + 1, int(np.searchsorted(file.ends, limit, "right")) - 1)
                ids, base = file.ids(at, to).astype("<u4"), file.ends[at]
                cuts = pa.py_buffer(((file.ends[at : to + 1] - base) * 4).astype(np.int32))
                keys = pa.array(file.keys[at:to], mask=np.arange(at, to) < file.nulls)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(file.ends[at:to] + part["start"]),
                     pa.Array.from_buffers(pa.binary(), to - at, [None, cuts, pa.py_buffer(ids)])],
                    ["doc_id", "start", "ids"])
                at = to


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document of the files, its row found by its key.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers.
    """
    files = spark.read.parquet(f"{path}/manifest")
    files = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
    return files.mapInArrow(partial(_read, path=path), "doc_id long, start long, ids binary")
