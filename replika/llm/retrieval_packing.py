"""Token sequences of one length, filled with documents that are about the same things.

Documents are sorted by a sketch of their tokens, so that similar ones lie close together, and dealt
in that order into shards of a few thousand. Each shard has its own inverted index with BM25 weights. A document opens
a sequence and its best-ranked unused neighbours follow until the sequence is full; the last of them is
cut and its rest opens the next sequence. Only the last sequence of a task can stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replika.llm.encoding import encoder, id_type
from replika.llm.tables import written
from replika.llm.words import mixed, text_slices

SEQUENCE_IDS = 2048
END_ID = 1
SHARD_DOCS = 4096
SHARD_IDS = 1 << 22
#: A document looks for neighbours by so many of its most telling tokens.
QUERY_TOKENS = 32
K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECES_AT_ONCE = 4096


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """(doc_id, sketch, ids): the sketch holds the two least hashes of the document's tokens.

    The least one is mixed again: it is lower the longer a document is, and long ones must not meet in one task.
    """
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, bounds = encoder(tokenizer).encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype(kind)
            bounds = bounds + np.arange(len(bounds))
            hashes = mixed(ids.astype(np.uint64) + np.uint64(1))
            first, second = (np.minimum.reduceat(h, bounds[:-1]) for h in (hashes >> np.uint64(33), hashes & np.uint64(0xFFFFFFFF)))
            first = mixed(first) >> np.uint64(33)
            cuts = pa.py_buffer((bounds * kind.itemsize).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array((first << np.uint64(32) | second).astype(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(part), [None, cuts, pa.py_buffer(ids)])],
                ["doc_id", "sketch", "ids"])


class ShardIndex:
    """An inverted index over a shard's documents: for each token its documents and their BM25 weights."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.ids, self.bounds, n = ids, bounds, len(bounds) - 1
        length = np.diff(bounds)
        pair, tf = np.unique(ids.astype(np.int64) * n + np.repeat(np.arange(n), length), return_counts=True)
        token, self.docs = np.divmod(pair, n)
        self.tokens, first, held = np.unique(token, return_index=True, return_counts=True)
        self.first = np.append(first, len(pair))
        self.worth = np.where(held > 1, np.log1p((n - held + 0.5) / (held + 0.5)), 0)
        norm = K1 * (1 - B + B * length / max(1, length.mean()))
        self.weights = np.repeat(self.worth, held) * tf * (K1 + 1) / (tf + norm[self.docs])

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share telling tokens with ``doc``, best first."""
        spot = np.searchsorted(self.tokens, np.unique(self.ids[self.bounds[doc] : self.bounds[doc + 1]]))
        spot = spot[np.argsort(-self.worth[spot], kind="stable")[:QUERY_TOKENS]]
        count = self.first[spot + 1] - self.first[spot]
        at = np.repeat(self.first[spot] - np.cumsum(count) + count, count) + np.arange(count.sum())
        score = np.bincount(self.docs[at], self.weights[at], len(unused)) * unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


class _Packer:
    """Fills sequences from one shard after the other; a sequence may go on in the next shard."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence, self.filled = size, first_sequence, 0

    def pack(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces (document, its first id, one past its last, sequence, offset) that hold every id once."""
        index, unused = ShardIndex(ids, bounds), np.ones(len(bounds) - 1, bool)
        length, following, queue = np.diff(bounds).tolist(), 0, iter(())
        doc, at = None, 0
        while True:
            if doc is None:
                doc = next((int(d) for d in queue if unused[d]), None)
                if doc is None:
                    while following < len(unused) and not unused[following]:
                        following += 1
                    if following == len(unused):
                        return
                    doc, queue = following, None
                unused[doc], at = False, 0
            to = min(length[doc], at + self.size - self.filled)
            yield doc, at, to, self.sequence, self.filled
            self.filled += to - at
            if self.filled == self.size:
                self.sequence, self.filled, queue = self.sequence + 1, 0, None
            if to < length[doc]:
                at = to
                continue
            if queue is None:
                queue = iter(index.neighbours(doc, unused)) if self.filled else iter(())
            doc = None


def _ids(batch: pa.RecordBatch, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch, and where each document's begin and end."""
    column = batch.column("ids")
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(batch) + 1] // kind.itemsize
    return np.frombuffer(column.buffers()[2], kind)[bounds[0] : bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def _shards(batch: pa.RecordBatch, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Slices of so many documents or ids at most, or of one document where that has more."""
    bounds, at = _ids(batch, kind)[1], 0
    while at < len(batch):
        to = int(np.searchsorted(bounds, bounds[at] + SHARD_IDS, "right")) - 1
        to = max(at + 1, min(at + SHARD_DOCS, to))
        yield batch.slice(at, to - at)
        at = to


def _pack(batches: Iterator[pa.RecordBatch], size: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    packer = _Packer(size, TaskContext.get().partitionId() << 40)
    for batch in batches:
        for shard in _shards(batch, kind):
            ids, bounds = _ids(shard, kind)
            pieces = np.array(list(packer.pack(ids, bounds)), np.int64).reshape(-1, 5)
            for low in range(0, len(pieces), PIECES_AT_ONCE):
                doc, start, to, sequence, offset = pieces[low : low + PIECES_AT_ONCE].T
                own = [ids[s:e].astype("<u4").tobytes() for s, e in zip(bounds[doc] + start, bounds[doc] + to)]
                yield pa.RecordBatch.from_arrays(
                    [shard.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(own, pa.binary()),
                     pa.array(np.diff(bounds)[doc]), pa.array(sequence), pa.array(offset)],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_IDS, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of ``size`` token ids that hold all of ``docs``, as one row per piece of a document.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``ids``, the piece's ids as little-endian
    unsigned 32-bit integers; ``doc_tokens``, all of the document's ids; ``sequence_id`` and ``offset``, where the piece
    lies. ``end_id`` follows each document. Null texts count as empty and have that id alone. Rows that repeat
    a document id, or have none, are documents of their own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    kind = id_type(tokenizer)
    encoded = written(rows.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id, kind=kind),
                                      "doc_id long, sketch long, ids binary"))
    near = encoded.repartitionByRange("sketch", "doc_id").sortWithinPartitions("sketch", "doc_id", "ids")
    return near.mapInArrow(partial(_pack, size=size, kind=kind), PIECES)
