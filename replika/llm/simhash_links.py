"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A text's fingerprint has a bit set where more than half of its word shingles' hashes have it.
Fingerprints within ``max_bits`` differing bits are linked, and linked texts form groups.

Fingerprints meet where all but ``max_bits`` of their blocks of bits agree, so no pair within the
distance is missed. Where many meet, a hierarchical index finds the pairs: fingerprints sorted by
their rank in the Gray code have long common bit patterns; an upper node holds the pattern that
all fingerprints below it share, and a search adds up the differing bits on its way down, leaving
a whole group as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replika.llm.tables import in_blocks, join_roots, linked_groups, sorted_runs, written
from replika.llm.words import text_slices

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
FANOUT = 8
BLOCK_CODES = 1 << 16
QUERIES_AT_ONCE = 512
HASHES_AT_ONCE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    ends = ends[shingle_words - 1 :] or [len(line)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], HASH_SEED) for s, e in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            out = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(out)], ["doc_id", "code"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code): each row's fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "doc_id long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's position in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over distinct fingerprints in Gray order; each node holds the bits its codes share."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        pattern, shared = codes[self.order], np.full(len(codes), ALL)
        self.levels = [(pattern, shared)]
        while len(pattern) > 1:
            at = np.arange(0, len(pattern), FANOUT)
            one = np.bitwise_and.reduceat(pattern & shared, at)
            zero = np.bitwise_and.reduceat(~pattern & shared, at)
            pattern, shared = one, one | zero
            self.levels.append((pattern, shared))

    def near(self, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in ``codes``, position in the index) within ``max_bits`` bits."""
        query, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        differing, known = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, shared = self.levels[depth]
            if depth < len(self.levels) - 1:
                children = np.minimum(FANOUT, len(pattern) - node * FANOUT)
                first = np.repeat(node * FANOUT - np.cumsum(children) + children, children)
                query, differing, known = (np.repeat(x, children) for x in (query, differing, known))
                node = first + np.arange(len(first))
            fresh = (codes[query] ^ pattern[node]) & shared[node] & ~known
            differing = differing + np.bitwise_count(fresh)
            keep = differing <= max_bits
            query, node, differing, known = query[keep], node[keep], differing[keep], shared[node[keep]]
        return query, self.order[node]


def _near_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """A spanning set of the links among the fingerprints of each block."""
    for table, bounds in sorted_runs(batches, "block"):
        codes = table.column("code").to_numpy().view(np.uint64)
        nodes = table.column("node").to_numpy()
        found = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo == 2:
                if int(codes[lo] ^ codes[lo + 1]).bit_count() <= max_bits:
                    found.append((nodes[lo : lo + 1], nodes[lo + 1 : hi]))
            elif hi - lo > 2:
                index, roots = GrayIndex(codes[lo:hi]), np.arange(hi - lo)
                for at in range(lo, hi, QUERIES_AT_ONCE):
                    a, b = index.near(codes[at : min(hi, at + QUERIES_AT_ONCE)], max_bits)
                    join_roots(roots, a + at - lo, b)
                tied = np.flatnonzero(roots != np.arange(hi - lo))
                found.append((nodes[lo + tied], nodes[lo + roots[tied]]))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_groups(codes: DataFrame, max_bits: int = MAX_BITS, block_codes: int = BLOCK_CODES) -> DataFrame:
    """(code, component) for every fingerprint of ``codes`` (doc_id, code).

    ``component`` is the smallest doc_id reachable over links of at most ``max_bits`` bits. Equal
    fingerprints are merged first, so groups of copies cost one row here. Where more than
    ``block_codes`` different ones meet, they are compared in blocks by several tasks.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for pair in combinations(range(blocks), 2):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pair)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    distinct = written(codes.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("node")))
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    meeting = distinct.select("node", "code", F.explode(keys).alias("key"))
    many = written(meeting.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > block_codes))
    meeting = in_blocks(meeting.join(many, "key", "left").fillna(1, "rows"), block_codes).select("block", "node", "code")
    meeting = meeting.repartition("block").sortWithinPartitions("block")
    links = meeting.mapInArrow(partial(_near_links, max_bits=max_bits), "a long, b long")
    groups = linked_groups(links).withColumnRenamed("component", "smallest")
    return distinct.join(groups, "node", "left").select(
        "code", F.coalesce("smallest", "node").alias("component")
    )


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` has 16 lowercase hex digits. ``component_id`` is the smallest doc_id reachable
    over links, the row's own included. Words are runs of anything but ASCII white space, with A-Z
    lowered; a text of fewer words than a shingle is one shingle. Null and blank texts have
    fingerprint zero and are linked like any other. A row without an id links nothing; its
    component_id is that of the rows with an equal fingerprint, or null. Rows that repeat an id
    are kept.
    """
    codes = written(fingerprints(docs, id_col, text_col, shingle_words))
    groups = written(near_groups(codes, max_bits))
    return codes.join(groups, "code", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Rows without an id stay. Rows that share an id stay or go together.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
