"""Benchmark passages inside training documents, found by a prefix-filtered join.

Every run of ``window`` consecutive words of a benchmark item is one window (an item with fewer
words is one window of its own length). A document can hold a window only if it holds the
window's rarest word, so the join looks up that one word per window. Rarity is counted over all
documents. A match must leave room for the words before and after it in the document, and is then
compared word by word.

The benchmark's windows are sent to every executor in blocks of at most ``block_bytes`` of item
text; the documents are read once for each block, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.llm.tables import written
from replika.llm.words import LETTERS_DIGITS, Words, range_hashes, text_slices

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20


class _Rare:
    """Positions in a sorted array of word hashes; most other words are ruled out by one look-up."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.seen = np.unique(hashes), np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``words``, positions in the array) of the words that it holds."""
        at = np.flatnonzero(self.seen[words >> np.uint64(44)])
        spot = np.minimum(np.searchsorted(self.hashes, words[at]), max(0, len(self.hashes) - 1))
        same = self.hashes[spot] == words[at] if len(self.hashes) else np.zeros(0, bool)
        return at[same], spot[same]


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    rare = _Rare(vocabulary.value)
    counts = np.zeros(len(rare.hashes), np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            _, spots = rare.find(Words(part.column("text"), LETTERS_DIGITS).hashes(lower=True))
            counts += np.bincount(spots, minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(rare.hashes[used].view(np.int64)), pa.array(counts[used])], ["word", "n"]
    )


class Windows:
    """The different windows of a block of benchmark items, each filed under its rarest word.

    The items that hold window w are ``item[held[w]]`` to ``item[held[w + 1] - 1]``.
    """

    def __init__(self, ids: list, texts: list[str | None], size: int):
        words = Words(pa.array(texts, pa.string()), LETTERS_DIGITS)
        self.ids, self.words = ids, words.hashes(lower=True)
        lengths = np.diff(words.bounds)
        count = np.where(lengths > 0, np.maximum(1, lengths - size + 1), 0)
        item = np.repeat(np.arange(len(ids)), count)
        start = np.repeat(words.bounds[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
        length = np.minimum(size, lengths)[item]
        pairs = np.stack([range_hashes(self.words, start, start + length), item.astype(np.uint64)])
        (windows, items), at = np.unique(pairs, axis=1, return_index=True)
        _, first = np.unique(windows, return_index=True)
        self.item, self.held = items.astype(np.int64), np.append(first, len(windows))
        self.start, self.length = start[at[first]], length[at[first]]

    def items(self, windows: np.ndarray) -> np.ndarray:
        """The items that hold any of these windows."""
        return np.unique(np.concatenate([self.item[s:e] for s, e in self.held[np.stack([windows, windows + 1], axis=1)]]))

    def file(self, frequency: dict[int, int]) -> None:
        """Choose each window's rarest word by the corpus counts and sort the windows by it."""
        counts = np.array([frequency.get(int(w), 0) for w in self.words.view(np.int64)], np.int64)
        least, self.offset = np.full(len(self.start), np.iinfo(np.int64).max), np.zeros(len(self.start), np.int64)
        for k in range(int(self.length.max(initial=0))):
            at = np.minimum(self.start + k, len(self.words) - 1)
            better = (k < self.length) & (counts[at] < least)
            least[better], self.offset[better] = counts[at[better]], k
        prefix = self.words[self.start + self.offset] if len(self.start) else self.words[:0]
        self.filed = np.argsort(prefix, kind="stable")
        self.rare = _Rare(prefix)
        self.bounds = np.append(np.searchsorted(prefix[self.filed], self.rare.hashes), len(prefix))

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence in texts whose words lie within ``bounds``."""
        at, spot = self.rare.find(words)
        count = self.bounds[spot + 1] - self.bounds[spot]
        window = self.filed[np.repeat(self.bounds[spot] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = np.repeat(at, count)
        text = np.searchsorted(bounds, at, "right") - 1
        first = at - self.offset[window]
        fits = (first >= bounds[text]) & (first + self.length[window] <= bounds[text + 1])
        first, window = first[fits], window[fits]
        for k in range(int(self.length[window].max(initial=0))):
            here = k < self.length[window]
            same = ~here
            same[here] = words[first[here] + k] == self.words[self.start[window[here]] + k]
            first, window = first[same], window[same]
        return first, window


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])]


def _find(batches: Iterator[pa.RecordBatch], windows) -> Iterator[pa.RecordBatch]:
    index: Windows = windows.value
    for batch in batches:
        for part in text_slices(batch, "_text"):
            words = Words(part.column("_text"), LETTERS_DIGITS)
            first, window = index.find(words.hashes(lower=True), words.bounds)
            text = np.searchsorted(words.bounds, first, "right") - 1
            hits, items = part.column("_hits").to_pylist(), part.column("_items").to_pylist()
            for i in np.unique(text):
                base, n = words.bounds[i], words.bounds[i + 1] - words.bounds[i]
                own = text == i
                hit = np.zeros(n, bool)
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, first[own] - base, 1)
                np.add.at(edges, first[own] - base + index.length[window[own]], -1)
                hit |= np.cumsum(edges[:-1]) > 0
                for span in hits[i]:
                    hit[span["start"] : span["end"]] = True
                hits[i] = _spans(hit)
                named = {index.ids[j] for j in index.items(np.unique(window[own]))} - {None}
                items[i] = sorted({*items[i], *named})
            columns = dict(zip(part.schema.names, part.columns))
            columns["_hits"] = pa.array(hits, columns["_hits"].type)
            columns["_items"] = pa.array(items, columns["_items"].type)
            columns["_n_words"] = pa.array(np.diff(words.bounds), pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: (row, n_words, hits, items).

    ``row`` holds the document's own columns, so that none can clash. ``hits`` are the disjoint
    spans of words (first, one past the last) covered by occurrences of benchmark windows, and
    ``items`` the ids, as text, of the items that these belong to. Words are runs of ASCII letters,
    digits and characters beyond ASCII, compared with A-Z lowered. Null texts have no words. An
    item without an id counts towards ``hits`` only; an item without words is never found.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    frame = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    frame = frame.selectExpr("*", "cast(array() as array<struct<start:int,end:int>>) AS _hits",
                             "cast(array() as array<string>) AS _items", "0L AS _n_words")
    for i in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i).toArrow()
        windows = Windows(block.column("id").to_pylist(), block.column("text").to_pylist(), window)
        vocabulary = spark.sparkContext.broadcast(windows.words)
        counts = docs.select(F.col(text_col).alias("text")).mapInArrow(
            partial(_count_words, vocabulary=vocabulary), "word long, n long"
        )
        counted = counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        windows.file(dict(zip(counted.column("word").to_pylist(), counted.column("n").to_pylist())))
        search = partial(_find, windows=spark.sparkContext.broadcast(windows))
        frame = (written(frame) if i else frame).mapInArrow(search, frame.schema)
    return frame.select(F.col("_row").alias("row"), F.col("_n_words").alias("n_words"),
                        F.col("_hits").alias("hits"), F.col("_items").alias("items"))


def n_hit(hits: Column) -> Column:
    """Number of words that the disjoint spans ``hits`` cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window."""
    found = find_overlaps(docs, benchmark, **options)
    return found.where(F.size("hits") == 0).select(*(F.col("row")[c].alias(c) for c in docs.columns))
