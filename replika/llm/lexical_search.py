"""Ranked lexical search turned round: a small set of items waits, and the documents stream by.

The inverted index holds the items' terms, not the documents', and goes to every executor. Each task
counts the terms of its documents, scores them against all items at once and keeps the best few of
each item; the tasks' lists are merged at the end. Nothing is stored or shuffled for a document that
does not reach a list.

Items go out in blocks of at most ``block_bytes`` of text, each of which reads the documents twice:
for the counts of its terms over the corpus, and for the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replika.llm.words import LETTERS_DIGITS, Words, text_slices

BEST = 10
BLOCK_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 22
NO_ID = np.iinfo(np.int64).min
FOUND = "item int, doc_id long, score long"


class ItemIndex:
    """For each term the items that hold it, and what the term is worth."""

    def __init__(self, texts: list[str | None]):
        words = Words(pa.array(texts, pa.string()), LETTERS_DIGITS)
        item = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        pairs = np.unique(np.stack([words.hashes(lower=True), item.astype(np.uint64)]), axis=1)
        self.terms, first = np.unique(pairs[0], return_index=True)
        self.bounds = np.append(first, pairs.shape[1])
        self.items, self.n_items = pairs[1].astype(np.int64), len(texts)
        self.weights = np.zeros(len(self.terms), np.int64)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.terms >> np.uint64(44)] = True

    def counts(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) of the index's terms among words that belong to the given texts."""
        at = np.flatnonzero(self.likely[words >> np.uint64(44)])
        spot = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        same = self.terms[spot] == words[at]
        pair, n = np.unique(text[at[same]] * len(self.terms) + spot[same], return_counts=True)
        return *np.divmod(pair, max(1, len(self.terms))), n


def _texts(batches: Iterator[pa.RecordBatch], index: ItemIndex):
    """Slices of documents with their numbers of words and the counts of the index's terms."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = Words(part.column("text"), LETTERS_DIGITS)
            lengths = np.diff(words.bounds)
            text = np.repeat(np.arange(len(lengths)), lengths)
            yield part, lengths, index.counts(words.hashes(lower=True), text)


def _statistics(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    """Rows (term, n): documents that hold the term; -1 stands for those with any term, -2 for all terms."""
    held, docs, total = np.zeros(len(index.value.terms), np.int64), 0, 0
    for _, lengths, (_, term, _) in _texts(batches, index.value):
        held += np.bincount(term, minlength=len(held))
        docs, total = docs + int(np.count_nonzero(lengths)), total + int(lengths.sum())
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array([*used.tolist(), -1, -2], pa.int64()),
                                      pa.array([*held[used].tolist(), docs, total], pa.int64())], ["term", "n"])


class _Heaps:
    """The best documents of every item so far."""

    def __init__(self, n_items: int, size: int):
        self.size, self.least = size, np.ones(n_items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in a table of scores, one row per item and one column per document."""
        item, at = np.nonzero(scores >= self.least[:, None])
        item, doc, score = (np.concatenate(x) for x in (
            (self.item, item), (self.doc, docs[at]), (self.score, scores[item, at])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < self.size
        order = order[kept]
        self.item, self.doc, self.score = item[kept], doc[order], score[order]
        full = np.flatnonzero(np.bincount(self.item, minlength=len(self.least)) == self.size)
        self.least[full] = self.score[np.searchsorted(self.item, full, "right") - 1]


def _search(batches: Iterator[pa.RecordBatch], index, n_docs: int, n_terms: int, best: int) -> Iterator[pa.RecordBatch]:
    index: ItemIndex = index.value
    heaps = _Heaps(index.n_items, best)
    step = max(1, SCORES_AT_ONCE // max(1, index.n_items))
    for part, lengths, (text, term, tf) in _texts(batches, index):
        longer = np.array([10 + 90 * n * n_docs // n_terms for n in lengths.tolist()] if n_terms else [], np.int64)
        ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
        worth = index.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * longer[text]))
        for low in range(0, len(lengths), step):
            high = min(low + step, len(lengths))
            own = slice(*np.searchsorted(text, [low, high]))
            count = index.bounds[term[own] + 1] - index.bounds[term[own]]
            posting = np.repeat(index.bounds[term[own]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            scores = np.zeros(index.n_items * (high - low), np.int64)
            np.add.at(scores, index.items[posting] * (high - low) + np.repeat(text[own] - low, count),
                      np.repeat(worth[own], count))
            heaps.add(scores.reshape(index.n_items, -1), ids[low:high])
    yield pa.RecordBatch.from_arrays(
        [pa.array(heaps.item, pa.int32()), pa.array(heaps.doc, mask=heaps.doc == NO_ID), pa.array(heaps.score)],
        ["item", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lowered. A rare term
    is worth more than a common one, its repeats add less and less, and long documents need more of them.
    Scores are whole numbers, so that they do not depend on the order of sums. Equal scores rank by ascending
    document id, null first. Rows that share an item id count as one item. Texts without terms, null ones among
    them, match nothing; an item that no document matches gives no row.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.groupBy(F.col(item_col).alias("item_id")).agg(
        F.array_join(F.collect_list(item_text_col), " ").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    out = None
    for i in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i).toArrow()
        index = ItemIndex(block.column("text").to_pylist())
        counted = corpus.select("text").mapInArrow(
            partial(_statistics, index=spark.sparkContext.broadcast(index)), "term long, n long")
        n = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_docs, n_terms = n.pop(-1, 0), n.pop(-2, 0)
        for term, held in n.items():
            index.weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        found = corpus.mapInArrow(partial(_search, index=spark.sparkContext.broadcast(index), n_docs=n_docs,
                                          n_terms=n_terms, best=best), FOUND)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(block)), pa.int32()), "item_id": block.column("item_id")}))
        found = found.withColumn("rank", rank).where(F.col("rank") <= best).join(names, "item")
        found = found.select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out
