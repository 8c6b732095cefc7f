"""Passages that occur more than once in a corpus, removed word by word.

A window is ``window`` consecutive words of one document. A word is removed if a window that
covers it has a sequence of words that also starts somewhere else, in another document or in the
same one.

Suffix automata find the repeats. One automaton of the whole corpus would fit no machine, and
sending many of them to all documents would cost shards times documents. So each window names an
anchor, the short word sequence in it with the smallest hash. Equal windows name equal anchors, so
the text around one anchor is a reference shard that has to meet no other text:

1. All windows that share one occurrence of an anchor form a stretch. A stretch whose anchor
   occurs once has no repeated window.
2. Where a whole stretch repeats, so do all its windows. One copy of it stays as a reference.
3. The different stretches around an anchor make one automaton. It tells for every word how long
   the longest match is that ends there and also ends elsewhere; matches of ``window`` words or
   more are removed.

An anchor may have any number of different stretches, such as those at the border of a passage that
a third of all documents share. Equal windows hold their anchor at the same place. So where an anchor
has too many stretches for one automaton, they are cut in two by that place, and grouped by the words
that all windows of a half have in common. Steps 1 to 3 then apply to the halves as they do to whole
stretches, and halves that are still too many are cut again. A half of one place is a single window,
which repeats or does not, so the cutting ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.llm.tables import sorted_runs, written
from replika.llm.words import NOT_SPACE, Words, range_hashes, text_slices

WINDOW_WORDS = 35
ANCHOR_WORDS = 4
#: An automaton takes about 30 kB for each stretch.
REFERENCE_STRETCHES = 1_000
#: Marks between stretches are numbers from here on, which no 64-bit hash reaches.
BORDER = 1 << 64


class SuffixAutomaton:
    """Every run of symbols in a sequence; a state stands for the runs that end at the same places."""

    def __init__(self, symbols: list[int]):
        follow, link, length = [{}], [-1], [0]
        last, self.states = 0, []
        for symbol in symbols:
            new, state = len(length), last
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0 and symbol not in follow[state]:
                follow[state][symbol] = new
                state = link[state]
            if state >= 0:
                known = follow[state][symbol]
                if length[known] > length[state] + 1:
                    known = self._split(follow, link, length, state, symbol)
                link[new] = known
            self.states.append(new)
            last = new
        self.link, self.length = np.array(link), np.array(length)

    @staticmethod
    def _split(follow: list[dict], link: list[int], length: list[int], state: int, symbol: int) -> int:
        """Give the shorter runs of the state after ``state`` a state of their own."""
        old, new = follow[state][symbol], len(length)
        follow.append(follow[old].copy())
        length.append(length[state] + 1)
        link.append(link[old])
        link[old] = new
        while state >= 0 and follow[state].get(symbol) == old:
            follow[state][symbol] = new
            state = link[state]
        return new

    def matches(self) -> np.ndarray:
        """For each symbol, the length of the longest run that ends there and also ends elsewhere.

        The sequence must begin with a symbol that occurs once.
        """
        return self.length[self.link[self.states]]


def _stretches(words: Words, hashes: np.ndarray, window: int):
    """Per stretch: its anchor's position, its first window and one past its last window."""
    size = min(ANCHOR_WORDS, window)
    n = len(hashes) - size + 1
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 3
    least = range_hashes(hashes, np.arange(n), np.arange(n) + size)
    place, span, width = np.arange(n), 1, window - size + 1
    while span < width:
        step = min(span, width - span)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        span += step
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = text[: len(place)] == text[window - 1 :]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1]) | (text[1 : len(place)] != text[: len(place) - 1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(place))
    kept = whole[first]
    return place[first[kept]], first[kept], end[kept]


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(row, start, size, lead, anchor, whole): one row per stretch, with the hash of all its words.

    ``lead`` is the number of words before the anchor in the stretch's first window.
    """
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = Words(part.column("text"), NOT_SPACE)
            hashes = words.hashes()
            place, first, end = _stretches(words, hashes, window)
            text = np.searchsorted(words.bounds, first, "right") - 1
            size = min(ANCHOR_WORDS, window)
            whole = range_hashes(hashes, first, end + window - 1) + (place - first).astype(np.uint64)
            anchor = range_hashes(hashes, place, place + size)
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(text)), pa.array((first - words.bounds[text]).astype(np.int32)),
                 pa.array((end - first).astype(np.int32)), pa.array((place - first).astype(np.int32)),
                 *(pa.array(x.view(np.int64)) for x in (anchor, whole))],
                ["row", "start", "size", "lead", "anchor", "whole"],
            )


def _references(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(row, start, lead, single, kinds, shard, words): the stretches listed with each text and their words' hashes."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = Words(part.column("text"), NOT_SPACE)
            listed = part.column("stretches")
            count = listed.value_lengths().to_numpy(zero_copy_only=False)
            spans = listed.flatten()
            first = np.repeat(words.bounds[:-1], count) + spans.field("start").to_numpy()
            size = spans.field("size").to_numpy().astype(np.int64) + window - 1
            cuts = np.concatenate([[0], np.cumsum(size)])
            own = words.hashes()[np.repeat(first - cuts[:-1], size) + np.arange(cuts[-1])].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(np.repeat(np.arange(len(part)), count))),
                 *(spans.field(name) for name in ("start", "lead", "single", "kinds", "shard")),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(own))],
                ["row", "start", "lead", "single", "kinds", "shard", "words"],
            )


def _matches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(row, start, size): runs of windows in single stretches that occur elsewhere in their shard."""
    for table, bounds in sorted_runs(batches, "shard"):
        starts, single = (table.column(name).to_numpy() for name in ("start", "single"))
        rows, begin, size = [], [], []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            own = table.column("words").slice(lo, hi - lo).to_pylist()
            matches = SuffixAutomaton([w for i, words in enumerate(own) for w in (BORDER + i, *words)]).matches()
            at = 0
            for row, words in enumerate(own, lo):
                at += 1 + len(words)
                if single[row]:
                    again = matches[at - len(words) + window - 1 : at] >= window
                    edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
                    rows += [row] * (len(edges) // 2)
                    begin += (starts[row] + edges[::2]).tolist()
                    size += (edges[1::2] - edges[::2]).tolist()
        yield pa.RecordBatch.from_arrays(
            [table.column("row").combine_chunks().take(pa.array(rows, pa.int64())), pa.array(begin, pa.int32()),
             pa.array(size, pa.int32())],
            ["row", "start", "size"],
        )


def _cut(references: DataFrame, window: int, span: int) -> DataFrame:
    """``references`` cut so that each part's windows hold the anchor at one of ``span`` places.

    Parts with the same places and the same words in all their windows share a ``shard``; ``whole``
    is the hash of all words of a part.
    """
    last = F.col("lead") - F.size("words") + window
    half = F.explode(F.sequence((last / span).cast("int"), (F.col("lead") / span).cast("int")))
    parts = references.select("*", last.alias("last"), half.alias("half"))
    lead = F.least("lead", (F.col("half") + 1) * span - 1)
    size = lead - F.greatest("last", F.col("half") * span) + 1
    skipped = F.col("lead") - lead
    parts = parts.select("row", (F.col("start") + skipped).alias("start"), lead.alias("lead"), "single", "shard", "half",
                         size.alias("size"), F.slice("words", skipped + 1, size + window - 1).alias("words"))
    common = F.slice("words", F.col("lead") - F.col("half") * span + 1, window - span + 1)
    return parts.select("row", "start", "size", "lead", "single", F.xxhash64("shard", "half", common).alias("shard"),
                        F.xxhash64(F.lit(1), "lead", "words").alias("whole"), "words")


def _sharded(references: DataFrame, window: int, most: int) -> tuple[DataFrame, DataFrame]:
    """(shards, repeated): ``references`` in shards of ``most`` at most, and what repeats as a whole on the way there."""
    few = F.col("kinds") <= most
    shards, repeated = references.where(few), None
    span = 1 << (window - min(ANCHOR_WORDS, window)).bit_length()
    while span > 1 and not (many := references.where(~few)).isEmpty():
        span //= 2
        parts = written(_cut(many, window, span))
        counts = parts.groupBy("shard", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "start", "lead", "single", "words")).alias("one")
        )
        again = parts.where("single").join(counts.where("n > 1"), ["shard", "whole"], "left_semi")
        again = again.select("row", "start", "size")
        repeated = again if repeated is None else repeated.unionByName(again)
        kinds = counts.groupBy("shard").agg(F.count("*").alias("kinds")).where("kinds > 1")
        references = written(counts.join(kinds, "shard").select(
            "one.row", "one.start", "one.lead", (F.col("one.single") & (F.col("n") == 1)).alias("single"), "kinds", "shard", "one.words"
        ))
        shards = shards.unionByName(references.where(few))
    if repeated is None:
        repeated = references.limit(0).select("row", "start", F.lit(0).alias("size"))
    return shards, repeated


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(row, n_words, n_removed, kept): each text without the words of its repeated windows."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = Words(part.column("text"), NOT_SPACE)
            listed = part.column("stretches")
            count = listed.value_lengths().to_numpy(zero_copy_only=False)
            spans = listed.flatten()
            first = np.repeat(words.bounds[:-1], count) + spans.field("start").to_numpy()
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + spans.field("size").to_numpy() + window - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            lost = np.concatenate([[0], np.cumsum(gone)])
            n_removed = lost[words.bounds[1:]] - lost[words.bounds[:-1]]
            kept = []
            for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                if n_removed[i]:
                    stay = ~gone[words.bounds[i] : words.bounds[i + 1]]
                    own = [own[j] for j in np.flatnonzero(stay)]
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(np.diff(words.bounds)), pa.array(n_removed),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept"],
            )


def _with_stretches(texts: DataFrame, stretches: DataFrame, kind: str) -> DataFrame:
    """(row, text, stretches): each text with the set of its stretches, no longer than the text."""
    fields = F.struct(*(c for c in stretches.columns if c != "row"))
    listed = stretches.groupBy("row").agg(F.collect_set(fields).alias("stretches"))
    none = F.array().cast(listed.schema["stretches"].dataType)
    return texts.join(listed, "row", kind).select("row", "text", F.coalesce("stretches", none).alias("stretches"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS, reference_stretches: int = REFERENCE_STRETCHES) -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept) per row of ``docs``.

    ``kept`` has the words that no repeated window covers, joined by one space. Words are runs of
    anything but ASCII white space, compared unchanged. Windows are judged on the input, not on
    what is left. Null, blank and short texts have no windows and lose nothing. Ids may be null or
    repeat: a row is known by its id and a hash of its text, and rows equal in both repeat each other.
    """
    texts = docs.select(F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text")).alias("row"),
                        F.col(text_col).alias("text"))
    row = f"row struct<doc_id:{docs.schema[id_col].dataType.simpleString()},text:long>"
    stretches = written(texts.mapInArrow(
        partial(_anchors, window=window), f"{row}, start int, size int, lead int, anchor long, whole long"
    ))
    shared = written(stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    stretches = written(stretches.join(shared, "anchor", "left_semi"))
    counts = written(stretches.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "size", "lead")).alias("one")
    ))
    repeated = stretches.join(counts.where("n > 1"), ["anchor", "whole"], "left_semi").select("row", "start", "size")
    kinds = counts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = counts.join(kinds, "anchor").select("one.*", (F.col("n") == 1).alias("single"), "kinds", F.col("anchor").alias("shard"))
    references = written(_with_stretches(texts.dropDuplicates(["row"]), edges, "inner").mapInArrow(
        partial(_references, window=window),
        f"{row}, start int, lead int, single boolean, kinds long, shard long, words array<long>",
    ))
    shards, halves = _sharded(references, window, reference_stretches)
    shards = shards.select("row", "start", "single", "shard", "words").repartition("shard").sortWithinPartitions("shard")
    matches = shards.mapInArrow(partial(_matches, window=window), f"{row}, start int, size int")
    gone = repeated.unionByName(halves).unionByName(matches)
    kept = _with_stretches(texts, gone, "left").mapInArrow(
        partial(_kept, window=window), f"{row}, n_words long, n_removed long, kept string"
    )
    return kept.select("row.doc_id", "n_words", "n_removed", "kept")


def text_sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text, 256)
