"""Language of a text from the words it uses, with character n-grams for unknown words.

The model holds, per language, the log frequency of its words and of the character n-grams in them. A
word that the model knows counts by its own frequencies. Any other word falls back to its n-grams of
four characters, then three, two and one, stopping at the first length of which the model knows any.
Words and n-grams are kept as hashes in one sorted array, and each different word of a batch is looked up once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replika.llm.words import code_hashes, codes_of, mixed, range_hashes, text_slices

SAMPLE_PER_LANGUAGE = 4_000
LONGEST_GRAM = 4
UNKNOWN = "und"
#: A label gives way to a predicted language that is at least this likely.
SURE = 0.999
WORDS_AT_ONCE = 1 << 17
COUNTS = "key long, lang string, size int, n long"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _values(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(1))


def _words(codes: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the runs of letters in texts that begin and end at ``text_at``."""
    inside, edge = np.zeros(len(codes) + 2, bool), np.zeros(len(codes) + 1, bool)
    inside[1:-1], edge[text_at] = _letters()[codes], True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    return starts, np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1


def _gram_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, word) of every n-gram of words that carry a mark at both ends."""
    count = np.maximum(ends - starts - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), count)
    at = np.arange(count.sum()) + np.repeat(starts - np.cumsum(count) + count, count)
    return range_hashes(_values(codes), at, at + n, seed=n), word


class LanguageModel:
    """Scores per language of words and n-grams, which ``keys`` holds as sorted hashes."""

    def __init__(self, languages: list[str], keys: np.ndarray, scores: np.ndarray):
        self.languages, self.keys, self.scores = languages, keys, scores

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash in ``scores``, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def word_scores(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        row = self.find(hashes)
        out = np.where(row[:, None] >= 0, self.scores[row], np.float32(0))
        open_ = np.flatnonzero(row < 0)
        for low in range(0, len(open_), WORDS_AT_ONCE):
            own = open_[low : low + WORDS_AT_ONCE]
            out[own] = self._by_grams(codes, starts[own], ends[own])
        return out

    def _by_grams(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = ends - starts
        last = np.cumsum(length + 2)
        first = last - length - 2
        marked = np.empty(last[-1], np.uint32)
        marked[first], marked[last - 1] = ord("^"), ord("$")
        at = np.arange(length.sum())
        shift = np.repeat(np.cumsum(length) - length, length)
        marked[at - shift + np.repeat(first + 1, length)] = codes[at - shift + np.repeat(starts, length)]
        out, open_ = np.zeros((len(starts), len(self.languages)), np.float32), np.arange(len(starts))
        for n in range(LONGEST_GRAM, 0, -1):
            hashes, word = _gram_hashes(marked, first[open_], last[open_], n)
            row = self.find(hashes)
            word, row = word[row >= 0], row[row >= 0]
            known = np.bincount(word, minlength=len(open_))
            for i in range(len(self.languages)):
                total = np.bincount(word, self.scores[row, i], len(open_))
                out[open_, i] = np.divide(total, known, out=np.zeros(len(open_)), where=known > 0)
            open_ = open_[known == 0]
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's likeliest language and its share of the probability; ``und`` without any letter."""
        lowered = [(t or "").lower() for t in texts]
        text_at = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
        codes = codes_of("".join(lowered))
        starts, ends = _words(codes, text_at)
        if not self.languages or not len(starts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        hashes, first, which = np.unique(code_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        scores = self.word_scores(codes, starts[first], ends[first], hashes)
        text = np.searchsorted(text_at, starts, "right") - 1
        total = np.stack([np.bincount(text, scores[which, i], len(texts)) for i in range(len(self.languages))], axis=1)
        share = np.exp(total - total.max(axis=1, keepdims=True))
        best, some = share.argmax(axis=1), np.bincount(text, minlength=len(texts)) > 0
        found = [self.languages[i] if known else UNKNOWN for i, known in zip(best.tolist(), some.tolist())]
        return found, np.where(some, share.max(axis=1) / share.sum(axis=1), 0.0)


def _grams(word: Column, n: int) -> Column:
    """The n-grams of a word, as structs of their size and text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(word) - (n - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.struct(F.lit(n).alias("size"), F.substr(word, i, F.lit(n)).alias("term")))


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = batch.column("term").to_pylist()
        ends = np.cumsum([len(t) for t in terms]).astype(np.int64)
        starts, codes = np.concatenate([[0], ends[:-1]]), codes_of("".join(terms))
        size, keys = batch.column("size").to_numpy(), np.zeros(len(terms), np.uint64)
        for n in range(LONGEST_GRAM + 1):
            own = size == n
            keys[own] = range_hashes(_values(codes), starts[own], ends[own], seed=n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), *(batch.column(c) for c in ("lang", "size", "n"))], ["key", "lang", "size", "n"])


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    About ``sample`` different texts per language are used, chosen by the hash of the text, and all
    texts of a language that has fewer. Copies of a text count once. The model knows every word of the sample.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    different = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    share = different.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    rows = rows.join(F.broadcast(share), "lang").where(chosen).select("lang", "text").distinct()
    word = F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("term")
    words = rows.select("lang", word).groupBy("lang", "term").agg(F.count("*").alias("n"))
    marked = F.concat(F.lit("^"), F.col("term"), F.lit("$"))
    whole = F.array(F.struct(F.lit(0).alias("size"), F.col("term")))
    grams = [_grams(marked, n) for n in range(1, LONGEST_GRAM + 1)]
    parts = words.select("lang", "n", F.explode(F.concat(whole, *grams)).alias("part"))
    counts = parts.groupBy("lang", "part.size", "part.term").agg(F.sum("n").alias("n"))
    return _model(counts.mapInArrow(_hash_terms, COUNTS).toArrow())


def _model(counts: pa.Table) -> LanguageModel:
    langs = pc.dictionary_encode(counts.column("lang").combine_chunks())
    order = np.argsort(langs.dictionary.to_pylist()) if len(counts) else np.zeros(0, np.int64)
    languages = [langs.dictionary[int(i)].as_py() for i in order]
    lang = np.argsort(order)[langs.indices.to_numpy()] if len(counts) else order
    size, n = (counts.column(c).to_numpy() for c in ("size", "n"))
    totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    np.add.at(totals, (size, lang), n)
    keys, first, row = np.unique(counts.column("key").to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    scores = np.log(0.5 / (totals + 1)).astype(np.float32)[size[first]]
    scores[row, lang] = np.log(n / (totals[size, lang] + 1))
    return LanguageModel(languages, keys, scores)


def _predict(batches: Iterator[pa.RecordBatch], model, text_at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.struct_field(batch.column("row"), [text_at])
        for part in text_slices(pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"]), "text"):
            langs, scores = model.value.predict(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["row", "lang_pred", "score"])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """One row (row, lang_pred, score) per row of ``docs``; ``row`` holds the document's own columns.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a text that is null or has no letter,
    and for every text if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    frame = docs.select(F.struct("*").alias("row"))
    return frame.mapInArrow(partial(_predict, model=shared, text_at=docs.columns.index(text_col)),
                            T.StructType([*frame.schema.fields, T.StructField("lang_pred", T.StringType()),
                                          T.StructField("score", T.DoubleType())]))


def settle_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sure: float = SURE) -> DataFrame:
    """``docs`` with the language of every text, without those that have none because they hold no letter.

    A missing label is filled in, and one is replaced where the text is in another language with a probability of at least
    ``sure``. The model is learned from the labelled rows of ``docs``; without any, all rows stay as they are.
    """
    model = learn(docs, text_col, lang_col)
    if not model.languages:
        return docs
    found = predict(docs, model, text_col).where(F.col("lang_pred") != UNKNOWN)
    own = F.when(F.col("score") >= sure, F.col("lang_pred")).otherwise(F.coalesce(F.col("row")[lang_col], "lang_pred"))
    return found.select(*(own.alias(c) if c == lang_col else F.col("row")[c].alias(c) for c in docs.columns))
