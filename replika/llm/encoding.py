"""Token ids of many texts at once, for byte-level BPE tokenizers that split before white space."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replika.llm.words import Words, byte_class, text_bytes

SLOTS = 1 << 22
POOL_IDS = 1 << 24
ENCODED_AT_ONCE = 20_000
#: The white space characters beyond ASCII.
OTHER_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


#: How the tokenizer's vocabulary writes a space.
SPACE_SIGN = "\u0120"
SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
LETTER = ~byte_class((0x41, 0x5A), (0x61, 0x7A))
MARK = byte_class((0x80, 0xFF)) & ~SPACE & ~LETTER


def _kind(tokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class Units(Words):
    """Texts cut before white space, and between an ASCII letter and a following ASCII digit or mark."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_at = text_bytes(texts)
        space, first = SPACE[self.data], np.zeros(len(self.data) + 1, bool)
        first[1:-1] = (space[1:] & ~space[:-1]) | (LETTER[self.data[:-1]] & MARK[self.data[1:]])
        first[self.text_at] = True
        edges = np.flatnonzero(first)
        self.starts, self.ends = edges[:-1], edges[1:]
        self.bounds = np.searchsorted(self.starts, self.text_at)


class BatchEncoder:
    """Ids of whole texts, equal to those of the tokenizer itself.

    Such a tokenizer never merges across the cuts between ``Units``, so these are looked up one by
    one and the tokenizer sees each different one once. Texts with one of the tokenizer's added tokens, or
    with white space beyond ASCII right before ASCII white space, are given to it whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.kind = self.tokenizer.model, _kind(self.tokenizer)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([f"{OTHER_SPACE}[\t-\r ]", *added])
        self._forget()

    def _forget(self) -> None:
        self.known, self.at = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.length, self.pool, self.used = np.zeros(SLOTS, np.int32), np.zeros(POOL_IDS, np.uint32), 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _unit_ids(self, units: list[str]) -> list[list[int]]:
        """Ids of each unit. A word of ASCII letters needs no further splitting and goes straight to the model."""
        out, others = [], []
        for i, unit in enumerate(units):
            word = unit.removeprefix(" ")
            if word.isascii() and word.isalpha():
                out.append([t.id for t in self.model.tokenize(unit.replace(" ", SPACE_SIGN))])
            else:
                out.append([])
                others.append(i)
        for i, ids in zip(others, self._ids([units[i] for i in others])):
            out[i] = ids
        return out

    def _learn(self, units: Units, hashes: np.ndarray, new: np.ndarray) -> None:
        """Encode the units at ``new`` and keep their ids, in place of older ones where slots are taken."""
        for low in range(0, len(new), ENCODED_AT_ONCE):
            own = new[low : low + ENCODED_AT_ONCE]
            found = self._unit_ids([units.data[s:e].tobytes().decode() for s, e in zip(units.starts[own], units.ends[own])])
            length = np.array([len(x) for x in found], np.int64)
            ids = np.concatenate([np.array(x, np.uint32) for x in found])
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.zeros(max(len(ids), POOL_IDS), np.uint32)])
            self.pool[self.used : self.used + len(ids)] = ids
            slot = (hashes[own] & np.uint64(SLOTS - 1)).astype(np.int64)
            self.known[slot], self.length[slot] = hashes[own], length
            self.at[slot] = self.used + np.cumsum(length) - length
            self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i lie from ``bounds[i]`` to ``bounds[i + 1]``. Null texts have none."""
        if self.used > POOL_IDS:
            self._forget()
        other = pc.fill_null(pc.match_substring_regex(texts, self.whole), False)
        units = Units(pc.if_else(other, "", texts) if pc.any(other).as_py() else texts)
        hashes = units.hashes() | np.uint64(1)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        at, length = self.at[slot], self.length[slot]
        open_ = np.flatnonzero(self.known[slot] != hashes)
        while len(open_):
            _, first, which = np.unique(slot[open_], return_index=True, return_inverse=True)
            self._learn(units, hashes, open_[first])
            right = hashes[open_] == hashes[open_[first]][which]
            at[open_[right]], length[open_[right]] = self.at[slot[open_[right]]], self.length[slot[open_[right]]]
            open_ = open_[~right]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.pool[np.repeat(at - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[units.bounds]
        return self._put_whole(ids, bounds, texts, np.flatnonzero(other.to_numpy(zero_copy_only=False)))

    def _put_whole(self, ids: np.ndarray, bounds: np.ndarray, texts: pa.Array,
                   rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(rows):
            return ids, bounds
        own = self._ids(texts.take(pa.array(rows)).to_pylist())
        length = np.zeros(len(texts), np.int64)
        length[rows] = [len(x) for x in own]
        ids = np.insert(ids, np.repeat(bounds[rows], length[rows]), np.concatenate([np.array(x, np.uint32) for x in own]))
        return ids, bounds + np.concatenate([[0], np.cumsum(length)])


@lru_cache(maxsize=1)
def encoder(path: str) -> BatchEncoder:
    """The worker's encoder for a tokenizer file."""
    return BatchEncoder(path)


def id_type(path: str) -> np.dtype:
    """The smallest type that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return _kind(Tokenizer.from_file(path))
