"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each value spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                x = np.full(max(n, 1 << 16), base, np.uint64)
                x[0] = 1
                setattr(self, name, np.cumprod(x, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, scale) so that ``(sums[end] - sums[start]) * scale[start]`` depends on the range's values alone."""
    up, down = _POWERS.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of ``values[starts[i]:ends[i]]`` for every i, in time independent of lengths."""
    sums, scale = prefix_sums(mixed(values + np.uint64(seed)) if seed else values)
    return mixed((sums[ends] - sums[starts]) * scale[starts] + (ends - starts).astype(np.uint64) * np.uint64(_STEP))


def codes_of(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def code_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[starts[i]:ends[i]]`` for every i, in order and without overlaps."""
    out, n = np.empty(len(starts), np.uint64), 0
    while n < len(out):
        to = max(n + 1, int(np.searchsorted(ends, starts[n] + (1 << 20), "right")))
        base = starts[n]
        values = mixed(codes[base : ends[to - 1]].astype(np.uint64) + np.uint64(1))
        out[n:to] = range_hashes(values, starts[n:to] - base, ends[n:to] - base)
        n = to
    return out


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into slices of ``size`` bytes of text at most, or of one row where a text is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, bounds): the UTF-8 bytes of text i lie from ``bounds[i]`` to ``bounds[i + 1]``. Null texts have none."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8), at - at[0]


class Words:
    """The words of each text: maximal runs of bytes for which ``is_word`` holds.

    ``starts`` and ``ends`` are byte offsets in ``data``; the words of text i are those from
    ``bounds[i]`` to ``bounds[i + 1]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray):
        self.data, self.text_at = text_bytes(texts)
        inside = is_word[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.text_at] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.text_at)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z read as a-z if ``lower``."""
        values = _BYTE_VALUES.copy()
        if lower:
            values[65:91] = values[97:123]
        out, n = np.empty(len(self.starts), np.uint64), 0
        while n < len(out):
            to = max(n + 1, int(np.searchsorted(self.ends, self.starts[n] + (1 << 20), "right")))
            base = self.starts[n]
            part = values[self.data[base : self.ends[to - 1]]]
            out[n:to] = range_hashes(part, self.starts[n:to] - base, self.ends[n:to] - base)
            n = to
        return out


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte whether it lies outside all the given ranges, both ends included."""
    out = np.ones(256, bool)
    for low, high in ranges:
        out[low : high + 1] = False
    return out


#: Everything but ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters, digits and all characters beyond ASCII.
LETTERS_DIGITS = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
