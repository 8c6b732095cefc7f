"""Distinct random segmentations of texts into SentencePiece pieces, and their decoding.

All ways to build a text from the vocabulary's pieces form a lattice. ``sample_pieces`` draws k of
them without replacement, each draw in proportion to its probability: every segmentation has its
log probability plus Gumbel noise, and an A* search emits the k largest. The search never lists
the segmentations. A set of them is a prefix with some next pieces ruled out; its total
probability is known from the lattice, so the largest noisy value in the set can be drawn at once,
below the value of the set it was split from. Taking one segmentation out of a set splits the rest
by where they first differ from it.

No piece spans a word border, so the lattice falls into one small lattice per word, which is built
once and reused. All random numbers are hashes of the row key, the draw and the position.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replika.llm.words import code_hashes, codes_of, mixed, prefix_sums, text_slices

SAMPLES = 2
CACHED_WORDS = 250_000
SLOTS = 1 << 20
#: Nodes and edges that the lattices have room for before they grow. Arrays of zeros take up memory only where they are written.
ROOM = 1 << 23
#: Few enough that the arrays of a step stay in the processor's cache.
LEARNED_AT_ONCE, SLICE_BYTES = 2_000, 1 << 19
SPACE = "▁"
#: Zipf's law with this offset turns a piece's rank in the vocabulary into its probability.
RANK_OFFSET = 10.0
BYTE_LOG_PROB = -16.0
#: What an id that the vocabulary lacks is shown as.
UNREADABLE = b"\xef\xbf\xbd"
DECODED_AT_ONCE = 1 << 18
STEP, OTHER_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def uniform(seed: np.ndarray, place: np.ndarray, step: np.ndarray | int = 0) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the seed, the place and the step alone."""
    counter = np.atleast_1d(place).astype(np.uint64) * STEP + np.atleast_1d(step).astype(np.uint64) * OTHER_STEP
    return ((mixed(seed + counter + STEP) >> np.uint64(12)).astype(float) + 0.5) / float(1 << 52)


class Splitter:
    """Cuts texts into parts that no piece crosses.

    These are line breaks, runs of letters and digits, and runs of other characters, the latter two with the spaces
    before them. Numerals such as superscripts, which some vocabularies join with signs, count as signs.
    """

    BREAK, GAP, SIGN, WORD = range(4)

    def __init__(self, pieces):
        signs = {c for p in pieces for c in p if c.isalnum() and not c.isalpha() and not c.isdecimal()}
        self.kinds = np.fromiter((chr(i).isalnum() for i in range(sys.maxunicode + 1)), np.int8, sys.maxunicode + 1) + self.SIGN
        for c, kind in ("\n", self.BREAK), (SPACE, self.GAP), *((c, self.SIGN) for c in signs):
            self.kinds[ord(c)] = kind
        codes, ends = codes_of("".join(pieces)), np.cumsum([len(p) for p in pieces])
        inside = np.setdiff1d(self.starts(codes, np.append(0, ends)), np.append(0, ends))
        if len(inside):
            piece = list(pieces)[np.searchsorted(ends, inside[0], "right")]
            raise ValueError(f"pieces such as {piece!r} cross the borders between words")

    def starts(self, codes: np.ndarray, text_at: np.ndarray) -> np.ndarray:
        """Where the parts of texts begin that themselves begin and end at ``text_at``."""
        kind, first = self.kinds[codes], np.zeros(len(codes) + 1, bool)
        here, before = kind[1:], kind[:-1]
        first[1:-1] = (here != before) & ((before != self.GAP) | (here == self.BREAK)) | (here == self.BREAK)
        first[text_at] = True
        return np.flatnonzero(first[:-1])


class Lattices:
    """The lattices of all words seen lately, as lists of nodes and edges.

    A node is a place in a word; its edges are the pieces that can follow, the likeliest first.
    ``upto`` is an edge's probability at its node plus those of the edges before it, ``log_share``
    and ``log_rest`` are the logs of its own probability and of all others', and ``next`` is the
    node it leads to, or -1 at the word's end.
    """

    EDGES = {"upto": float, "log_share": np.float32, "log_rest": np.float32, "ids": np.int32, "next": np.int32}

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.pieces = {model.id_to_piece(i): i for i in order}
        self.split = Splitter(self.pieces)
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        log_prob = -np.log(np.arange(len(order)) + RANK_OFFSET)
        log_prob -= np.logaddexp.reduce(log_prob)
        self.by_length = {}
        for n in sorted({len(p) for p in self.pieces}):
            own = [(p, i, logs) for (p, i), logs in zip(self.pieces.items(), log_prob) if len(p) == n]
            sums, scale = prefix_sums(_codes("".join(p for p, _, _ in own)))
            hashes = (sums[n::n] - sums[:-n:n]) * scale[: len(own) * n : n]
            rank, likely = np.argsort(hashes), np.zeros(1 << 18, bool)
            likely[hashes >> np.uint64(46)] = True
            self.by_length[n] = likely, hashes[rank], np.array([i for _, i, _ in own])[rank], np.array([x for _, _, x in own])[rank]
        self.clear()

    def clear(self) -> None:
        self.known, self.node, self.n_words = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), 0
        self.first, self.n_nodes, self.n_edges = np.zeros(ROOM, np.int64), 0, 0
        for name, kind in self.EDGES.items():
            setattr(self, name, np.zeros(ROOM, kind))

    def _store(self, name: str, at: int, values: np.ndarray) -> None:
        old = getattr(self, name)
        if at + len(values) > len(old):
            grown = np.zeros(len(old) + max(len(old), len(values)), old.dtype)
            grown[:at] = old[:at]
            setattr(self, name, grown)
        getattr(self, name)[at : at + len(values)] = values

    def find(self, text: str, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, starts): the first node of every part of texts that begin and end at ``text_at`` within ``text``."""
        if self.n_words > CACHED_WORDS:
            self.clear()
        codes = codes_of(text)
        starts = self.split.starts(codes, text_at)
        ends = np.append(starts[1:], len(codes))
        hashes = code_hashes(codes, starts, ends) | np.uint64(1)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64) ^ (hashes >> np.uint64(44)).astype(np.int64)
        nodes, open_ = self.node[slot], np.flatnonzero(self.known[slot] != hashes)
        while len(open_):
            _, first, which = np.unique(slot[open_], return_index=True, return_inverse=True)
            new = open_[first]
            for low in range(0, len(new), LEARNED_AT_ONCE):
                own = new[low : low + LEARNED_AT_ONCE]
                self.node[slot[own]] = self.learn([text[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())])
            self.known[slot[new]] = hashes[new]
            right = hashes[open_] == hashes[new][which]
            nodes[open_[right]] = self.node[slot[open_[right]]]
            open_ = open_[~right]
        return nodes, starts

    def learn(self, words: list[str]) -> np.ndarray:
        """Build the lattices of new words, all at once, and return their first nodes."""
        codes, sizes = _codes("".join(words)), np.array([len(w) for w in words])
        ends = np.repeat(np.cumsum(sizes), sizes)
        places, found = np.arange(len(codes)), []
        start, (sums, scale) = places, prefix_sums(codes)
        for n, (likely, hashes, ids, logs) in self.by_length.items():
            whole = start[start + n <= ends[start]]
            own = (sums[whole + n] - sums[whole]) * scale[whole]
            hit = likely[own >> np.uint64(46)]
            start, own = whole[hit], own[hit]
            spot = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            same = hashes[spot] == own
            found.append((start[same], start[same] + n, ids[spot[same]], logs[spot[same]]))
            start = whole
        covered = np.zeros(len(codes), bool)
        covered[found[0][0]] = True
        lacking = np.flatnonzero(~covered)
        spelled = [self._spell(chr(c)) for c in codes[lacking].tolist()]
        found.append((lacking, lacking + 1, np.array([s[0] for s in spelled], np.int64),
                      np.array([BYTE_LOG_PROB * len(s) for s in spelled])))
        start, to, ids, logs = (np.concatenate(x) for x in zip(*found))
        left = ends[start] - start
        order = np.lexsort((start, left))
        start, to, ids, logs, left = start[order], to[order], ids[order], logs[order], left[order]
        total = np.zeros(len(codes) + 1)
        last, bounds = to == ends[start], np.flatnonzero(np.diff(left, prepend=0, append=-1))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            logs[lo:hi] += np.where(last[lo:hi], 0.0, total[to[lo:hi]])
            node = np.flatnonzero(np.diff(start[lo:hi], prepend=-1))
            total[start[lo:hi][node]] = np.logaddexp.reduceat(logs[lo:hi], node)
        order = np.lexsort((-logs, start))
        start, to, ids, last = start[order], to[order], ids[order], last[order]
        share = np.minimum(np.exp(logs[order] - total[start]), 1.0)
        first = np.searchsorted(start, places)
        sums = np.concatenate([[0.0], np.cumsum(share)])
        upto = sums[1:] - sums[first[start]]
        upto[np.append(first[1:], len(start)) - 1] = 1.0
        onward = np.where(last, -1, to + self.n_nodes)
        chain_ids, chain_next, node = [], [], self.n_nodes + len(codes)
        for place, spelling in zip(lacking.tolist(), spelled):
            if len(spelling) > 1:
                edge = first[place]
                while to[edge] != place + 1:
                    edge += 1
                chain_ids += spelling[1:]
                chain_next += [*range(node + 1, node + len(spelling) - 1), onward[edge]]
                onward[edge] = node
                node += len(spelling) - 1
        with np.errstate(divide="ignore"):
            edges = {"upto": upto, "log_share": np.log(np.maximum(share, 1e-300)), "log_rest": np.log1p(-share), "ids": ids, "next": onward}
        chain = {"upto": 1.0, "log_share": 0.0, "log_rest": -np.inf, "ids": chain_ids, "next": chain_next}
        for name, values in edges.items():
            extra = np.broadcast_to(np.array(chain[name], values.dtype), len(chain_ids))
            self._store(name, self.n_edges, np.concatenate([values, extra]))
        first = np.concatenate([first, len(start) + np.arange(len(chain_ids))]) + self.n_edges
        self._store("first", self.n_nodes, np.append(first, self.n_edges + len(start) + len(chain_ids)))
        nodes, self.n_words = self.n_nodes + np.cumsum(sizes) - sizes, self.n_words + len(words)
        self.n_nodes, self.n_edges = node, self.n_edges + len(start) + len(chain_ids)
        return nodes

    def _spell(self, char: str) -> list[int]:
        data = char.encode("utf-8", "replace")
        return [self.bytes.get(b, self.unknown) for b in data] if self.bytes else [self.unknown]

    def siblings(self, edge: int) -> set[int]:
        """All edges of the node that an edge starts from."""
        node = np.searchsorted(self.first[: self.n_nodes], edge, "right") - 1
        return set(range(self.first[node], self.first[node + 1]))

    def draw(self, nodes: np.ndarray, seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from each node to the end of its word: their lengths, and all edges in order."""
        active = np.flatnonzero(nodes >= 0)
        at, lengths, steps = nodes[active], np.zeros(len(nodes), np.int64), []
        while len(active):
            r = uniform(seeds[active], places[active], len(steps))
            edge = self.first[at]
            open_ = np.flatnonzero(self.upto[edge] < r)
            while len(open_):
                edge[open_] += 1
                open_ = open_[self.upto[edge[open_]] < r[open_]]
            steps.append((active, edge))
            lengths[active] += 1
            at = self.next[edge]
            going = at >= 0
            active, at = active[going], at[going]
        starts, out = np.cumsum(lengths) - lengths, np.empty(lengths.sum(), np.int64)
        for i, (who, edge) in enumerate(steps):
            out[starts[who] + i] = edge
        return lengths, out


def _codes(text: str) -> np.ndarray:
    return codes_of(text).astype(np.uint64)


def _gumbel_below(log_mass: np.ndarray, limit: float, u: np.ndarray) -> np.ndarray:
    """The largest noisy value of sets with these log probabilities, given that it is below ``limit``."""
    return log_mass - np.log(np.exp(log_mass - limit) - np.log(u))


class _Text:
    """The search for one text: the segmentations found and the sets still to be explored."""

    def __init__(self, seed: np.ndarray, words: np.ndarray):
        self.seed, self.words = seed, words
        self.value = -math.log(-math.log(uniform(seed, 0)[0]))
        self.sets: list[tuple[float, int, int, frozenset]] = []
        self.found: list[dict] = []

    def keep(self, lattices: Lattices, lengths: np.ndarray, edges: np.ndarray, wanted: int,
             fixed: int = 0, banned: frozenset = frozenset()) -> None:
        """Record a segmentation and split the rest of its set by the first piece that differs."""
        logs = lattices.log_share[edges].astype(float)
        upto = np.cumsum(logs)
        draw, log_prob = len(self.found), float(upto[-1]) if len(upto) else 0.0
        self.found.append({"lengths": lengths, "edges": edges, "log_prob": log_prob})
        if not len(edges):
            return
        mass = (upto - logs + lattices.log_rest[edges])[fixed:]
        if banned:
            others = lattices.siblings(edges[fixed]) - banned - {int(edges[fixed])}
            share = np.exp(lattices.log_share[list(others)].astype(float)).sum() if others else 0.0
            mass[0] = upto[fixed] - logs[fixed] + math.log(share) if others else -math.inf
        values = _gumbel_below(mass, self.value, uniform(self.seed, np.arange(fixed, len(edges)), draw + 1))
        best = np.argpartition(-values, wanted)[:wanted] if wanted < len(values) else np.arange(len(values))
        for i in best.tolist():
            if values[i] > -math.inf:
                ruled_out = (banned if i == 0 else frozenset()) | {int(edges[fixed + i])}
                self.sets.append((float(values[i]), draw, fixed + i, ruled_out))
        self.sets.sort(key=lambda s: -s[0])

    def turn(self, lattices: Lattices) -> tuple | None:
        """Take the best set and choose the piece by which it leaves the known segmentation."""
        if not self.sets:
            return None
        self.value, draw, t, banned = self.sets.pop(0)
        old = self.found[draw]
        edges = sorted(lattices.siblings(next(iter(banned))) - banned)
        shares = np.cumsum(np.exp(lattices.log_share[edges]))
        r = uniform(self.seed, t, -1 - len(self.found))[0] * shares[-1]
        edge = edges[min(int(np.searchsorted(shares, r)), len(edges) - 1)]
        word = int(np.searchsorted(np.cumsum(old["lengths"]), t, "right"))
        return old, t, edge, word, banned


def _sample(lattices: Lattices, texts: list[str | None], seeds: np.ndarray, k: int) -> list[_Text]:
    marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
    text_at = np.concatenate([[0], np.cumsum([len(t) for t in marked])]).astype(np.int64)
    nodes, starts = lattices.find("".join(marked), text_at)
    bounds = np.searchsorted(starts, text_at)
    out = [_Text(seeds[i : i + 1], nodes[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]
    plans: list[tuple | None] = [(None, 0, -1, 0, frozenset())] * len(out)
    for draw in range(k):
        nodes = []
        for text, plan in zip(out, plans):
            own = text.words[plan[3] :] if plan else text.words[:0]
            if plan and plan[0]:
                own = own.copy()
                own[0] = lattices.next[plan[2]]
            nodes.append(own)
        counts = np.array([len(own) for own in nodes])
        begin = np.cumsum(counts) - counts - [plan[3] if plan else 0 for plan in plans]
        places = np.arange(counts.sum()) - np.repeat(begin, counts)
        lengths, edges = lattices.draw(np.concatenate(nodes), np.repeat(mixed(seeds + np.uint64(draw * int(STEP) % (1 << 64))), counts), places)
        ends, at = np.concatenate([[0], np.cumsum(lengths)]), 0
        for i, (text, plan, count) in enumerate(zip(out, plans, counts.tolist())):
            own, new_edges = lengths[at : at + count], edges[ends[at] : ends[at + count]]
            at += count
            if plan is None:
                continue
            old, t, turn, word, banned = plan
            if old:
                before = old["lengths"][:word]
                own = np.concatenate([before, own])
                own[word] += t + 1 - before.sum()
                new_edges = np.concatenate([old["edges"][:t], [turn], new_edges])
            text.keep(lattices, own, new_edges, k, t, banned)
            plans[i] = text.turn(lattices) if draw + 1 < k else None
    for text in out:
        for found in text.found:
            found["ids"] = lattices.ids[found["edges"]]
    return out


@lru_cache(maxsize=1)
def _lattices(path: str) -> Lattices:
    return Lattices(path)


def _segment(batches: Iterator[pa.RecordBatch], model: str, k: int, decoded: bool = False) -> Iterator[pa.RecordBatch]:
    lattices = _lattices(model)
    spelling = _Spelling(lattices) if decoded else None
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            seeds = part.column("seed").to_numpy().view(np.uint64)
            texts = _sample(lattices, part.column("text").to_pylist(), seeds, k)
            row = np.repeat(np.arange(len(texts)), [len(t.found) for t in texts])
            found = [(i, f, t) for t in texts for i, f in enumerate(t.found)]
            limit = [t.sets[0][0] if t.sets else -math.inf for _, _, t in found]
            cuts = np.concatenate([[0], np.cumsum([len(f["ids"]) for _, f, _ in found])]).astype(np.int32)
            ids = pa.array(np.concatenate([f["ids"] for _, f, _ in found]))
            log_prob = np.array([f["log_prob"] for _, f, _ in found])
            with np.errstate(over="ignore", divide="ignore"):
                above = log_prob - np.array(limit)
                score = np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.minimum(above, 700)))))
            out = {"row": part.column("row").take(pa.array(row)), "sample": pa.array(np.array([i for i, _, _ in found], np.int32)),
                   "ids": pa.ListArray.from_arrays(cuts, ids), "log_prob": pa.array(log_prob), "log_inclusion": pa.array(score)}
            if spelling:
                out["text"] = spelling.texts(ids.to_numpy(), cuts)
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def sample_pieces(docs: DataFrame, model: str, k: int = SAMPLES, id_col: str = "doc_id",
                  text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Up to ``k`` rows (row, sample, ids, log_prob, log_inclusion) per row of ``docs``.

    With ``decoded`` a further column ``text`` has what the ids decode to.

    ``row`` holds the document's own columns but for the text. The segmentations of a text are all
    different; a text that has fewer than ``k`` gives them all. ``log_inclusion`` is the log of the
    chance that the segmentation is among the ``k`` drawn, given the value of the next best one:
    dividing by it makes sums over the samples unbiased. Null and empty texts have one segmentation
    without pieces. The draws depend on the row's id alone; rows that repeat an id and a text get
    the same ones.
    """
    others = [c for c in docs.columns if c != text_col]
    frame = docs.select(F.struct(*others).alias("row"), F.xxhash64(id_col, F.lit("pieces")).alias("seed"), F.col(text_col).alias("text"))
    kind = frame.schema["row"].dataType.simpleString()
    return frame.mapInArrow(partial(_segment, model=model, k=k, decoded=decoded),
                            f"row {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
                            + ", text string" * decoded)


class _Spelling:
    """The bytes that each id stands for, one after the other."""

    def __init__(self, lattices: Lattices):
        data = {i: p.replace(SPACE, " ").encode() for p, i in lattices.pieces.items()}
        data |= {i: bytes([b]) for b, i in lattices.bytes.items()}
        all_ids = [data.get(i, UNREADABLE) for i in range(max(data) + 1)] + [UNREADABLE]
        self.length = np.array([len(x) for x in all_ids])
        self.at, self.data = np.cumsum(self.length) - self.length, np.frombuffer(b"".join(all_ids), np.uint8)

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        ids = np.where((ids >= 0) & (ids < len(self.length)), ids, len(self.length) - 1)
        length = self.length[ids]
        ends = np.append(0, np.cumsum(length))
        data = self.data[np.repeat(self.at[ids] - ends[:-1], length) + np.arange(ends[-1])]
        cuts = ends[bounds]
        some = np.diff(cuts) > 0
        data = np.delete(data, cuts[:-1][some])  # the space that every text begins with
        cuts = cuts - np.append(0, np.cumsum(some))
        found = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    spelling = _Spelling(_lattices(model))
    for batch in batches:
        column = pc.if_else(batch.column("ids").is_null(), pa.scalar([], batch.schema.field("ids").type), batch.column("ids"))
        ids, bounds = column.flatten().fill_null(-1).to_numpy(), np.append(0, np.cumsum(pc.list_value_length(column).to_numpy()))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + DECODED_AT_ONCE, "right")) - 1)
            texts = spelling.texts(ids[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(at, to - at), texts], ["row", "text"])
            at = to


def decode_pieces(samples: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """One row (row, text) per row of ``samples``: the text that its ids stand for.

    ``row`` holds the other columns. Null ids give an empty text.
    """
    others = [c for c in samples.columns if c != ids_col]
    frame = samples.select(F.struct(*others).alias("row"), F.col(ids_col).alias("ids"))
    kind = frame.schema["row"].dataType.simpleString()
    return frame.mapInArrow(partial(_decode, model=model), f"row {kind}, text string")
