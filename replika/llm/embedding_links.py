"""Near-duplicate vectors by cross-polytope hashing, with verified links.

A vector is turned by random sign flips and fast Hadamard transforms; its hash is the axis that it
then lies closest to. Two such hashes make a bucket. Each vector also enters the buckets of its
second-closest axes, so that neighbours on either side of a border still meet. Every pair that
meets is compared by its cosine in double precision, and counts once, in the first bucket it shares.

Equal vectors are merged before hashing. Buckets are compared in blocks, so that one that holds a
large part of all vectors is spread over many tasks; a task returns link counts and a spanning set
of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replika.llm.tables import in_blocks, join_roots, linked_groups, sorted_runs, written
from replika.llm.words import mixed

LEAST_COSINE = 0.98
TABLES = 6
PROBES = 3
BLOCK_ROWS = 2048
HASHED_AT_ONCE = 1024
SEED = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length must be a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


@lru_cache(maxsize=64)
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, 2, 3, size))


def buckets(vectors: np.ndarray) -> np.ndarray:
    """For each vector (TABLES, PROBES) bucket numbers; the first probe has the closest axes."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    flat = np.zeros((len(vectors), size))
    flat[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = np.empty((len(vectors), TABLES, PROBES), np.int64)
    rows = np.arange(len(vectors))
    for t, table in enumerate(_signs(size)):
        best = []
        for rounds in table:
            turned = flat
            for signs in rounds:
                turned = hadamard(turned * signs) / np.sqrt(size)
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            first = np.abs(turned[rows, near[:, 0]]) >= np.abs(turned[rows, near[:, 1]])
            near = np.where(first[:, None], near, near[:, ::-1])
            best.append(near * 2 + (np.take_along_axis(turned, near, 1) > 0))
        (a, a2), (b, b2) = best[0].T, best[1].T
        for p, (x, y) in enumerate(((a, b), (a2, b), (a, b2))):
            out[:, t, p] = (t * 2 * size + x) * 2 * size + y
    return out


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, HASHED_AT_ONCE):
            part = batch.slice(at, HASHED_AT_ONCE)
            vectors, labels = part.column("embedding"), part.column("label").to_numpy().view(np.uint64)
            sizes = vectors.value_lengths().to_numpy()
            keys = np.empty((len(part), TABLES * PROBES), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                values = vectors.take(pa.array(own)).flatten().to_numpy().astype(float).reshape(len(own), size)
                kind = mixed(labels[own] * np.uint64(31) + np.uint64(size))[:, None]
                keys[own] = mixed(buckets(values).reshape(len(own), -1).view(np.uint64) ^ kind).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("n"), vectors, lists],
                                             ["node", "n", "embedding", "keys"])


def _counted_here(a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the first bucket that the vectors of each pair share."""
    out, open_ = np.zeros(len(a), bool), np.arange(len(a))
    for t in range(TABLES):
        x, y = a[open_, t], b[open_, t]
        shared = np.where((x[:, :, None] == y[:, None, :]).any(axis=2), x, np.iinfo(np.int64).max).min(axis=1)
        out[open_] = shared == key
        open_ = open_[shared == np.iinfo(np.int64).max]
        if not len(open_):
            break
    return out


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """(a, b, links): for each vector its links found in a block, and a link that ties it to its group."""
    for table, bounds in sorted_runs(batches, "block"):
        out = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo < 2:
                continue
            run = table.slice(lo, hi - lo)
            key, n = run.column("key")[0].as_py(), run.column("n").to_numpy()
            node, chunk = run.column("node").to_numpy(), run.column("chunk").to_numpy()
            keys = run.column("keys").combine_chunks().flatten().to_numpy().reshape(hi - lo, TABLES, PROBES)
            x = run.column("embedding").combine_chunks().flatten().to_numpy().astype(float).reshape(hi - lo, -1)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            one, two = (np.flatnonzero(chunk == c) for c in (chunk.min(), chunk.max()))
            links, roots = np.zeros(hi - lo, np.int64), np.arange(hi - lo)
            inside = chunk.min() == chunk.max() and run.column("both")[0].as_py()
            if chunk.min() == chunk.max() and not inside:
                continue
            for at in range(0, len(one), 128):
                i, j = np.nonzero(x[one[at : at + 128]] @ x[two].T >= least)
                i, j = one[i + at], two[j]
                if inside:
                    i, j = i[i < j], j[i < j]
                first = _counted_here(keys[i], keys[j], key)
                i, j = i[first], j[first]
                np.add.at(links, i, n[j])
                np.add.at(links, j, n[i])
                join_roots(roots, i, j)
            found = np.flatnonzero(links)
            out.append((node[found], node[roots[found]], links[found]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", least: float = LEAST_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of ``vectors``.

    Vectors are compared if their labels are equal and not null. ``n_links`` counts the other rows
    whose cosine is ``least`` or more, ``component_id`` is the smallest id reachable over links and
    ``kept`` is true for the row that has it. Vectors that are null, empty or zero, or hold a null
    or non-finite number, link with nothing. Ids must be unique; rows without one link nothing.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.xxhash64(label_col).alias("label"),
                          F.col(vector_col).alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    same = F.struct("label", F.xxhash64(F.lit(1), "embedding").alias("a"), F.xxhash64("embedding").alias("b"))
    distinct = rows.where("usable").groupBy(same.alias("same")).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n"), F.first("embedding").alias("embedding")
    )
    distinct = written(distinct.select("same", "same.label", "node", "n", "embedding"))
    kind = distinct.schema["embedding"].dataType.simpleString()
    hashed = written(distinct.select("node", "n", "label", "embedding").mapInArrow(
        _hash, f"node long, n long, embedding {kind}, keys array<long>"
    ))
    meeting = hashed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("rows"))
    meeting = written(meeting.where("rows > 1"))
    spread = in_blocks(hashed.withColumn("key", F.explode("keys")).join(meeting, "key"), BLOCK_ROWS)
    spread = spread.select("block", "key", "chunk", "both", "node", "n", "embedding", "keys")
    links = written(spread.repartition("block").sortWithinPartitions("block").mapInArrow(
        partial(_compare, least=least), "a long, b long, links long"
    ))
    groups = linked_groups(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = distinct.select("same", "node", "n").join(counts, "node", "left").join(groups, "node", "left")
    found = written(found.select("same", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                 F.coalesce("component", "node").alias("component_id")))
    own = rows.select("vec_id", F.when(F.col("usable"), same).alias("same"))
    out = own.join(found, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
