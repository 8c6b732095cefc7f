"""Written intermediate tables, sorted runs of a key, and groups of linked nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.session import work_root


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    It cuts the lineage, so that a lost executor costs one step and not the whole job, and lets
    several later steps read a result that is computed once.
    """
    spark = df.sparkSession
    path = work_root(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(column: Column) -> Column:
    """A 128-bit key of a value, to compare long texts or vectors by 16 bytes."""
    return F.struct(F.xxhash64(column).alias("a"), F.xxhash64(F.lit(1), column).alias("b"))


def in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` (key, rows, node, ...) dealt into blocks in which any two of an equal ``key`` meet.

    ``rows`` is how many rows have the key. Up to ``block_rows`` make one block. More are dealt by
    ``node`` into chunks of about that size, and each pair of chunks makes a block, so that a common
    key is spread over many tasks. ``chunk`` is a row's own chunk and ``both`` is true where a chunk
    meets itself.
    """
    chunks = F.ceil(F.col("rows") / block_rows)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    block = F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other"))
    return rows.withColumns({"block": block, "both": F.col("chunk") == F.col("other")})


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs from batches sorted by ``key``, with the runs' bounds.

    A run is a series of rows with equal keys. Runs never break across two tables.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and last == 0 and held[-1].column(key)[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        if held and last == 0:
            yield _with_bounds(held, key)
            held = [batch]
            continue
        if last:
            held.append(batch.slice(0, last))
            yield _with_bounds(held, key)
        held = [batch.slice(last)]
    if held:
        yield _with_bounds(held, key)


def _with_bounds(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` for every i; a set's root is its smallest member."""
    while True:
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def linked_groups(links: DataFrame) -> DataFrame:
    """The connected groups of ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node of the group. Every pass moves each node's neighbours to
    the smallest one it sees, first those above the node and then those below, until only stars
    are left; the number of passes grows with the logarithm of the longest chain. Each pass
    aggregates before it shuffles, and is written to shared storage. Links with a null end and
    links of a node to itself are ignored.
    """
    ends = (F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = written(links.where("a <> b").select(*ends).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        above = above.distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(below.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(roots)
