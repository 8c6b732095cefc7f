"""A Merkle tree over a table's rows, kept as append-only logs, with proofs for every row.

Each group of rows has its own tree of eight children a node, and a tree over the groups' roots
joins them. A builder takes an aligned block of 4,096 neighbours and appends every node to its log
when the node's last child is done, so a log never changes once written. A node's place in such a
log follows from the sizes of the subtrees before it, so that proofs find siblings without pointers.
The blocks' roots are the next tier's nodes: trees of any size are built and read a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replika.llm.tables import written

FAN_BITS = 3
BLOCK_LEVELS = 4
BLOCK_NODES = 1 << FAN_BITS * BLOCK_LEVELS
LOG = "grp string, block long, total long, log binary"
PATHS = "grp string, block long, path array<binary>"
PROOFS = "grp string, doc_id long, digest binary, proof_sha256 string, folded_root string"


def record_digest(*values: Column) -> Column:
    """Sha256 of a row's values, as 32 bytes: each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def levels_of(total: int) -> int:
    """How many levels a block of a tree over ``total`` nodes has above its first."""
    levels = 0
    while 1 << FAN_BITS * levels < min(total, BLOCK_NODES):
        levels += 1
    return levels


def places(level: int, n: int) -> np.ndarray:
    """Where the nodes of a level stand in the log of a block of ``n`` first-level nodes.

    A node follows its last descendant. Before that one stand all the earlier first-level nodes and
    every node above them that they completed.
    """
    count = -(-n >> FAN_BITS * level)
    last = np.minimum((np.arange(count) + 1) << FAN_BITS * level, n) - 1
    return level + sum(last >> FAN_BITS * k for k in range(BLOCK_LEVELS + 1))


def parent_digest(children: bytes) -> bytes:
    """Digest of the children's digests, which are given and returned as lower-case hex text."""
    return sha256(children).hexdigest().encode()


def append_log(digests: Sequence[bytes], levels: int) -> bytes:
    """All nodes of a block in the order in which they are completed, 32 bytes each."""
    log, open_ = [], [[] for _ in range(levels + 1)]
    for i, digest in enumerate(digests):
        log.append(digest)
        open_[0].append(digest.hex().encode())
        for level in range(levels):
            if i + 1 < len(digests) and (i + 1) & ((1 << FAN_BITS * (level + 1)) - 1):
                break
            node = parent_digest(b"".join(open_[level]))
            open_[level].clear()
            open_[level + 1].append(node)
            log.append(bytes.fromhex(node.decode()))
    return b"".join(log)


def _build(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("pos")
    group, pos, total = (nodes.column(c)[0].as_py() for c in ("grp", "pos", "total"))
    log = append_log(nodes.column("digest").to_pylist(), levels_of(total))
    row = {"grp": group, "block": pos // BLOCK_NODES, "total": total, "log": log}
    return pa.Table.from_pylist([row], pa.schema(
        [("grp", pa.string()), ("block", pa.int64()), ("total", pa.int64()), ("log", pa.binary())]))


class _Block:
    """The nodes of one log by level, and what lies above the block on the way to the root."""

    def __init__(self, log: bytes, n: int, levels: int, above: list[bytes]):
        text = log.hex().encode()
        self.levels = [[text[64 * p : 64 * p + 64] for p in places(k, n).tolist()] for k in range(levels)]
        self.above = above

    def path(self, i: int) -> list[bytes]:
        """Left and right siblings, level by level up to the root, of the block's node ``i``."""
        out = []
        for level in self.levels:
            first = i & -(1 << FAN_BITS)
            out += (b"".join(level[first:i]), b"".join(level[i + 1 : first + (1 << FAN_BITS)]))
            i >>= FAN_BITS
        return out + self.above


def fold(digest: bytes, path: Sequence[bytes]) -> bytes:
    """The root that follows from a node's digest and its path, all as hex text."""
    for left, right in zip(path[::2], path[1::2]):
        digest = parent_digest(left + digest + right)
    return digest


def _opened(nodes: pa.Table, logs: pa.Table) -> tuple[pa.Table, Iterator[list[bytes]]]:
    nodes, log = nodes.sort_by("pos"), logs.to_pylist()[0]
    block = _Block(log["log"], nodes.num_rows, levels_of(log["total"]), log["path"] or [])
    return nodes, map(block.path, range(nodes.num_rows))


def _descend(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    nodes, paths = _opened(nodes, logs)
    return pa.Table.from_arrays([nodes.column("lower"), nodes.column("lower_block"),
                                 pa.array(list(paths), pa.list_(pa.binary()))], ["grp", "block", "path"])


def _prove(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    nodes, paths = _opened(nodes, logs)
    proofs, roots = [], []
    for claim, path in zip(nodes.column("claim").to_pylist(), paths):
        proofs.append(sha256(b"".join(path)).hexdigest())
        roots.append(fold(claim.hex().encode(), path).decode())
    return pa.Table.from_arrays(
        [*(nodes.column(c) for c in ("grp", "doc_id", "digest")), pa.array(proofs), pa.array(roots)],
        ["grp", "doc_id", "digest", "proof_sha256", "folded_root"])


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with each row's gapless position ``pos`` in its group's order, and the group's ``total``.

    The rows are sorted over many tasks; only the tasks' counts are added up.
    """
    rows = nodes.repartitionByRange("grp", order[0]).sortWithinPartitions("grp", *order)
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy("grp", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("grp", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total"))
    return rows.withColumn("part", part).join(parts, ["grp", "part"]).withColumn(
        "pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _tiers(nodes: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """(nodes, logs) of every tier; each group has one log in the last."""
    block = F.floor(F.col("pos") / BLOCK_NODES).alias("block")
    tiers = []
    while True:
        logs = written(nodes.groupBy("grp", block).applyInArrow(_build, LOG))
        tiers.append((nodes, logs))
        if not logs.where(F.col("total") > BLOCK_NODES).head(1):
            return tiers
        nodes = logs.select(
            "grp", F.col("block").alias("pos"), F.ceil(F.col("total") / BLOCK_NODES).alias("total"),
            _root(F.col("log")).alias("digest"), F.col("grp").alias("lower"), F.col("block").alias("lower_block"))


def _root(log: Column) -> Column:
    return F.substring(log, -32, 32)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the tree over ``rows`` (doc_id, grp, digest, claim) and check every claim against it.

    Rows with equal ``grp`` (null is one too) form a tree in the order of ``doc_id``, null first and
    equal ones by digest. ``digest`` is the row's own and ``claim`` the one to check, 32 bytes each; they
    are equal where nothing was changed. Returns one row per row: (doc_id, leaf, subroot, root,
    proof_sha256, folded_root), digests as hex text. ``proof_sha256`` digests all siblings on the way to the
    root, and ``folded_root`` is the root that the claim leads to with them. No rows give no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("grp").cast("string")), F.lit(""))
    leaves = written(_placed(written(rows.select(group.alias("grp"), "doc_id", "digest", "claim")),
                             ["doc_id", "digest", "claim"]))
    trees = _tiers(leaves)
    subroots = trees[-1][1].select(F.col("grp").alias("lower"), _root(F.col("log")).alias("digest"))
    heads = subroots.select(F.lit("").alias("grp"), "lower", F.lit(0).cast("long").alias("lower_block"), "digest")
    top = _tiers(written(_placed(heads, ["lower"])))
    last = top[-1][1].select(F.lower(F.hex(_root(F.col("log"))))).first()
    paths = None
    for nodes, logs in reversed([*trees[1:], *top]):
        paths = written(_with_logs(nodes, logs, paths).applyInArrow(_descend, PATHS))
    proved = _with_logs(leaves, trees[0][1], paths).applyInArrow(_prove, PROOFS)
    subroots = subroots.select(F.col("lower").alias("grp"), F.lower(F.hex("digest")).alias("subroot"))
    return proved.join(subroots, "grp").select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), "subroot", F.lit(last and last[0]).cast("string").alias("root"),
        "proof_sha256", "folded_root")


def _with_logs(nodes: DataFrame, logs: DataFrame, paths: DataFrame | None):
    """Nodes and logs of a tier, a block at a time; ``paths`` tells what lies above each block."""
    keys = ["grp", "block"]
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK_NODES))
    if paths is None:
        logs = logs.withColumn("path", F.lit(None).cast("array<binary>"))
    else:
        logs = logs.join(paths, keys)
    return nodes.groupBy(*keys).cogroup(logs.groupBy(*keys))
