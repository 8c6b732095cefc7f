"""Placement of rows in a tree of regions, racks and shards by weighted hash draws.

A row goes down the tree. At each level every child draws a number from the row's key, with the total
weight of the shards below it: twice the weight halves the draw on average. The row enters the child
with the least draw, and only that child's own children draw next. So a shard gets rows in proportion
to its weight, and a change of weights moves rows only in the subtrees that hold it: into or out of
the region that changed, and between the racks and shards within it.

A shard added in a region of its own changes no other subtree. Rows then move only into that shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 4


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, the rack and region above it, and its weight."""

    number: int
    rack: int
    region: int
    weight: float = 1.0


def even_tree(n_shards: int, per_rack: int = SHARDS_PER_RACK, racks: int = RACKS_PER_REGION) -> list[Shard]:
    """``n_shards`` shards of equal weight, filling racks and regions one after the other."""
    return [Shard(i, i // per_rack, i // (per_rack * racks)) for i in range(n_shards)]


def in_new_region(tree: list[Shard], weight: float = 1.0) -> Shard:
    """The next shard for ``tree``, in a rack and region of its own."""
    return Shard(*(1 + max(getattr(s, level) for s in tree) for level in ("number", "rack", "region")), weight)


def _draw(key: Column, level: str, child: Column, weight: Column) -> Column:
    """An exponentially distributed number with ``weight`` as its rate, and the child."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((-F.log(uniform) / weight).alias("draw"), child.alias("child"))


def _children(level: str, shards: list[Shard]) -> Column:
    """The places at ``level`` that ``shards`` belong to, with their total weights."""
    weights: dict[int, float] = {}
    for shard in shards:
        if shard.weight > 0:
            child = getattr(shard, level)
            weights[child] = weights.get(child, 0.0) + shard.weight
    return F.array(*(F.struct(F.lit(c).alias("child"), F.lit(float(w)).alias("weight")) for c, w in weights.items()))


def _least_draw(key: Column, level: str, children: Column) -> Column:
    return F.array_min(F.transform(children, lambda c: _draw(key, level, c["child"], c["weight"])))


def _below(key: Column, level: str, parent: Column, above: str, shards: list[Shard]) -> Column:
    """The child at ``level`` that a row enters from ``parent``, its place at the level ``above``."""
    families = []
    for place_above in sorted({getattr(s, above) for s in shards if s.weight > 0}):
        families += [F.lit(place_above), _children(level, [s for s in shards if getattr(s, above) == place_above])]
    return _least_draw(key, level, F.create_map(*families)[parent])["child"]


def descend(rows: DataFrame, key_col: str, tree: list[Shard]) -> DataFrame:
    """``rows`` with columns ``region_draw`` (draw, child), ``rack`` and ``shard``: each row's way down ``tree``.

    Racks are numbered across all regions. Shards without weight get no rows.
    """
    key = F.col(key_col)
    rows = rows.withColumn("region_draw", _least_draw(key, "region", _children("region", tree)))
    rows = rows.withColumn("rack", _below(key, "rack", F.col("region_draw.child"), "region", tree))
    return rows.withColumn("shard", _below(key, "number", F.col("rack"), "rack", tree))


def place(docs: DataFrame, tree: list[Shard], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, size, text_crc32, shard, slot, grown_shard) per row of ``docs``.

    ``size`` is the UTF-8 length plus 16 and ``text_crc32`` the checksum of the text; a null text
    counts as empty. ``shard`` depends on the id and the tree alone, ``grown_shard`` is
    where the row goes once the tree has the shard of ``in_new_region`` too: to that shard, or it stays. ``slot`` numbers the
    rows of a shard from 0 without gaps. Rows with equal ids, or with none, share a shard.
    """
    text, added = F.coalesce(F.col(text_col), F.lit("")), in_new_region(tree)
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = descend(rows, "doc_id", tree)
    moves = _draw(F.col("doc_id"), "region", F.lit(added.region), F.lit(added.weight)) < F.col("region_draw")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select("doc_id", "size", "text_crc32", "shard",
                       F.when(moves, added.number).otherwise(F.col("shard")).alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("nth", F.row_number().over(within))
    return numbered.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, tree: list[Shard], id_col: str = "doc_id",
                 shard_col: str = "shard_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard; a shard's rows come from many tasks."""
    way = descend(docs.select(F.col(id_col).alias("key"), F.struct("*").alias("doc")), "key", tree)
    way.select("doc.*", F.col("shard").alias(shard_col)).write.partitionBy(shard_col).parquet(path)
