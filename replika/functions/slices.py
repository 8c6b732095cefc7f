"""Running totals in groups of any size.

A window over a whole group sorts it in one task, which a group with a third of all rows does not allow. Here the
rows are first sorted by group and order over many tasks, each of which is a slice. Running values
are then computed within a slice, and what a slice needs of the earlier ones is one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replika.operators.store import SnapshotStore

_KINDS = {
    "sum": (F.sum, lambda before, own: F.coalesce(before + own, before, own)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def in_slices(store: SnapshotStore, df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df``, staged in the order of ``group`` and ``order``, with the number of each row's ``slice``."""
    rows = df.repartitionByRange(*group, *order).withColumn("slice", F.spark_partition_id())
    return store.stage("slices", rows).frame


def running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, tuple[str, Column]],
    *,
    reverse: bool = False,
    with_own: bool = True,
) -> DataFrame:
    """Add to each row values over all rows of its group up to it, or before it unless ``with_own``.

    ``df`` comes from :func:`in_slices`, and may have been filtered or widened since. ``values`` names each new
    column with its kind (``sum``, ``max`` or ``min``) and what it aggregates, NULL ignored. With
    ``reverse`` the rows are taken from the last one on; ``order`` must then be the reverse order.
    """
    keys = [*group, "slice"]
    through = Window.currentRow if with_own else -1
    earlier = Window.partitionBy(*group).orderBy(F.desc("slice") if reverse else F.asc("slice"))
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, through)
    totals = df.groupBy(*keys).agg(*[_KINDS[kind][0](c).alias(name) for name, (kind, c) in values.items()])
    before = totals.select(
        *[F.col(k).alias(f"b_{k}") for k in keys],
        *[_KINDS[kind][0](name).over(earlier).alias(f"before_{name}") for name, (kind, _) in values.items()],
    )
    rows = df.withColumns({name: _KINDS[kind][0](c).over(own) for name, (kind, c) in values.items()})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"b_{k}")) for k in keys])
    return rows.join(before, same).select(
        *df.columns,
        *[_KINDS[kind][1](F.col(f"before_{name}"), F.col(name)).alias(name) for name, (kind, _) in values.items()],
    )
