"""High watermark, incremental extract, and the three load modes.

* bootstrap: an empty replica is filled in one pass, one row per key.
* upsert: the newest batch row of each key replaces the replica row (or is added).
* replace: the target becomes the batch as is, repeats kept.

All functions return lazy DataFrames or write through a :class:`SnapshotStore`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.functions.codes import ts
from replika.functions.latest import latest_per_key
from replika.operators.store import UNKNOWN, SnapshotStore

EPOCH = dt.datetime(1970, 1, 1)


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def high_watermark(replica: DataFrame | None, column: str = "timestamp") -> dt.datetime:
    """Greatest non-NULL ``column`` in the replica, or the epoch when there is none."""
    if replica is None:
        return EPOCH
    value = replica.agg(F.max(_q(column)).alias("wm")).first()["wm"]
    return value if value is not None else EPOCH


def high_watermark_frame(replica: DataFrame | None, column: str = "timestamp") -> DataFrame:
    """The high watermark as a one-row DataFrame with column ``watermark``."""
    if replica is None:
        raise ValueError("use high_watermark() for a missing replica")
    return replica.agg(
        F.coalesce(F.max(_q(column)), ts(EPOCH)).alias("watermark")
    )


def incremental_extract(
    source: DataFrame,
    watermark: dt.datetime | None,
    *,
    column: str | None = "timestamp",
    where: Column | None = None,
    columns: Sequence[str] | None = None,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Rows changed strictly after ``watermark`` that pass ``where``, projected to ``columns``.

    A NULL change time never passes and a row exactly at the watermark is excluded. With a
    ``lookback`` the window starts that much earlier, to pick up rows that arrived late; the
    load must then merge newer-only so re-read rows do no harm. Without ``column`` every row
    that passes ``where`` is returned. No deduplication happens here.
    """
    df = source
    if column is not None and watermark is not None:
        start = watermark - lookback if lookback else watermark
        df = df.where(_q(column) > ts(start))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*[_q(c) for c in columns])
    return df


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    parts = []
    for i, k in enumerate(keys):
        lk, rk = left[f"`{k}`"], right[f"_k{i}"]
        parts.append(lk.eqNullSafe(rk) if null_safe else lk == rk)
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def merge_frames(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] | str | None = None,
    newer_only: bool = False,
    null_safe: bool = False,
    broadcast_batch: bool = False,
) -> DataFrame:
    """The replica after merging ``batch`` into ``target`` on ``keys``.

    The batch is first reduced to its latest row per key. By default a matched target row
    takes every batch value, NULLs included, even when the batch row is older; a key with a
    NULL part never matches, so such batch rows are added. Target columns the batch lacks keep
    their values. With ``newer_only`` a matched row is replaced only when the batch row wins the
    latest-row rule, which makes replays and out-of-order batches harmless; ``null_safe``
    lets NULL key parts match.

    ``broadcast_batch`` ships the batch keys to every task so the replica is filtered in place
    without being shuffled; callers set it only after checking the staged batch size.
    """
    reduced = latest_per_key(batch, keys, order_by)
    bkeys = reduced.select(*[_q(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    if broadcast_batch:
        bkeys = F.broadcast(bkeys)
    if null_safe:
        keyed, passthrough = target, None
    else:
        # Rows with a NULL key part never match, so they bypass the joins. Both joins then
        # read the replica under the same filter and share one shuffle of it.
        present = _q(keys[0]).isNotNull()
        for k in keys[1:]:
            present = present & _q(k).isNotNull()
        keyed, passthrough = target.where(present), target.where(~present)
    cond = _key_condition(keyed, bkeys, keys, null_safe)
    untouched = keyed.join(bkeys, cond, "left_anti")
    if passthrough is not None:
        untouched = untouched.unionByName(passthrough)

    # Rows of the replica whose key the batch touches: found against the (possibly broadcast)
    # batch keys, so only they take part in the joins below, never the whole replica.
    touched = keyed.join(bkeys, cond, "left_semi")
    extra = [c for c in target.columns if c not in batch.columns]
    incoming = reduced
    if extra:
        carry = touched.select(
            *[_q(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[_q(c) for c in extra]
        )
        cond2 = _key_condition(reduced, carry, keys, null_safe)
        incoming = reduced.join(carry, cond2, "left").select(
            *[reduced[f"`{c}`"] for c in reduced.columns], *[carry[f"`{c}`"] for c in extra]
        )

    if newer_only:
        contenders = touched.unionByName(incoming, allowMissingColumns=True)
        incoming = latest_per_key(contenders, keys, order_by)

    columns = list(target.columns) + [c for c in incoming.columns if c not in target.columns]
    merged = untouched.unionByName(incoming, allowMissingColumns=True)
    return merged.select(*[_q(c) for c in columns])


def bootstrap_load(
    store: SnapshotStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    order_by: Sequence[str] | str | None = None,
    known_nonempty: bool = False,
    watermark=UNKNOWN,
) -> str | None:
    """Replace the replica with the batch, one row per key when keys are given.

    An empty batch changes nothing and returns ``None``; otherwise the new snapshot path.
    """
    if not known_nonempty and batch.isEmpty():
        return None
    data = latest_per_key(batch, keys, order_by) if keys else batch
    return store.publish(name, data, watermark=watermark)


def upsert(
    store: SnapshotStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] | str | None = None,
    newer_only: bool = False,
    null_safe: bool = False,
    broadcast_batch: bool = False,
    rows: int | None = None,
    watermark=UNKNOWN,
) -> int:
    """Merge ``batch`` into replica ``name`` (see :func:`merge_frames`) and publish it.

    Returns the number of rows merged: those of the batch before it is reduced to one per key.
    A missing replica is bootstrapped; an empty batch changes nothing. ``rows`` is the batch's
    row count, if the caller has it already.
    """
    if rows is None:
        rows = batch.count()
    if rows == 0:
        return 0
    target = store.read(name)
    if target is None:
        bootstrap_load(
            store, name, batch, keys, order_by=order_by, known_nonempty=True, watermark=watermark
        )
        return rows
    merged = merge_frames(
        target,
        batch,
        keys,
        order_by=order_by,
        newer_only=newer_only,
        null_safe=null_safe,
        broadcast_batch=broadcast_batch,
    )
    store.publish(name, merged, watermark=watermark)
    return rows


def replace_load(store: SnapshotStore, name: str, batch: DataFrame) -> str | None:
    """Publish ``batch`` as the whole target, repeats kept; an empty batch keeps the old one."""
    if batch.isEmpty():
        return None
    return store.publish(name, batch)


def refresh_with_lookback(
    store: SnapshotStore,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    *,
    lookback: dt.timedelta,
    column: str = "timestamp",
    order_by: Sequence[str] | str | None = None,
    where: Column | None = None,
) -> int:
    """Incremental refresh that re-reads ``lookback`` below the replica's watermark.

    Rows that arrived late, with change times at or just below the watermark, are picked up;
    the merge is newer-only, so rows read again do no harm and a repeated run changes
    nothing. Returns the number of rows read.
    """
    replica = store.read(name)
    watermark = high_watermark(replica, column)
    batch = incremental_extract(source, watermark, column=column, where=where, lookback=lookback)
    return upsert(
        store, name, batch, keys, order_by=order_by or column, newer_only=True, null_safe=True
    )
