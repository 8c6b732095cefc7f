"""Latest row per key.

The rule used everywhere: within a key, the row with the greatest order column wins (NULL
lowest); ties go to the row greatest in the remaining columns compared left to right, NULL
lowest. Exact repeats therefore collapse to one row and the choice never depends on input
order or partitioning.

It is computed as ``max(struct(order..., rest...))`` per key. That is an ordinary aggregate
with a map-side partial step, so a hot key that holds a large share of the rows is reduced to
one row per map task before the shuffle instead of being sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def preference_order(
    columns: Sequence[str], keys: Sequence[str], first: Sequence[str] = ()
) -> list[str]:
    """Columns compared to pick a winner: ``first``, then the other non-key columns in order."""
    lead = [c for c in first if c in columns and c not in keys]
    return lead + [c for c in columns if c not in keys and c not in lead]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | str | None = None,
) -> DataFrame:
    """One row per distinct key (NULL key parts group together), chosen by the rule above.

    ``order_by`` names the columns compared first, typically the change time; without it all
    non-key columns are compared left to right.
    """
    if not keys:
        raise ValueError("latest_per_key needs at least one key column")
    first = [order_by] if isinstance(order_by, str) else list(order_by or ())
    columns = df.columns
    order = preference_order(columns, keys, first)
    if not order:
        return df.select(*[_q(k) for k in keys]).distinct().select(*[_q(c) for c in columns])
    fields = [_q(c).alias(f"f{i}") for i, c in enumerate(order)]
    winner = df.groupBy(*[_q(k) for k in keys]).agg(F.max(F.struct(*fields)).alias("_winner"))
    by_name = {c: F.col(f"_winner.f{i}") for i, c in enumerate(order)}
    return winner.select(*[(by_name[c] if c in by_name else _q(c)).alias(c) for c in columns])
