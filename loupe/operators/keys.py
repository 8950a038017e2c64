"""Join helpers that treat NULL keys as ordinary values.

A NULL segment (no city, no category) is a group of its own, so statistics
computed per segment must join back with null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL, keeping one copy of each key."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        out = out.select(*[F.coalesce(left[c], renamed[f"__r_{c}"]).alias(c) if c in keys
                           else F.col(c) for c in left.columns],
                         *[F.col(c) for c in renamed.columns
                           if not c.startswith("__r_") and c not in left.columns])
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def attach_global(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row table of global statistics to every row of ``df``.

    ``stats`` must come from an aggregate without grouping keys, so it has
    exactly one row and is safe to broadcast.
    """
    return df.crossJoin(F.broadcast(stats))
