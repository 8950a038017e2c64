"""Bootstrap resamples of tables that are spread over a cluster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.operators.keys import attach_global

_DRAWS_AT_ONCE = 2_000_000


def _draws_from_block(sizes: np.ndarray, block: int, resamples: int, seed: Sequence[int]) -> np.ndarray:
    """How many units each resample draws from ``block``, if blocks of these sizes share all draws.

    The draws are halved between the two halves of the blocks until one is left. Every
    task makes the same random choices at the top, so the counts of all blocks add up.
    """
    counts, low, high = np.full(resamples, sizes.sum()), 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        first, both = sizes[low:middle].sum(), sizes[low:high].sum()
        rng = np.random.default_rng([*seed, low, high])
        left = rng.binomial(counts, first / both if both else 0.0)
        counts, low, high = (left, low, middle) if block < middle else (counts - left, middle, high)
    return counts


def _sums_of_draws(values: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Per resample, the column sums of ``counts`` rows drawn with replacement."""
    sums = np.zeros((len(counts), values.shape[1]))
    for i, left in enumerate(counts.tolist()):
        while left:
            now = min(left, _DRAWS_AT_ONCE)
            sums[i] += values[rng.integers(0, len(values), now)].sum(axis=0)
            left -= now
    return sums


def resampled_sums(units: DataFrame, unit: str, group: str, values: Sequence[str], resamples: int = 10_000,
                   seed: int = 1, block_units: int = 20_000) -> DataFrame:
    """Sums of ``values`` over resamples of each group, drawn with replacement to the group's size.

    Units are dealt into blocks by a hash of their id. Tasks draw from one block each and agree on
    how many draws it gets, so the result is a true resample of the whole group although no
    task holds it. The work is the number of units times ``resamples``. The same
    units give the same resamples. Returns ``group``, resample and the sums; NULL values count as 0.
    """
    blocks = units.groupBy(group).count().select(F.greatest(F.lit(1), F.ceil(F.max("count") / block_units)).alias("__blocks"))
    dealt = attach_global(units.select(F.col(unit).alias("__unit"), group, *[F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v)
                                                                              for v in values]), blocks)
    dealt = dealt.withColumn("__block", F.pmod(F.xxhash64("__unit"), "__blocks").cast("int"))
    sizes = (dealt.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("n"), F.max("__blocks").alias("__blocks"))
             .groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("__block", "n"))).alias("__of"),
                                 F.max("__blocks").alias("__blocks"), F.xxhash64(group).alias("__seed"))
             .select(F.col(group).alias("__group"), "__seed", F.transform(F.sequence(F.lit(0), (F.col("__blocks") - 1).cast("int")),
                     lambda b: F.coalesce(F.element_at("__of", b), F.lit(0))).alias("__sizes")))

    def draw(key: tuple, rows: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        name, block = key
        mine = shares.iloc[0]
        start = [seed, int(mine["__seed"]) % 2**63]
        rows = rows.sort_values(["__unit", *values])
        counts = _draws_from_block(np.asarray(mine["__sizes"], np.int64), int(block), resamples, start)
        sums = _sums_of_draws(rows[list(values)].to_numpy(), counts, np.random.default_rng([*start, int(block)]))
        return pd.DataFrame({group: name, "resample": np.arange(resamples), **dict(zip(values, sums.T))})

    per_block = sizes.select("*", F.explode(F.sequence(F.lit(0), F.size("__sizes") - 1)).alias("__block")).where(
        F.get("__sizes", F.col("__block")) > 0)
    schema = f"`{group}` {units.schema[group].dataType.simpleString()}, resample int, " + ", ".join(f"`{v}` double" for v in values)
    drawn = dealt.groupBy(group, "__block").cogroup(per_block.groupBy("__group", "__block")).applyInPandas(draw, schema)
    return drawn.groupBy(group, "resample").agg(*[F.sum(v).alias(v) for v in values])
