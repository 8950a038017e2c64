"""Least squares with an effect for every level of several columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.operators.keys import null_safe_join

_TARGET = "y"


def _level(column: str) -> Column:
    return F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit("")))


def fit_effects(df: DataFrame, target: str, numeric: Sequence[str], factors: Sequence[str], absorb: str,
                output: str = "fitted") -> DataFrame:
    """Add the value that an ordinary least-squares model gives each row.

    The model of ``target`` has a coefficient for each ``numeric`` column and an effect for each value of
    each of ``factors`` and of ``absorb``. The column with the most values goes to ``absorb``: its effects
    are taken out first, by sums per value, and are never gathered. Only the cross products of
    the other levels reach the driver, so ``factors`` should have at most a few thousand values in
    all. Where effects can't be told apart, the fitted values are unique all the same. ``df`` is read
    three times; all its ``target`` and ``numeric`` values must be finite. A NULL level is a level of its own.
    """
    term = lambda name, value: F.struct(name.alias("name"), value.cast("double").alias("value"))
    terms = F.array(term(F.lit(_TARGET), F.col(target)), *[term(F.lit(f"x={c}"), F.col(c)) for c in numeric],
                    *[term(_level(c), F.lit(1.0)) for c in factors])
    rows = df.select(F.col(absorb).alias("__g"), terms.alias("terms"))
    pairs = F.flatten(F.transform("terms", lambda a: F.transform("terms", lambda b: F.struct(
        a["name"].alias("a"), b["name"].alias("b"), (a["value"] * b["value"]).alias("value")))))
    product = lambda of, value: of.groupBy("p.a", "p.b").agg(F.sum(value).alias("value"))
    whole = product(rows.select(F.explode(F.filter(pairs, lambda p: p["a"] <= p["b"])).alias("p")), "p.value")
    sizes = df.groupBy(F.col(absorb).alias("__g")).agg(F.count(F.lit(1)).alias("n"))
    sums = (rows.select("__g", F.explode("terms").alias("t")).groupBy("__g", "t.name").agg(F.sum("t.value").alias("value")))
    per_group = null_safe_join(sums.groupBy("__g").agg(F.collect_list(F.struct("name", "value")).alias("terms")), sizes, ["__g"])
    between = product(per_group.select("n", F.explode(F.filter(pairs, lambda p: p["a"] <= p["b"])).alias("p")), F.col("p.value") / F.col("n"))
    within = (whole.select("a", "b", "value", F.lit(0.0).alias("mean"))
              .unionByName(between.select("a", "b", F.lit(0.0).alias("value"), F.col("value").alias("mean")))
              .groupBy("a", "b").agg(F.sum("value").alias("value"), F.sum("mean").alias("mean")).collect())
    effects = df.sparkSession.createDataFrame(_solve(within), "name string, effect double")

    # What the other terms leave of a group's mean is the group's effect.
    known = sums.join(effects, "name", "left").groupBy("__g").agg(F.sum(
        F.when(F.col("name") == _TARGET, F.col("value")).otherwise(-F.col("value") * F.coalesce("effect", F.lit(0.0)))).alias("rest"))
    groups = null_safe_join(known, sizes, ["__g"]).select(F.col("__g").alias(absorb), (F.col("rest") / F.col("n")).alias("__fit"))
    out = null_safe_join(df, groups, [absorb])
    for c in [*numeric, *factors]:
        name, value = (F.lit(f"x={c}"), F.col(c)) if c in numeric else (_level(c), F.lit(1.0))
        out = (out.withColumn("name", name).join(effects, "name", "left")
               .withColumn("__fit", F.col("__fit") + value * F.coalesce("effect", F.lit(0.0))).drop("name", "effect"))
    return out.withColumnRenamed("__fit", output)


def _solve(products: Sequence) -> list[tuple[str, float]]:
    """Coefficients from the products (a, b, value, mean) of all terms; ``mean`` is what group means explain."""
    names = sorted({p.a for p in products} - {_TARGET})
    at = {name: i for i, name in enumerate([*names, _TARGET])}
    matrix, raw = np.zeros((len(at), len(at))), np.zeros(len(at))
    for p in products:
        matrix[at[p.a], at[p.b]] = matrix[at[p.b], at[p.a]] = p.value - p.mean
        if p.a == p.b:
            raw[at[p.a]] = p.value
    # A term that the groups explain fully has only rounding errors left.
    free = [i for i in range(len(names)) if matrix[i, i] > 1e-10 * raw[i]]
    scale = np.sqrt(np.diag(matrix)[free])
    found = np.linalg.pinv(matrix[np.ix_(free, free)] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (
        matrix[free, -1] / scale) / scale
    return [(names[i], float(v)) for i, v in zip(free, found)]
