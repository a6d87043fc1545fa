"""Exact-size class-balanced sampling and stratified splits.

Rows are ordered inside each class by a seeded hash of their id (a random but
repeatable order), and exact ranks come from ``rank_within``, which never
routes a whole class through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.ranking import rank_within

TRAIN, VALIDATION, TEST = "train", "validation", "test"


UNIT = float(1 << 53)


def seeded_order(id_col: str, seed: int) -> F.Column:
    """A repeatable pseudo-random order of ids for a seed."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def seeded_uniform(id_col: str, seed: int) -> F.Column:
    """A repeatable pseudo-random number in [0, 1) per id (53 bits of a seeded hash)."""
    return (F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(UNIT))


def keep_fraction(k: int, n: int) -> float:
    """Share of a class of k rows to pre-select so that at least n of them survive.

    The survivors of a uniform threshold q are Binomial(k, q); the margin of
    eight standard deviations (plus a constant) makes a shortfall practically
    impossible, and a shortfall is still handled exactly by the caller.
    """
    if k <= n:
        return 1.0
    q = n / k
    return min(1.0, q + 8.0 * (q * (1 - q) / k) ** 0.5 + 64.0 / k)


def balanced_sample(rows: DataFrame, label_col: str, id_col: str, n: int, seed: int = 17) -> DataFrame:
    """Up to ``n`` rows of each label, chosen uniformly at random (repeatable for a seed).

    A row's chance is its seeded uniform number; each class keeps its ``n``
    smallest. Instead of ranking a whole class (which may be most of a very
    large table), rows are first pre-selected below a per-class threshold that
    leaves a little more than ``n`` candidates, and only those are ranked. The
    class sizes (one row per label) are the only values collected.
    """
    keyed = rows.withColumn("_u", seeded_uniform(id_col, seed))
    sizes = {r[0]: r[1] for r in keyed.groupBy(label_col).count().collect()}
    large = [label for label, k in sizes.items() if k > n]
    if not large:
        return rows

    def is_large(col):
        cond = F.lit(False)
        for label in large:
            cond = cond | col.eqNullSafe(F.lit(label))
        return cond

    threshold = F.lit(1.0)
    for label in large:
        threshold = F.when(F.col(label_col).eqNullSafe(F.lit(label)), F.lit(keep_fraction(sizes[label], n))).otherwise(
            threshold
        )
    whole = keyed.where(~is_large(F.col(label_col))).drop("_u")
    candidates = keyed.where(is_large(F.col(label_col)) & (F.col("_u") < threshold))
    ranked = rank_within(candidates, [label_col], ["_u", id_col], "_rank")
    complete = {r[0] for r in ranked.where(F.col("_rank") == F.lit(n)).select(label_col).collect()}
    if any(label not in complete for label in large):
        ranked = rank_within(keyed.where(is_large(F.col(label_col))), [label_col], ["_u", id_col], "_rank")
    return whole.unionByName(ranked.where(F.col("_rank") <= n).drop("_u", "_rank"))


def ceil_fraction(k, num: int = 4, den: int = 5):
    """ceil(k * num / den) in exact integer arithmetic."""
    return F.floor((k * num + (den - 1)) / den).cast("long")


def stratified_split(rows: DataFrame, label_col: str, id_col: str, seed: int = 29) -> DataFrame:
    """Add ``split``: per label with k rows, ceil(0.8k) train-or-validation (of those m,
    ceil(0.8m) train) and the rest test; exact sizes, random membership."""
    keyed = rows.withColumn("_order", seeded_order(id_col, seed))
    ranked = rank_within(keyed, [label_col], ["_order", id_col], "_rank")
    sizes = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("_k"))
    sizes = sizes.withColumn("_m", ceil_fraction(F.col("_k"))).withColumn("_t", ceil_fraction(F.col("_m")))
    joined = ranked.join(F.broadcast(sizes), label_col)
    split = (
        F.when(F.col("_rank") <= F.col("_t"), F.lit(TRAIN))
        .when(F.col("_rank") <= F.col("_m"), F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )
    return joined.withColumn("split", split).drop("_order", "_rank", "_k", "_m", "_t")


def split_counts(splits: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per (split, label), per split (label null) and overall (both null)."""
    return splits.rollup("split", label_col).agg(F.count(F.lit(1)).alias("rows"))
