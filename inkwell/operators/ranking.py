"""Exact ranks over a whole table without funnelling it through one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task. Instead, rows are range-partitioned on the ordering key (Spark
samples the key to pick balanced bounds), sorted inside each range and written
once. ``monotonically_increasing_id`` numbers the rows of a range in that order
(its low 33 bits count within the range, the bits above name the range), so a
rank is that number plus the sizes of the ranges before it. Writing the rows
fixes their ranges: range bounds come from a sample, and a second planning
could draw others.

The only small table is one row per (group, range), bounded by the number of
ranges times groups; it is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.session import scratch_dir

_ROW, _RANGE, _SHIFT = "_rank_row", "_rank_range", "_rank_shift"


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, by ``order`` (rows that tie are numbered in any order).

    Works when one group holds most of the table: a group spans many ranges,
    each sorted by its own task. Meant for few groups (such as class labels);
    the broadcast table has one row per (group, range).
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranges = num_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = scratch_dir(spark, "ranked")
    (
        df.repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .write.parquet(path)
    )
    stored = spark.read.parquet(path).withColumn(_RANGE, F.shiftright(_ROW, 33))
    named = [F.col(g).alias(f"_rank_group_{i}") for i, g in enumerate(group)]
    groups = [f"_rank_group_{i}" for i in range(len(group))]
    sizes = stored.groupBy(*named, F.col(_RANGE).alias("_rank_in")).agg(
        F.count(F.lit(1)).alias("_rank_size"), F.min(_ROW).alias("_rank_first")
    )
    before = Window.partitionBy(*groups).orderBy("_rank_in").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rank_size").over(before), F.lit(0)) - F.col("_rank_first") + 1
    shifts = sizes.select(*groups, "_rank_in", shift.alias(_SHIFT))
    same = F.col(_RANGE) == F.col("_rank_in")
    for g, other in zip(group, groups, strict=True):
        same &= F.col(g).eqNullSafe(F.col(other))
    return stored.join(F.broadcast(shifts), same).select(
        *df.columns, (F.col(_ROW) + F.col(_SHIFT)).cast("long").alias(name)
    )


def consecutive_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... over the whole frame in ``order``."""
    ranked = rank_within(df, [], order, "_rank_all", num_ranges)
    first = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn(name, (first + F.col("_rank_all") - 1).cast("long")).drop("_rank_all")
