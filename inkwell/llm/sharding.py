"""Sharding by sampled splitters: contiguous key ranges of near equal bytes.

Rows are ordered by a digest of their text, then by row, so equal texts lie side
by side and even a text held by a third of all rows can be cut. A sample weighted
by size gives the splitters of many small ranges, ranges that turn out overfull
are subdivided, and consecutive ranges fill the shards.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.session import scratch_dir

#: Ranges for each shard; a shard's bytes are off by about half a range.
RANGES_PER_SHARD = 64
#: Sampled rows for each range, on average.
SAMPLES_PER_RANGE = 16
#: A range above this many times its share is subdivided.
OVERFULL = 2.0


def with_bytes(documents: DataFrame) -> DataFrame:
    """Add ``size``, the UTF-8 bytes of ``text`` plus 1, and ``text_crc32`` (unsigned); a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return documents.withColumns({"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(F.encode(text, "UTF-8"))})


def _splitters(rows: DataFrame, size_of_range: float) -> list[tuple[int, int]]:
    """Keys that cut ``rows`` into ranges of about ``size_of_range``, from a sample weighted by size.

    A row enters the sample with a chance in proportion to its size, at most 1,
    so the sample has at most about SAMPLES_PER_RANGE keys for each range.
    """
    points = F.col("size") * (SAMPLES_PER_RANGE / size_of_range)
    chance = F.shiftrightunsigned(F.xxhash64("_key", "_row", F.lit("sample")), 11) / F.lit(float(1 << 53))
    sample = rows.where(chance < points).select("_key", "_row", F.greatest(points, F.lit(1.0))).collect()
    found, seen = [], 0.0
    for key, row, weight in sorted(map(tuple, sample)):
        seen += weight
        if seen >= SAMPLES_PER_RANGE:
            found.append((key, row))
            seen = 0.0
    return found


def _in_ranges(rows: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """``rows`` with ``_range``: how many splitters don't lie above the row's key."""

    @F.pandas_udf("int")
    def place(key: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, x) for x in zip(key, row, strict=True)], dtype="int32")

    return rows.withColumn("_range", place("_key", "_row"))


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Documents with size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    Every row is placed, repeated rows and null texts included. The driver holds
    one splitter and one total for each range, a fixed number for each shard.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "sharding")
    added = ("size", "text_crc32", "shard", "slot")
    keyed = with_bytes(documents.drop(*added)).withColumns(
        {"_key": F.xxhash64(F.coalesce("text", F.lit(""))), "_row": F.monotonically_increasing_id()}
    )
    # Row numbers depend on how the input is split, so they are written before anything relies on them.
    keyed.write.parquet(path)
    rows = spark.read.parquet(path)
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return rows.drop("_key", "_row").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    share = total / (shards * RANGES_PER_SHARD)
    splitters = sorted(_splitters(rows, share))
    while True:
        placed = _in_ranges(rows, splitters)
        totals = placed.groupBy("_range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
        overfull = [t["_range"] for t in totals if t["bytes"] > OVERFULL * share and t["rows"] > 1]
        more = set(_splitters(placed.where(F.col("_range").isin(overfull)), share / 2)) - set(splitters) if overfull else None
        if not more:
            break
        splitters = sorted({*splitters, *more})
    before, filled, starts = 0, [0] * shards, []
    for t in sorted(totals, key=lambda t: t["_range"]):
        shard = min(shards - 1, int((before + t["bytes"] / 2) * shards / total))
        starts.append((t["_range"], shard, filled[shard]))
        before += t["bytes"]
        filled[shard] += t["rows"]
    placing = spark.createDataFrame(starts, "_range int, shard int, _start long")
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "_row")) - 1
    return (
        placed.withColumn("_within", within)
        .join(F.broadcast(placing), "_range")
        .withColumn("slot", F.col("_start") + F.col("_within"))
        .drop("_range", "_key", "_row", "_start", "_within")
    )
