"""Update-only merge of new values into a keyed table (no insert, no delete)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_update(target: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """``target`` with ``column`` replaced by the update's value on matched keys, plus ``_matched``.

    Unmatched target rows keep their value; update keys unknown to the target
    are dropped; a matched null does overwrite (a match marker, not coalesce,
    decides). Duplicate update keys make the job fail.
    """
    if column not in target.columns:
        target = target.withColumn(column, F.lit(None).cast("double"))
    dedup = updates.groupBy(key).agg(F.first(column).alias("_new"), F.count(F.lit(1)).alias("_dups"))
    checked = dedup.select(
        key,
        F.when(F.col("_dups") > 1, F.raise_error(F.lit("duplicate keys in merge source"))).otherwise(F.col("_new")).alias("_new"),
        F.lit(True).alias("_matched"),
    )
    joined = target.join(checked, key, "left")
    merged = F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(column)).cast("double")
    cols = [merged.alias(column) if c == column else F.col(c) for c in target.columns]
    return joined.select(*cols, F.coalesce(F.col("_matched"), F.lit(False)).alias("_matched"))
