"""Match messy labels to dimension names by character edit distance.

Only distinct labels are matched. Labels that equal a name are settled by an
equality join; each other label is compared with the names held as arrays in
CHUNKS parts, so no (label, name) pair rows are made. The work is keyed by part
and by label group, so it spreads over many tasks when the names are too many to
be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNKS = 8
LABEL_GROUPS = 32


def nearest_names(
    labels: DataFrame,
    label_col: str,
    dim: DataFrame,
    id_col: str,
    name_col: str,
    max_distance: int | None = None,
) -> DataFrame:
    """For each distinct non-null label: the dimension id and name at least edit distance.

    Exact equality is distance 0. Ties go to the lowest id. The distance is
    case-sensitive and counts characters (Spark's ``levenshtein``). Returns
    label_col, dimension_id, dimension_name, distance; with ``max_distance``,
    labels farther than it get null id and name.
    """
    distinct_labels = labels.select(F.col(label_col).alias("_label")).where(F.col("_label").isNotNull()).distinct()
    entries = dim.select(F.col(id_col).cast("int").alias("id"), F.col(name_col).alias("name")).where(
        F.col("name").isNotNull()
    )
    equal = entries.groupBy(F.col("name").alias("_label")).agg(F.min("id").alias("_equal_id"))
    chunks = (
        entries.groupBy(F.pmod(F.hash("id", "name"), F.lit(CHUNKS)).alias("_chunk"))
        .agg(F.collect_list(F.struct("id", "name")).alias("_names"))
        .withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1))))
    )
    every_chunk = F.sequence(F.lit(0), F.lit(CHUNKS - 1))
    spread = distinct_labels.join(equal, "_label", "left").select(
        "_label",
        "_equal_id",
        F.pmod(F.hash("_label"), F.lit(LABEL_GROUPS)).alias("_group"),
        F.explode(F.when(F.col("_equal_id").isNull(), every_chunk).otherwise(F.array(F.lit(-1)))).alias("_chunk"),
    )
    nearest = F.array_min(
        F.transform(
            "_names",
            lambda d: F.struct(
                F.levenshtein(F.col("_label"), d["name"]).alias("distance"), d["id"].alias("id"), d["name"].alias("name")
            ),
        )
    )
    exact = F.struct(F.lit(0).alias("distance"), F.col("_equal_id").alias("id"), F.col("_label").alias("name"))
    scored = (
        spread.join(chunks, ["_chunk", "_group"], "left")
        .groupBy("_label")
        .agg(F.min(F.when(F.col("_equal_id").isNotNull(), exact).otherwise(nearest)).alias("_best"))
        .where(F.col("_best").isNotNull())
    )
    keep = F.lit(True) if max_distance is None else F.col("_best.distance") <= F.lit(max_distance)
    return scored.select(
        F.col("_label").alias(label_col),
        F.when(keep, F.col("_best.id")).alias("dimension_id"),
        F.when(keep, F.col("_best.name")).alias("dimension_name"),
        F.col("_best.distance").cast("int").alias("distance"),
    )


def unmatched_labels(labels: DataFrame, label_col: str, dim: DataFrame, name_col: str) -> DataFrame:
    """Rows of ``labels`` whose label equals no dimension name exactly (case-sensitive, untrimmed)."""
    names = dim.select(F.col(name_col).alias(label_col)).where(F.col(label_col).isNotNull()).distinct()
    return labels.join(names, label_col, "left_anti")
