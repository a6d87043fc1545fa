"""What repeated scoring runs changed: each article's score in a run against its score in the last run before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.sources.scores import score_value

THRESHOLD = 0.5


def run_changes(score_rows: DataFrame) -> DataFrame:
    """One row for each run: how many articles it scored, and how those scored before have moved.

    Rows delivered twice count once. An article's score in a run is its newest
    usable one there. Runs are ordered by their first score, whether usable or not.
    """
    rows = score_rows.select("score_row", "run_id", "scored_at", "article_id", "score").distinct()
    began = rows.groupBy("run_id").agg(F.min("scored_at").alias("began"))
    # One row for each run, so a single task can number them.
    runs = began.select("run_id", F.row_number().over(Window.orderBy("began", "run_id")).alias("run_order"))
    newest = (
        rows.withColumn("value", score_value(F.trim("score")))
        .where(F.col("value").isNotNull())
        .groupBy("run_id", "article_id")
        .agg(F.max_by("value", F.struct("scored_at", "score_row")).alias("after"))
    )
    before = F.lag("after").over(Window.partitionBy("article_id").orderBy("run_order"))
    scored = newest.join(runs, "run_id").select("run_id", "after", before.alias("before"))
    compared = F.col("before").isNotNull()
    changes = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored_articles"),
        F.count("before").alias("compared_articles"),
        F.avg("before").alias("mean_before"),
        F.avg(F.when(compared, F.col("after"))).alias("mean_after"),
        F.count_if((F.col("before") <= THRESHOLD) & (F.col("after") > THRESHOLD)).alias("turned_positive"),
        F.count_if((F.col("before") > THRESHOLD) & (F.col("after") <= THRESHOLD)).alias("turned_negative"),
    )
    counts = ["scored_articles", "compared_articles", "turned_positive", "turned_negative"]
    return (
        runs.join(changes, "run_id", "left")
        .fillna(0, counts)
        .select(
            "run_id",
            "run_order",
            "scored_articles",
            "compared_articles",
            "mean_before",
            "mean_after",
            "turned_positive",
            "turned_negative",
        )
    )
