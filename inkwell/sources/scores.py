"""Exported headline scores: validation into one score per article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def score_value(text):
    """The score as DOUBLE when the text is a finite decimal number in [0, 1], else null."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when((value >= 0) & (value <= 1), value)


def split_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``headline_score``, rejected rows with a ``reason``)."""
    scored = exports.withColumn("headline_score", score_value(F.col("score")))
    valid = scored.where(F.col("headline_score").isNotNull() & F.col("article_id").isNotNull())
    reason = F.when(F.col("article_id").isNull(), F.lit("no_article_id")).otherwise(F.lit("invalid_score"))
    rejected = (
        scored.where(F.col("headline_score").isNull() | F.col("article_id").isNull())
        .drop("headline_score")
        .withColumn("reason", reason)
    )
    return valid, rejected


def resolve_scores(valid: DataFrame) -> DataFrame:
    """One row per article: headline_score and exports (valid rows).

    Repeats of the same value are one score; an article with two different
    valid scores makes the job fail (``raise_error`` inside the plan, so no
    output is produced).
    """
    per_article = valid.groupBy("article_id").agg(
        F.min("headline_score").alias("_lo"),
        F.max("headline_score").alias("_hi"),
        F.count(F.lit(1)).alias("exports"),
    )
    conflict = F.raise_error(F.concat(F.lit("conflicting scores for article "), F.col("article_id")))
    return per_article.select(
        "article_id",
        F.when(F.col("_lo") != F.col("_hi"), conflict).otherwise(F.col("_lo")).cast("double").alias("headline_score"),
        "exports",
    )


def read_score_exports(exports: DataFrame) -> DataFrame:
    """One resolved score per article from export rows (invalid rows dropped)."""
    valid, _ = split_exports(exports)
    return resolve_scores(valid)


EXPORT_ROW = "struct<article_id: string, headline: string, score: string>"


def read_score_store(spark, path: str, whole_files: bool = False) -> DataFrame:
    """Exported scores as rows (export_row, article_id, headline, score).

    Reads JSON lines (one export row per line, the layout the scoring job
    writes), or with ``whole_files`` files that each hold one object mapping a
    row index to a one-element list of export rows (element 0 is taken).
    """
    if not whole_files:
        return spark.read.schema("export_row bigint, article_id string, headline string, score string").json(path)
    raw = spark.read.text(path, wholetext=True)
    entries = raw.select(F.explode(F.from_json("value", f"map<string, array<{EXPORT_ROW}>>")).alias("k", "v"))
    first = F.get(F.col("v"), 0)
    return entries.select(
        F.col("k").try_cast("bigint").alias("export_row"),
        first["article_id"].alias("article_id"),
        first["headline"].alias("headline"),
        first["score"].alias("score"),
    )
