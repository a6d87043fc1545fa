"""Scoring again the articles whose headline has changed since it was scored, and those never scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.model import HeadlineModel
from inkwell.plans import ingest, revisions, scoring, training
from inkwell.plans.scoring import SCORE
from inkwell.session import scratch_dir
from inkwell.sources import scores as sc
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import ARTICLE_IDS, ARTICLE_TEXT, Warehouse


def outdated_headlines(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """fact_id and headline of stored articles without a score of exactly this headline (null headlines never have one)."""
    valid, _ = sc.split_exports(exports)
    scored = valid.select("article_id", "headline").distinct().join(warehouse.read(ARTICLE_IDS), "article_id")
    known = scoring.stored_scores(warehouse).where(F.col(SCORE).isNotNull())
    current = scored.join(known, "fact_id", "left_semi").select("fact_id", "headline")
    return warehouse.read(ARTICLE_TEXT).select("fact_id", "headline").join(current, ["fact_id", "headline"], "left_anti")


def refresh_scores(warehouse: Warehouse, exports: DataFrame, model: HeadlineModel) -> DataFrame:
    """Bring the scores in facts up to the stored headlines; ``exports`` tells which headline each score was given for.

    Only outdated headlines are scored. Facts with a null headline end without
    a score. Returns fact_id, headline, headline_sentiment_score and rescored of every fact.
    """
    spark = exports.sparkSession
    stage = scratch_dir(spark, "rescored")
    outdated_headlines(warehouse, exports).write.parquet(f"{stage}/outdated")
    outdated = spark.read.parquet(f"{stage}/outdated")
    new = training.score_text(model, outdated, "headline", SCORE).select("fact_id", SCORE)
    none = outdated.where(F.col("headline").isNull()).select("fact_id", F.lit(None).cast("double").alias(SCORE))
    new.unionByName(none).write.parquet(f"{stage}/scores")
    updates = spark.read.parquet(f"{stage}/scores")
    with warehouse.together():
        scoring.update_scores(warehouse, updates)
        scoring.write_audit(warehouse)
    rescored = updates.select("fact_id", F.col(SCORE).isNotNull().alias("_rescored"))
    return (
        warehouse.read(ARTICLE_TEXT)
        .select("fact_id", "headline")
        .join(scoring.stored_scores(warehouse), "fact_id")
        .join(rescored, "fact_id", "left")
        .select("fact_id", "headline", SCORE, F.coalesce("_rescored", F.lit(False)).alias("rescored"))
    )


def refresh_outdated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load, merge the exported scores, apply late revisions, then score what has no score of its own headline."""
    t = Tables(spark, folder)
    seeds = ingest.seed_tables(t)
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    ingest.load(t.search_pages, seeds, warehouse)
    scoring.apply_scores(warehouse, sc.read_score_exports(t.score_exports))
    revisions.apply_revisions(t.search_pages, seeds, warehouse)
    return refresh_scores(warehouse, t.score_exports, training.trained_model(spark, folder).model)
