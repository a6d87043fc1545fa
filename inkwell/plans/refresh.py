"""Whole jobs: sentiment training and merge, reporting, and the end-to-end refresh.

Each job is one Spark application over a warehouse folder; intermediate
hand-overs (training CSV, model, score export) are written under the same
root, so any step can be rerun on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.plans import ingest, training
from inkwell.plans.loading import load_dimensions
from inkwell.plans.reporting import all_reports, report_rows, write_reports
from inkwell.plans.scoring import apply_scores, stored_scores, stored_tables, unscored_facts
from inkwell.session import scratch_dir
from inkwell.sources import scores as sc
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import ARTICLE_TEXT, Warehouse

EXPORT_SCHEMA = "article_id string, headline string, score string"


def sentiment_job(spark: SparkSession, folder: str, warehouse: Warehouse, root: str) -> DataFrame:
    """Weak labels, balanced sample, split, train, score stored headlines, merge into facts.

    Writes ``root/training_set`` (CSV), ``root/model`` and ``root/scores``
    (JSON lines with the score as text), then merges the exported scores into
    the warehouse facts and writes the audit of unscored facts.
    """
    sample = training.training_sample(training.labelled_corpus(spark, folder))
    training.write_training_csv(sample.select("line_no", "headline_text", "lexicon_score", "label"), f"{root}/training_set")
    trained = training.train(training.read_training_csv(spark, f"{root}/training_set"))
    trained.model.save(f"{root}/model")
    heads = warehouse.read(ARTICLE_TEXT).select("article_id", "headline")
    scored = training.score_text(trained.model, heads, "headline")
    training.export_scores(scored, f"{root}/scores")
    exported = spark.read.schema(EXPORT_SCHEMA).json(f"{root}/scores")
    apply_scores(warehouse, sc.read_score_exports(exported))
    unscored_facts(warehouse).write.mode("overwrite").parquet(f"{root}/unscored_facts")
    return stored_scores(warehouse)


def train_and_score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed pages, then run the sentiment job; fact_id and merged score per fact."""
    root = scratch_dir(spark, "sentiment")
    t = Tables(spark, folder)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    return sentiment_job(spark, folder, warehouse, root)


def reporting_job(warehouse: Warehouse, regions: DataFrame, desks: DataFrame, path: str) -> DataFrame:
    """Write every sentiment report under ``path``; returns them as one long table."""
    reports = all_reports(stored_tables(warehouse), regions, desks)
    write_reports(reports, path)
    spark = warehouse.spark
    written = {name: spark.read.parquet(f"{path}/{name}") for name in reports}
    return report_rows(written)


def sentiment_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load, merge the exported scores, and produce all reports in one run."""
    root = scratch_dir(spark, "reports")
    t = Tables(spark, folder)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    apply_scores(warehouse, sc.read_score_exports(t.score_exports))
    return reporting_job(warehouse, t.regions, t.news_desks, f"{root}/out")


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Create dimensions, ingest, label, train, score, merge and report over the landed data."""
    root = scratch_dir(spark, "refresh")
    t = Tables(spark, folder)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    load_dimensions(spark, folder, warehouse)
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    sentiment_job(spark, folder, warehouse, root)
    return reporting_job(warehouse, t.regions, t.news_desks, f"{root}/reports")

