"""Headline scores: validate exports, merge them into facts, audit what stays unscored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.operators.merge import merge_update
from inkwell.plans import ingest
from inkwell.session import scratch_dir
from inkwell.sources import scores as sc
from inkwell.operators.score_runs import run_changes
from inkwell.sources.tables import Tables, read_table
from inkwell.sources.warehouse import (
    ARTICLE_IDS,
    ARTICLE_TEXT,
    AUTHORS,
    FACTS,
    PARTITIONS,
    SUBJECT_OTHERS,
    SUBJECT_PEOPLE,
    Warehouse,
)

SCORE = "headline_sentiment_score"
UNSCORED = "unscored_facts"
RUN_SCORES = "run_scores"
UNUSABLE = "unusable_scores"


def read_score_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One valid score per article, with the number of valid export rows.

    Rejected export rows (no article id, or a score that is not a decimal in
    [0, 1]) are kept, with their reason, in a quarantine folder under the
    shared checkpoint folder; the job description reports how many there were.
    """
    valid, rejected = sc.split_exports(Tables(spark, folder).score_exports)
    quarantine = scratch_dir(spark, "score-rejects")
    rejected.write.mode("overwrite").parquet(quarantine)
    count = spark.read.parquet(quarantine).count()
    spark.sparkContext.setJobDescription(f"score exports: {count} rejected rows kept in {quarantine}")
    return sc.resolve_scores(valid)


def score_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each scoring run moved the scores of articles that an earlier run had scored."""
    return run_changes(read_table(spark, folder, "score_runs"))


def scores_by_fact(scores: DataFrame, article_ids: DataFrame) -> DataFrame:
    """Resolved scores keyed by fact_id; scores of unknown articles drop out."""
    return scores.join(article_ids.select("fact_id", "article_id"), "article_id").select(
        "fact_id", F.col("headline_score").cast("double").alias(SCORE)
    )


def apply_scores(warehouse: Warehouse, scores: DataFrame) -> None:
    """Add the score column to facts if absent and update matched facts only (see ``update_scores``)."""
    update_scores(warehouse, scores_by_fact(scores, warehouse.read(ARTICLE_IDS)))


def update_scores(warehouse: Warehouse, updates: DataFrame) -> None:
    """Put new scores (fact_id, headline_sentiment_score) into facts; other facts and columns stay.

    Only the publication years with a matched fact are written again, once, and
    they all change together. A second run with the same scores changes no value.
    """
    part = PARTITIONS[FACTS]
    with warehouse.together():
        warehouse.add_column(FACTS, SCORE, T.DoubleType())
        facts = warehouse.read(FACTS)
        years = [row[0] for row in facts.select("fact_id", part).join(updates, "fact_id").select(part).distinct().collect()]
        if years:
            touched = reduce(Column.__or__, [F.col(part).eqNullSafe(F.lit(year)) for year in years])
            merged = merge_update(facts.where(touched), updates, "fact_id", SCORE).drop("_matched")
            warehouse.replace_partitions(FACTS, merged, years)


def stored_scores(warehouse: Warehouse) -> DataFrame:
    """fact_id and headline score of every stored fact (null where never scored)."""
    facts = warehouse.read(FACTS)
    if SCORE not in facts.columns:
        facts = facts.withColumn(SCORE, F.lit(None).cast("double"))
    return facts.select("fact_id", F.col(SCORE).cast("double").alias(SCORE))


def unscored_facts(warehouse: Warehouse) -> DataFrame:
    """Facts without a headline score, with their article ids."""
    missing = stored_scores(warehouse).where(F.col(SCORE).isNull()).select("fact_id")
    return missing.join(warehouse.read(ARTICLE_IDS).select("fact_id", "article_id"), "fact_id")


def write_audit(warehouse: Warehouse) -> None:
    """Store the facts without a score as table ``unscored_facts``, in place of the last audit."""
    warehouse.overwrite(UNSCORED, unscored_facts(warehouse))


def load_facts(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse holding the facts and article ids of the landed pages (what a merge needs)."""
    t = Tables(spark, folder)
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse, tables=[FACTS, ARTICLE_IDS])
    return warehouse


def merge_headline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then merge the exported scores into facts; fact_id and score per fact."""
    warehouse = load_facts(spark, folder)
    apply_scores(warehouse, sc.read_score_exports(Tables(spark, folder).score_exports))
    write_audit(warehouse)
    return stored_scores(warehouse)


def merge_runs(warehouse: Warehouse, score_rows: DataFrame) -> DataFrame:
    """Merge the scores of repeated scoring runs; each article keeps its newest usable score.

    Table ``run_scores`` holds the score taken for each fact, with its run and
    time. Merging runs in any order, or again, ends in the same table. Facts
    whose score has changed are updated once; unusable scores are kept in
    ``unusable_scores``, facts without a score in ``unscored_facts``. Returns
    fact_id, headline_sentiment_score, run_id and scored_at of every fact.
    """
    rows = score_rows.select("score_row", "run_id", "scored_at", "article_id", "score").distinct()
    value = sc.score_value(F.trim("score"))
    with warehouse.together():
        unusable = rows.where(value.isNull())
        known = warehouse.read(UNUSABLE, unusable.schema).select("score_row")
        warehouse.append(UNUSABLE, unusable.join(known, "score_row", "left_anti"))
        new = (
            rows.where(value.isNotNull())
            .join(warehouse.read(ARTICLE_IDS), "article_id")
            .select("fact_id", value.alias(SCORE), "run_id", "scored_at", "score_row")
        )
        before = warehouse.read(RUN_SCORES, new.schema)
        newest = F.max_by(F.struct(SCORE, "run_id", "scored_at", "score_row"), F.struct("scored_at", "score_row"))
        warehouse.overwrite(RUN_SCORES, before.unionByName(new).groupBy("fact_id").agg(newest.alias("s")).select("fact_id", "s.*"))
        taken = warehouse.read(RUN_SCORES)
        update_scores(warehouse, taken.join(before, ["fact_id", "score_row"], "left_anti").select("fact_id", SCORE))
        write_audit(warehouse)
    return stored_scores(warehouse).join(taken.select("fact_id", "run_id", "scored_at"), "fact_id", "left")


def merge_score_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then merge all scoring runs into facts; the score, run and time taken for each fact."""
    return merge_runs(load_facts(spark, folder), read_table(spark, folder, "score_runs"))


def unscored_facts_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Facts left without a score after merging the exports into a fresh load."""
    warehouse = load_facts(spark, folder)
    apply_scores(warehouse, sc.read_score_exports(Tables(spark, folder).score_exports))
    write_audit(warehouse)
    return warehouse.read(UNSCORED)


class ScoredTables:
    """The warehouse tables reports read, with facts carrying their merged score.

    ``scores`` is the narrow (fact_id, headline_sentiment_score) view, one row
    per fact; reports that need nothing else use it, so the dimension matching
    of the full fact table is only planned for reports that use a dimension.
    """

    def __init__(self, builders: dict):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    @property
    def facts(self) -> DataFrame:
        return self._get("facts")

    @property
    def scores(self) -> DataFrame:
        return self._get("scores")

    @property
    def subject_others(self) -> DataFrame:
        return self._get("subject_others")

    @property
    def subject_people(self) -> DataFrame:
        return self._get("subject_people")

    @property
    def authors(self) -> DataFrame:
        return self._get("authors")

    @property
    def article_text(self) -> DataFrame:
        return self._get("article_text")

    @property
    def article_ids(self) -> DataFrame:
        return self._get("article_ids")


def scored_tables(spark: SparkSession, folder: str) -> ScoredTables:
    """Warehouse rows of the landed pages with the exported scores merged, without writing.

    Equal to the stored tables after a load and a first merge.
    """
    t = Tables(spark, folder)
    batch = ingest.prepare(t.search_pages, ingest.seed_tables(t))

    def updates() -> DataFrame:
        return scores_by_fact(sc.read_score_exports(t.score_exports), batch.tables[ARTICLE_IDS])

    return ScoredTables(
        {
            "facts": lambda: merge_update(batch.tables[FACTS], updates(), "fact_id", SCORE).drop("_matched"),
            "scores": lambda: merge_update(
                batch.tables[ARTICLE_IDS].select("fact_id"), updates(), "fact_id", SCORE
            ).drop("_matched"),
            "subject_others": lambda: batch.tables[SUBJECT_OTHERS],
            "subject_people": lambda: batch.tables[SUBJECT_PEOPLE],
            "authors": lambda: batch.tables[AUTHORS],
            "article_text": lambda: batch.article_text,
            "article_ids": lambda: batch.tables[ARTICLE_IDS],
        }
    )


def stored_tables(warehouse: Warehouse) -> ScoredTables:
    """The same inputs read from a loaded and merged warehouse."""

    def facts() -> DataFrame:
        stored = warehouse.read(FACTS)
        if SCORE not in stored.columns:
            stored = stored.withColumn(SCORE, F.lit(None).cast("double"))
        return stored

    return ScoredTables(
        {
            "facts": facts,
            "scores": lambda: facts().select("fact_id", F.col(SCORE).cast("double").alias(SCORE)),
            "subject_others": lambda: warehouse.read(SUBJECT_OTHERS),
            "subject_people": lambda: warehouse.read(SUBJECT_PEOPLE),
            "authors": lambda: warehouse.read(AUTHORS),
            "article_text": lambda: warehouse.read(ARTICLE_TEXT),
            "article_ids": lambda: warehouse.read(ARTICLE_IDS),
        }
    )
