"""The warehouse as tables that SQL reads by name: empty ones to load into, and one flat table for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import full_name
from inkwell.operators.reports import state_mentions
from inkwell.operators.warehouse import LABEL_FIELDS
from inkwell.plans import ingest
from inkwell.plans.scoring import ScoredTables, apply_scores, stored_tables
from inkwell.session import scratch_dir
from inkwell.sources import scores as sc
from inkwell.sources.catalog import create_table, publish
from inkwell.sources.dimensions import SEEDS, keyword_kinds
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import PARTITIONS, SCHEMAS, Warehouse, declared_schema

FLAT_ARTICLES = "flat_articles"
NAME_PARTS = ["first_name", "middle", "last_name", "qualifier"]


def create_tables(spark: SparkSession, seeds: dict[str, DataFrame], root: str) -> list[str]:
    """Create the five keyed tables, empty, and the four dimensions, filled; their files lie under ``root``.

    Tables that have one of the names are replaced. Returns the names.
    """
    for table in SCHEMAS:
        create_table(spark, table, declared_schema(table), f"{root}/{table}", PARTITIONS.get(table))
    names = list(SCHEMAS)
    for dimension, _, id_column, name_column, table in SEEDS:
        rows = seeds[dimension].select(F.col(id_column).cast("int").alias(id_column), name_column).distinct()
        publish(rows, table, f"{root}/{table}")
        names.append(table)
    publish(keyword_kinds(spark), "dim_subject_ids", f"{root}/dim_subject_ids")
    return [*names, "dim_subject_ids"]


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """table_name, column_name, data_type and rows; columns that only partition a table are left out."""
    parts = []
    for name in names:
        table = spark.table(name)
        given = {column for column, *_ in SCHEMAS[name]} if name in SCHEMAS else set(table.columns)
        columns = [F.struct(F.lit(f.name), F.lit(f.dataType.simpleString())) for f in table.schema if f.name in given]
        counted = table.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)).alias("column_name", "data_type"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the nine warehouse tables by name and describe them as SQL sees them."""
    seeds = ingest.seed_tables(Tables(spark, folder))
    return describe_tables(spark, create_tables(spark, seeds, scratch_dir(spark, "catalog")))


def flat_articles(stored: ScoredTables, authors: DataFrame, seeds: dict[str, DataFrame], regions: DataFrame) -> DataFrame:
    """One row per fact with its headline, dimension names, score, and lists of authors, people and states.

    Lists are made per article before they are joined, so no row is repeated.
    """
    facts = stored.facts.select(
        "fact_id", "publication_date", "word_count", *[f"{dimension}_id" for dimension in LABEL_FIELDS], "headline_sentiment_score"
    )
    for dimension, _, id_column, name_column, _ in SEEDS:
        names = seeds[dimension].select(F.col(id_column).cast("int").alias(f"{dimension}_id"), name_column)
        facts = facts.join(names, f"{dimension}_id", "left")

    def names_of(rows: DataFrame, name: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("table_id", full_name(*map(F.col, NAME_PARTS)).alias("name"))))
        return rows.groupBy("fact_id").agg(ordered["name"].alias(name))

    states = state_mentions(stored.subject_others, regions).groupBy("fact_id").agg(F.sort_array(F.collect_set("state")).alias("states"))
    lists = {"authors": names_of(authors, "authors"), "people": names_of(stored.subject_people, "people"), "states": states}
    flat = facts.join(stored.article_text.select("fact_id", "headline"), "fact_id", "left")
    for rows in lists.values():
        flat = flat.join(rows, "fact_id", "left")
    return flat.select(
        "fact_id",
        "headline",
        "publication_date",
        "word_count",
        *LABEL_FIELDS,
        "headline_sentiment_score",
        *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in lists],
    )


def publish_flat_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Load and score the landed pages, then publish them as one flat table that SQL reads by name."""
    t = Tables(spark, folder)
    root = scratch_dir(spark, "publish")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    apply_scores(warehouse, sc.read_score_exports(t.score_exports))
    flat = flat_articles(stored_tables(warehouse), warehouse.read("authors"), ingest.seed_tables(t), t.regions)
    return publish(flat, FLAT_ARTICLES, f"{root}/{FLAT_ARTICLES}")
