"""Bringing stored articles up to their latest landed copy, so that late corrections reach the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import quality
from inkwell.operators.articles import latest_articles
from inkwell.operators.warehouse import article_text_table
from inkwell.plans import ingest
from inkwell.plans.scoring import SCORE
from inkwell.session import scratch_dir
from inkwell.sources import search_pages as sp
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import ARTICLE_IDS, ARTICLE_TEXT, AUTHORS, FACTS, PARTITIONS, SUBJECT_OTHERS, SUBJECT_PEOPLE, Warehouse

REVISED = [FACTS, AUTHORS, SUBJECT_PEOPLE, SUBJECT_OTHERS, ARTICLE_TEXT]


def row_digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One digest of all rows of each fact_id, whatever their order."""
    text = F.to_json(F.struct(*columns))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), text)) for seed in (1, 2)]
    return rows.groupBy("fact_id").agg(F.struct(F.count(F.lit(1)), *hashes).alias("digest"))


def changed_facts(stored: dict[str, DataFrame], latest: dict[str, DataFrame]) -> DataFrame:
    """fact_id of every article with a row that was added, dropped or altered in any table."""
    changes = []
    for table, rows in latest.items():
        new = row_digests(rows, rows.columns).withColumnRenamed("digest", "new")
        both = row_digests(stored[table], rows.columns).join(new, "fact_id", "full")
        changes.append(both.where(~F.col("digest").eqNullSafe(F.col("new"))).select("fact_id"))
    return reduce(DataFrame.union, changes).distinct()


def apply_revisions(pages: DataFrame, seeds: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Replace the rows of each stored article by those of its latest copy in ``pages``.

    Fact ids and headline scores stay. Rows are checked before anything is
    written, and all tables change together. Articles without a change are not
    written differently, and without any change nothing is written. Returns
    fact_id, article_id, changed, latest_fetched_at, and word_count and headline
    as stored afterwards. Stored articles that ``pages`` lack stay as they are
    and have no row in the result.
    """
    spark = pages.sparkSession
    stage = scratch_dir(spark, "revisions")
    ids = warehouse.read(ARTICLE_IDS)
    latest_articles(sp.usable_documents(pages)).join(ids, "article_id").write.parquet(f"{stage}/articles")
    keyed = spark.read.parquet(f"{stage}/articles")
    built = ingest.build_tables(keyed, seeds)
    latest = {table: article_text_table(keyed) if table == ARTICLE_TEXT else built[table] for table in REVISED}
    fetched = keyed.select("fact_id")
    stored = {table: warehouse.read(table).join(fetched, "fact_id", "left_semi") for table in REVISED}
    changed_facts(stored, latest).write.parquet(f"{stage}/changed")
    changed = spark.read.parquet(f"{stage}/changed")

    if not changed.isEmpty():
        for table, rows in latest.items():
            rows.join(changed, "fact_id", "left_semi").write.parquet(f"{stage}/{table}")
        revised = {table: spark.read.parquet(f"{stage}/{table}") for table in REVISED}
        quality.gate_tables({table: rows for table, rows in revised.items() if table != ARTICLE_TEXT})
        with warehouse.together():
            for table, rows in revised.items():
                before = warehouse.read(table)
                if table == FACTS:
                    rows = rows.withColumn("publication_year", F.year("publication_date"))
                    if SCORE in before.columns:
                        rows = rows.join(before.select("fact_id", SCORE), "fact_id")
                kept = before.join(changed, "fact_id", "left_anti")
                warehouse.overwrite(table, kept.unionByName(rows), PARTITIONS.get(table), "fact_id")

    texts = warehouse.read(ARTICLE_TEXT).select("fact_id", "headline")
    return (
        keyed.select("fact_id", "article_id", F.col("seen.fetched_at").alias("latest_fetched_at"))
        .join(changed.withColumn("changed", F.lit(True)), "fact_id", "left")
        .join(warehouse.read(FACTS).select("fact_id", "word_count"), "fact_id")
        .join(texts, "fact_id")
        .select("fact_id", "article_id", F.coalesce("changed", F.lit(False)).alias("changed"), "latest_fetched_at", "word_count", "headline")
    )


def apply_article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed pages, then bring every article up to its latest copy; one row per fact."""
    t = Tables(spark, folder)
    seeds = ingest.seed_tables(t)
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    ingest.load(t.search_pages, seeds, warehouse)
    return apply_revisions(t.search_pages, seeds, warehouse)
