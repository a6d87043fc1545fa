"""Deleting articles from the stored tables, all tables at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.plans import ingest
from inkwell.plans.landing import search_hits
from inkwell.session import scratch_dir
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import ARTICLE_IDS, ARTICLE_TEXT, LOAD_ORDER, PARTITIONS, Warehouse


def keep_articles(warehouse: Warehouse, articles: DataFrame) -> DataFrame:
    """Delete every article that ``articles`` (article_id) lacks from all six tables.

    Other rows stay as they are, with their ids. A run that stops deletes
    nothing, and a second run finds nothing to delete; tables without a row to
    delete aren't written. Returns table_name, rows_before, rows_deleted and rows_after.
    """
    path = scratch_dir(warehouse.spark, "kept-articles")
    ids = warehouse.read(ARTICLE_IDS)
    ids.join(articles.select("article_id"), "article_id", "left_semi").select("fact_id").write.parquet(path)
    kept = warehouse.spark.read.parquet(path)
    tables = [*LOAD_ORDER, ARTICLE_TEXT]
    before = {table: warehouse.read(table) for table in tables}
    with warehouse.together():
        for table, rows in before.items():
            if not rows.join(kept, "fact_id", "left_anti").isEmpty():
                partition = PARTITIONS.get(table)
                warehouse.overwrite(table, rows.join(kept, "fact_id", "left_semi"), partition, "fact_id" if partition else None)
    counts = []
    for table in tables:
        old, new = (rows.select(F.lit(is_new).alias("new")) for is_new, rows in ((0, before[table]), (1, warehouse.read(table))))
        after, total = F.count_if(F.col("new") == 1), F.count_if(F.col("new") == 0)
        counts.append(old.union(new).agg(F.lit(table).alias("table_name"), total.alias("rows_before"), (total - after).alias("rows_deleted"), after.alias("rows_after")))
    return reduce(DataFrame.unionByName, counts)


def purge_out_of_scope_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed pages, then keep only house articles since 2000 about a searched state."""
    t = Tables(spark, folder)
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    return keep_articles(warehouse, search_hits(t.search_pages, t.regions))
