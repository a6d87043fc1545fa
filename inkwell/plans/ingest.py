"""Ingest job: landed search pages -> five keyed, checked warehouse tables.

Order of work: parse pages with a fixed schema (map-side), set aside unusable
fetches and documents in a quarantine table, keep the first-seen copy of each
article not yet stored, give new articles fact ids after the stored maximum,
store those keyed articles once, derive the tables from them, run the
quality gate, and only then write, ``article_ids`` last. All tables change
together, so a load that stops leaves none of its rows behind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators import quality
from inkwell.operators.articles import FIRST_FACT_ID, RUN_KEY, SEEN_KEY, assign_fact_ids, first_seen_articles
from inkwell.operators.warehouse import (
    article_ids_table,
    article_text_table,
    authors_table,
    facts_table,
    subject_others_table,
    subject_people_table,
)
from inkwell.sources import search_pages as sp
from inkwell.sources.warehouse import (
    ARTICLE_IDS,
    ARTICLE_TEXT,
    AUTHORS,
    FACTS,
    KEYS,
    LOAD_ORDER,
    PARTITIONS,
    SUBJECT_OTHERS,
    SUBJECT_PEOPLE,
    Warehouse,
    conform,
)

QUARANTINE = "quarantine"


class LazyTables(dict):
    """Table name -> rows, each built on first access (a query needing one table builds one)."""

    def __init__(self, builders: dict):
        super().__init__()
        self._builders = builders

    def __missing__(self, table: str) -> DataFrame:
        rows = self._builders[table]()
        self[table] = rows
        return rows

    def __iter__(self):
        return iter(self._builders)

    def __len__(self):
        return len(self._builders)

    def keys(self):
        return list(self._builders)

    def items(self):
        return [(t, self[t]) for t in self._builders]

    def values(self):
        return [self[t] for t in self._builders]


@dataclass
class Batch:
    """The rows of one load, before writing."""

    keyed: DataFrame
    tables: dict[str, DataFrame]
    article_text: DataFrame


def seed_tables(tables) -> dict[str, DataFrame]:
    """Seed tables by dimension, from a ``Tables``-like object."""
    return {
        "article_type": tables.article_types,
        "news_desk": tables.news_desks,
        "section_name": tables.section_names,
    }


def build_tables(keyed: DataFrame, seeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five keyed tables of a batch, in their declared schemas (built when first used)."""
    return LazyTables(
        {
            FACTS: lambda: conform(facts_table(keyed, seeds), FACTS),
            AUTHORS: lambda: conform(authors_table(keyed), AUTHORS),
            SUBJECT_PEOPLE: lambda: conform(subject_people_table(keyed), SUBJECT_PEOPLE),
            SUBJECT_OTHERS: lambda: conform(subject_others_table(keyed), SUBJECT_OTHERS),
            ARTICLE_IDS: lambda: conform(article_ids_table(keyed), ARTICLE_IDS),
        }
    )


def next_fact_id(warehouse: Warehouse | None) -> int:
    """One past the largest stored fact id (from article_ids), or 1000 for an empty warehouse."""
    if warehouse is None or not warehouse.exists(ARTICLE_IDS):
        return FIRST_FACT_ID
    top = warehouse.read(ARTICLE_IDS).agg(F.max("fact_id")).first()[0]
    return FIRST_FACT_ID if top is None else int(top) + 1


def prepare(
    pages: DataFrame,
    seeds: dict[str, DataFrame],
    warehouse: Warehouse | None = None,
    occurrences: DataFrame | None = None,
    order: Sequence[str] = SEEN_KEY,
) -> Batch:
    """Key the new articles of ``pages`` and derive the warehouse rows (nothing is written).

    Articles already in ``warehouse.article_ids`` are skipped entirely; new
    ones get ids after the stored maximum, in first-seen order. ``occurrences``
    may pass already parsed documents (``document_occurrences`` of ``pages``);
    ``order`` names the columns that tell which copy of an article was seen first.
    """
    if occurrences is None:
        occurrences = sp.document_occurrences(pages)
    documents = occurrences.where(F.col("article_id").isNotNull())
    articles = first_seen_articles(documents, order)
    if warehouse is not None and warehouse.exists(ARTICLE_IDS):
        stored = warehouse.read(ARTICLE_IDS).select("article_id")
        articles = articles.join(stored, "article_id", "left_anti")
    keyed = assign_fact_ids(articles, next_fact_id(warehouse))
    return Batch(keyed=keyed, tables=build_tables(keyed, seeds), article_text=article_text_table(keyed))


def check(batch: Batch) -> DataFrame:
    """Profile every table of a batch in one job; raises ``QualityGateError`` if any table fails."""
    return quality.gate_tables(batch.tables)


def _new_rows(warehouse: Warehouse, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not stored yet (makes every append safe to repeat)."""
    if not warehouse.exists(table):
        return rows
    stored = warehouse.read(table).select(key)
    return rows.join(stored, key, "left_anti")


def write(batch: Batch, warehouse: Warehouse, tables: list[str] | None = None) -> None:
    """Append the batch, skipping keys already stored; article_ids goes last."""
    for table in [t for t in LOAD_ORDER if tables is None or t in tables]:
        key = KEYS[table][0]
        rows = batch.tables[table]
        if table == FACTS:
            rows = rows.withColumn("publication_year", F.year("publication_date"))
        if table == ARTICLE_IDS:
            warehouse.append(ARTICLE_TEXT, _new_rows(warehouse, ARTICLE_TEXT, batch.article_text, "article_id"))
        warehouse.append(table, _new_rows(warehouse, table, rows, key), cluster_key=key)


def write_quarantine(pages: DataFrame, warehouse: Warehouse) -> None:
    """Append rejected fetches and documents not yet quarantined."""
    rows = sp.rejected_rows(pages).withColumn("_k", F.struct("page_id", "position"))
    if warehouse.exists(QUARANTINE):
        stored = warehouse.read(QUARANTINE).select(F.struct("page_id", "position").alias("_k"))
        rows = rows.join(stored, "_k", "left_anti")
    warehouse.append(QUARANTINE, rows.drop("_k"))


def summary(warehouse: Warehouse) -> DataFrame:
    """Rows and distinct keys of each stored table."""
    out = None
    for table in [ARTICLE_IDS, FACTS, AUTHORS, SUBJECT_PEOPLE, SUBJECT_OTHERS]:
        key = KEYS[table][0]
        df = warehouse.read_declared(table).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def unfinished_tables(warehouse: Warehouse) -> list[str]:
    """Tables holding rows of articles missing from article_ids (a load that stopped early)."""
    ids = warehouse.read_declared(ARTICLE_IDS).select("fact_id")
    stopped = []
    for table in [FACTS, AUTHORS, SUBJECT_PEOPLE, SUBJECT_OTHERS, ARTICLE_TEXT]:
        if warehouse.exists(table):
            orphans = warehouse.read(table).select("fact_id").join(ids, "fact_id", "left_anti")
            if not orphans.isEmpty():
                stopped.append(table)
    return stopped


def clear_unfinished(warehouse: Warehouse) -> list[str]:
    """Take out rows whose fact_id isn't in article_ids, left by a job that wrote table after table and stopped.

    Their ids are free again, and another article may get them. Returns the tables concerned.
    """
    stopped = unfinished_tables(warehouse)
    ids = warehouse.read_declared(ARTICLE_IDS).select("fact_id")
    with warehouse.together():
        for table in stopped:
            warehouse.overwrite(table, warehouse.read(table).join(ids, "fact_id", "left_semi"), PARTITIONS.get(table))
    return stopped


def load(
    pages: DataFrame, seeds: dict[str, DataFrame], warehouse: Warehouse, tables: list[str] | None = None
) -> DataFrame:
    """Whole load into ``warehouse``; returns rows and distinct keys per stored table.

    ``tables`` limits the load to some of the five tables (article_ids is
    still written last); by default all five and the article texts are loaded.
    """
    clear_unfinished(warehouse)
    store(prepare(pages, seeds, warehouse), warehouse, lambda: write_quarantine(pages, warehouse), tables)
    return summary(warehouse)


def load_runs(pages: DataFrame, seeds: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Load several crawl runs at once, with the rows and ids that loading them by ascending crawl_id would give.

    Returns article_id, fact_id and crawl_id of the articles that were new.
    """
    clear_unfinished(warehouse)
    batch = prepare(pages, seeds, warehouse, order=RUN_KEY)
    store(batch, warehouse, lambda: write_quarantine(pages, warehouse))
    new = batch.keyed.select("article_id", F.col("first_crawl_id").alias("crawl_id"))
    return warehouse.read(ARTICLE_IDS).join(new, "article_id").select("article_id", "fact_id", "crawl_id")


def store(batch: Batch, warehouse: Warehouse, set_aside: Callable[[], None], tables: list[str] | None = None) -> None:
    """Check a batch, then write it together with what ``set_aside`` writes.

    The five tables are persisted (memory, spilling to disk; lost blocks are
    recomputed from the stored articles) between the gate and the
    writes, and released when the load ends.
    """
    names = [t for t in batch.tables if tables is None or t in tables]
    kept = {name: batch.tables[name].persist(StorageLevel.MEMORY_AND_DISK) for name in names}
    try:
        batch = Batch(batch.keyed, kept, batch.article_text)
        check(batch)
        with warehouse.together():
            set_aside()
            write(batch, warehouse, names)
    finally:
        for rows in kept.values():
            rows.unpersist()
