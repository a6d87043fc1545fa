"""Deleting articles from all stored tables."""

from inkwell.plans import ingest, landing, purging
from inkwell.session import scratch_dir
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import ARTICLE_IDS, ARTICLE_TEXT, FACTS, LOAD_ORDER, Warehouse
from tests.conftest import data_dir


def test_only_articles_in_scope_stay(spark):
    t = Tables(spark, data_dir("sf0.001"))
    warehouse = Warehouse(spark, scratch_dir(spark, "purged"))
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    tables = [*LOAD_ORDER, ARTICLE_TEXT]
    before = {table: {r.fact_id: r for r in warehouse.read(table).collect()} for table in tables}
    sizes = {table: warehouse.read(table).count() for table in tables}
    hits = landing.search_hits(t.search_pages, t.regions)
    in_scope = {r.article_id for r in hits.collect()}

    counts = {r.table_name: r for r in purging.keep_articles(warehouse, hits).collect()}
    facts = {r.fact_id for r in before[ARTICLE_IDS].values() if r.article_id in in_scope}
    assert 0 < len(facts) < len(before[FACTS])
    for table in tables:
        rows = warehouse.read(table).collect()
        assert {r.fact_id for r in rows} == facts & set(before[table])
        assert counts[table][1:] == (sizes[table], sizes[table] - len(rows), len(rows))
        assert all(r == before[table][r.fact_id] for r in rows if table in (ARTICLE_IDS, FACTS, ARTICLE_TEXT))
    assert not any(r.rows_deleted for r in purging.keep_articles(warehouse, hits).collect())

    emptied = purging.keep_articles(warehouse, hits.limit(0)).collect()
    assert all(r.rows_after == 0 for r in emptied) and warehouse.exists(FACTS)
