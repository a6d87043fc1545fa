"""Landed-page parsing, first-seen articles and the warehouse tables, on made-up pages."""

from decimal import Decimal

import pytest

from inkwell.operators.articles import extract_articles, keyed_articles
from inkwell.operators.warehouse import authors_table, fact_rows, subject_others_table, subject_people_table
from inkwell.plans import ingest
from inkwell.sources import search_pages as sp
from tests.pages import article, body, page, pages_df


def test_reject_reasons(spark):
    rows = [
        page(1, [article("a")]),
        page(2, raw='{"fault": {"faultstring": "rate limit"}}', status=429),
        page(3, raw='{"response": {"docs": [{"_id": "x'),
        page(4, raw='{"response": {"meta": {"hits": 0}}}'),
        page(5, raw='{"response": {"docs": {"_id": "x"}}}'),
        page(3, raw='{"response": {"docs": [{"_id": "x'),
    ]
    got = {r.page_id: r.reason for r in sp.rejected_fetches(pages_df(spark, rows)).collect()}
    assert got == {2: "http_status", 3: "invalid_json", 4: "no_docs", 5: "no_docs"}


def test_read_search_pages_rejects_bad_ids_and_repeats(spark):
    docs = [article("a"), {"_id": None}, {"_id": "no-slash"}, {"_id": "arc://article/"}, article("b", headline={"main": " Hi "})]
    rows = [page(1, docs), page(1, docs), page(2, [article("a")], state="UTAH")]
    got = sorted((r.page_id, r.position, r.article_id, r.headline) for r in sp.read_search_pages(pages_df(spark, rows)).collect())
    assert got == [(1, 0, "a", None), (1, 4, "b", " Hi "), (2, 0, "a", None)]


def test_first_seen_and_dense_ids(spark):
    rows = [
        page(10, [article("late"), article("x")], hour=5),
        page(11, [article("first"), article("x", word_count=1)], hour=1),
        page(11, [article("first"), article("x", word_count=1)], hour=1),
        page(12, [article("first")], hour=1, state="UTAH"),
    ]
    got = sorted(tuple(r) for r in extract_articles(sp.usable_documents(pages_df(spark, rows))).collect())
    assert got == [(1000, "first", 11, 0, 2), (1001, "x", 11, 1, 2), (1002, "late", 10, 0, 1)]


def test_print_keys_presence_and_counts(spark):
    docs = [
        article("both", print_page="25A", print_section="B", keywords=[], byline={"person": []}),
        article("page_only", print_page="7"),
        article("nulls", print_page=None, print_section=None, keywords=[{"name": "creative_works", "value": "Z"}]),
    ]
    keyed = keyed_articles(sp.usable_documents(pages_df(spark, [page(1, docs)])))
    got = {r.fact_id: r for r in fact_rows(keyed).collect()}
    assert (got[1000].in_print, got[1000].print_page, got[1000].print_section) == (True, 25.0, "B")
    assert (got[1000].total_keywords, got[1000].total_authors) == (0, 0)
    assert (got[1001].in_print, got[1001].print_page, got[1001].print_section) == (False, None, None)
    assert (got[1002].in_print, got[1002].print_page, got[1002].total_keywords, got[1002].total_authors) == (True, None, 1, None)


def test_children_numbered_by_rank_then_position(spark):
    keywords = [
        {"name": "glocations", "value": "Ohio ", "rank": 9, "major": "Y"},
        {"name": "persons", "value": "Stone, Ada B. Jr.", "rank": 5, "major": "N"},
        {"name": "subject", "value": "subject", "rank": 2, "major": None},
        {"name": "organizations", "value": "Acme", "rank": None},
        {"name": "creative_works", "value": "Book", "rank": 1},
        {"name": "persons", "value": "Solo", "rank": 2},
    ]
    persons = [{"firstname": "Émile", "lastname": "Zola", "rank": 2, "role": "reported"}, {"firstname": "ada", "rank": 1}]
    keyed = keyed_articles(sp.usable_documents(pages_df(spark, [page(1, [article("a", keywords=keywords, byline={"person": persons})])])))
    others = [(r.table_id, r.subject_id, r.subject_rank, r.major_subject, r.subject) for r in subject_others_table(keyed).orderBy("table_id").collect()]
    assert others == [
        (Decimal("1000.001"), 4, 2, False, "SUBJECT"),
        (Decimal("1000.002"), 3, 9, True, "OHIO "),
        (Decimal("1000.003"), 2, None, False, "ACME"),
    ]
    people = [(r.table_id, r.first_name, r.middle, r.last_name, r.qualifier) for r in subject_people_table(keyed).orderBy("table_id").collect()]
    assert people == [(Decimal("1000.001"), "SOLO", None, "SOLO", None), (Decimal("1000.002"), "ADA", "B", "STONE", "JR")]
    authors = [(r.table_id, r.first_name, r.last_name, r.role_rank) for r in authors_table(keyed).orderBy("table_id").collect()]
    assert authors == [(Decimal("1000.001"), "ADA", None, 1), (Decimal("1000.002"), "ÉMILE", "ZOLA", 2)]


def test_large_fact_ids_keep_distinct_child_keys(spark):
    keywords = [{"name": "subject", "value": f"s{i}", "rank": i} for i in range(30)]
    rows = pages_df(spark, [page(1, [article("a", keywords=keywords)])])
    keyed = keyed_articles(sp.usable_documents(rows), start=20000)
    keys = [r.table_id for r in subject_others_table(keyed).collect()]
    assert len(set(keys)) == 30 and min(keys) == Decimal("20000.001") and max(keys) == Decimal("20000.030")


def test_escaped_and_raw_unicode_parse_alike(spark):
    raw = '{"response": {"docs": [{"_id": "x/1", "headline": {"main": "caf\\u00e9"}}, {"_id": "x/2", "headline": {"main": "café"}}]}}'
    got = sorted(r.headline for r in sp.read_search_pages(pages_df(spark, [page(1, raw=raw)])).collect())
    assert got == ["café", "café"]
    assert body([]) is not None


def test_more_than_999_children_fails(spark):
    keywords = [{"name": "subject", "value": f"s{i}", "rank": i} for i in range(1000)]
    keyed = keyed_articles(sp.usable_documents(pages_df(spark, [page(1, [article("a", keywords=keywords)])])))
    with pytest.raises(Exception, match="more than 999"):
        subject_others_table(keyed).collect()


def test_failed_gate_writes_nothing(spark, monkeypatch):
    from inkwell.operators.quality import QualityGateError
    from inkwell.plans import ingest
    from inkwell.session import scratch_dir
    from inkwell.sources.warehouse import Warehouse

    rows = pages_df(spark, [page(1, [article("a"), article("b")]), page(2, raw="not json")])
    seeds = {
        "article_type": spark.createDataFrame([(1, "Story")], "article_type_id int, article_type string"),
        "news_desk": spark.createDataFrame([(1, "Desk")], "news_desk_id int, news_desk string"),
        "section_name": spark.createDataFrame([(1, "Section")], "section_name_id int, section_name string"),
    }
    real_prepare = ingest.prepare

    def duplicated_ids(*args, **kwargs):
        batch = real_prepare(*args, **kwargs)
        tables = dict(batch.tables.items())
        tables["article_ids"] = tables["article_ids"].unionByName(tables["article_ids"])
        return ingest.Batch(batch.keyed, tables, batch.article_text)

    monkeypatch.setattr(ingest, "prepare", duplicated_ids)
    warehouse = Warehouse(spark, scratch_dir(spark, "test-gate"))
    with pytest.raises(QualityGateError, match="article_ids"):
        ingest.load(rows, seeds, warehouse)
    assert not any(warehouse.exists(t) for t in ["facts", "authors", "subject_people", "subject_others", "article_ids", "article_text", "quarantine"])


@pytest.mark.parametrize(
    ("raw", "reason"),
    [
        ("", "invalid_json"),
        ("  ", "invalid_json"),
        ('{"response": {"docs": []}} tail', "invalid_json"),
        ("{'response': {'docs': []}}", "invalid_json"),
        ('{"response": {"docs": ["a\nb"]}}', "invalid_json"),
        ('{"response": {"docs": []}}], [1', "invalid_json"),
        ('{"response": {"docs": [], "docs": []}, "a": 1, "a": 2}', None),
        ("null", "no_docs"),
        ("7", "no_docs"),
        ('"text"', "no_docs"),
        ('{"response": "x"}', "no_docs"),
        ('{"response": []}', "no_docs"),
        ('{"response": {"docs": "[]"}}', "no_docs"),
        ('{"response": "{\\"docs\\": []}"}', "no_docs"),
        ('{"response": {"docs": [], "meta": "n/a"}}', None),
        ('{"response": {"docs": [], "meta": []}}', None),
    ],
)
def test_each_level_of_a_body_is_judged_by_itself(spark, raw, reason):
    rows = sp.classify_fetches(pages_df(spark, [page(1, raw=raw)])).collect()
    assert [r.reason for r in rows] == [reason]


def test_each_document_is_parsed_once(spark, capsys):
    pages = pages_df(spark, [page(1, [article("a1")])])
    sp.document_occurrences(pages).explain()
    assert capsys.readouterr().out.count("jsonObjectKeys") == 1
    sp.rejected_rows(pages).explain()
    assert capsys.readouterr().out.count("from_json") == 2  # the body, and each document


def test_documents_survive_an_odd_meta(spark):
    raw = body([article("a1")]).replace('"meta": {', '"meta": "n/a", "other": {')
    assert [r.article_id for r in sp.read_search_pages(pages_df(spark, [page(1, raw=raw)])).collect()] == ["a1"]


def test_a_stopped_load_gives_no_article_the_facts_of_another(spark):
    from inkwell.plans import ingest
    from inkwell.session import scratch_dir
    from inkwell.sources.tables import Tables
    from inkwell.sources.warehouse import ARTICLE_IDS, FACTS, Warehouse
    from tests.conftest import data_dir

    seeds = ingest.seed_tables(Tables(spark, data_dir("sf0.001")))
    warehouse = Warehouse(spark, scratch_dir(spark, "stopped"))
    old = pages_df(spark, [page(1, [article("old", word_count=11)])])
    ingest.write(ingest.prepare(old, seeds, warehouse), warehouse, [FACTS])  # stops before article_ids
    ingest.load(pages_df(spark, [page(2, [article("new", word_count=22)])]), seeds, warehouse)
    joined = warehouse.read(ARTICLE_IDS).join(warehouse.read(FACTS), "fact_id").collect()
    assert [(r.article_id, r.word_count) for r in joined] == [("new", 22)]
    assert warehouse.read(FACTS).count() == 1


def test_overwriting_a_table_leaves_no_old_partition(spark):
    from inkwell.session import scratch_dir
    from inkwell.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, scratch_dir(spark, "overwrite"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2001, 2002):
            warehouse.overwrite("t", spark.createDataFrame([(1, year)], "k int, year int"), "year")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.year for r in warehouse.read("t").collect()] == [2002]
