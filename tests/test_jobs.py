"""Whole jobs on the smallest landed tables: reruns, merges, round trips, estimates."""

import math
import os
from collections import Counter
from glob import glob

import pytest
from pyspark.sql import functions as F

from inkwell.operators.reports import people_names
from inkwell.plans import ingest, landing, reporting, scoring
from inkwell.plans.scoring import apply_scores, stored_scores
from inkwell.session import scratch_dir
from inkwell.sources import scores as sc
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import ARTICLE_IDS, FACTS, Warehouse
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SMALL)


def collect_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_updates_only_matched_and_is_repeatable(spark, folder):
    t = Tables(spark, folder)
    warehouse = Warehouse(spark, scratch_dir(spark, "test-merge"))
    ingest.load(t.search_pages, ingest.seed_tables(t), warehouse)
    scores = sc.read_score_exports(t.score_exports)
    apply_scores(warehouse, scores)
    once = collect_set(stored_scores(warehouse))
    apply_scores(warehouse, scores)
    assert collect_set(stored_scores(warehouse)) == once
    expected = {r.article_id: r.headline_score for r in scores.collect()}
    ids = {r.fact_id: r.article_id for r in warehouse.read(ARTICLE_IDS).collect()}
    for fact_id, score in once:
        assert score == expected.get(ids[fact_id])
    facts = warehouse.read(FACTS)
    assert facts.count() == len(ids)
    assert set(facts.columns) >= {"publication_year", "headline_sentiment_score", "news_desk_id"}


def test_conflicting_scores_fail(spark):
    # Made-up export rows: one article exported with two different scores.
    exports = spark.createDataFrame(
        [(0, "a", "h", "0.5"), (1, "a", "h", "0.6"), (2, "b", "h", "nan"), (3, "c", "h", "0.1")],
        "export_row long, article_id string, headline string, score string",
    )
    with pytest.raises(Exception, match="conflicting scores"):
        sc.read_score_exports(exports).collect()


def test_score_validity(spark):
    texts = ["0.5", "1", "0", "1.00001", "-0.1", "nan", "", None, "1e-3", " 0.2", ".25"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", sc.score_value(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [0.5, 1.0, 0.0, None, None, None, None, None, 0.001, None, 0.25]


def test_text_store_keeps_nulls_and_odd_text(spark, tmp_path):
    from inkwell.sources.text_store import read_text_store, write_text_store

    # Made-up article texts with nulls, white space and non-ASCII characters.
    rows = [("a", None, "  x  ", "é\n\"q\"", None), ("b", "", None, None, "u")]
    df = spark.createDataFrame(rows, "article_id string, headline string, abstract string, lead_paragraph string, web_url string")
    write_text_store(df, str(tmp_path / "store"))
    assert collect_set(read_text_store(spark, str(tmp_path / "store"))) == sorted(rows, key=lambda r: r[0])


def test_pagination_matches_brute_force(spark, folder):
    hits = landing.search_filter_hits(spark, folder).collect()
    expected = set()
    by_state = {}
    for h in hits:
        if h.pub_ts is not None:
            by_state.setdefault(h.state, []).append(h)
    for state, rows in by_state.items():
        rows.sort(key=lambda h: (-h.pub_ts.timestamp(), h.article_id))
        for rn, h in enumerate(rows[:100], start=1):
            expected.add((state, (rn - 1) // 10, (rn - 1) % 10, h.article_id))
    t = Tables(spark, folder)
    got = {tuple(r) for r in landing.paginate(landing.search_hits(t.search_pages, t.regions)).collect()}
    assert got == expected


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {r.query_state: r.n for r in landing.read_search_pages(spark, folder).groupBy("query_state").agg(F.count_distinct("article_id").alias("n")).collect()}
    approx = {r.query_state: r.approx_articles for r in landing.approx_distinct_articles_by_state(spark, folder).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def test_approx_top_people_bounds(spark, folder):
    names = [r.full_name for r in people_names(scoring.scored_tables(spark, folder).subject_people).collect()]
    exact = Counter(names)
    total = len(names)
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r.full_name: r.approx_count for r in reporting.approx_top_people(spark, folder).collect()}
    assert len(got) == min(10, len(exact))
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total
        assert exact[name] >= tenth - 0.002 * total
    for name, n in exact.items():
        if n > tenth + 0.002 * total:
            assert name in got


def test_quantile_ranks_within_tolerance(spark, folder):
    s = scoring.scored_tables(spark, folder)
    mentions = reporting.rp.state_mentions(s.subject_others, Tables(spark, folder).regions)
    scored = mentions.join(s.facts.select("fact_id", "headline_sentiment_score"), "fact_id").where("headline_sentiment_score IS NOT NULL")
    by_state = {}
    for r in scored.collect():
        by_state.setdefault(r.state, []).append(r.headline_sentiment_score)
    for r in reporting.score_quantiles_by_state(spark, folder).collect():
        values = sorted(by_state[r.state])
        n = len(values)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_state_match_options_and_desk_grain(spark):
    from inkwell.operators import reports as rp

    # Made-up location keywords and regions.
    others = spark.createDataFrame(
        [(1, 3, "DISTRICT OF COLUMBIA"), (1, 3, "OHIO"), (2, 3, "OHIO"), (2, 3, "OHIO ")],
        "fact_id long, subject_id int, subject string",
    )
    regions = spark.createDataFrame([("District of Columbia",), ("Ohio",)], "region_name string")
    exact = sorted(tuple(r) for r in rp.state_mentions(others, regions).collect())
    assert exact == [(1, "Ohio"), (2, "Ohio")]
    loose = sorted(tuple(r) for r in rp.state_mentions(others, regions, case_insensitive=True).collect())
    assert loose == [(1, "District of Columbia"), (1, "Ohio"), (2, "Ohio")]
    facts = spark.createDataFrame([(1, 7, 0.2), (2, 7, None)], "fact_id long, news_desk_id int, headline_sentiment_score double")
    desks = spark.createDataFrame([(7, "City Room")], "news_desk_id int, news_desk string")
    rows = rp.sentiment_by_desk(rp.state_mentions(others, regions, True), facts, desks, min_rows=1).collect()
    assert [(r.news_desk, r.mention_rows, r.mean_score) for r in rows] == [("City Room", 3, 0.2)]
    once = rp.sentiment_by_desk(rp.state_mentions(others, regions, True), facts, desks, min_rows=1, distinct_articles=True).collect()
    assert [(r.news_desk, r.mention_rows, r.mean_score) for r in once] == [("City Room", 2, 0.2)]


def test_rejected_exports_carry_a_reason(spark):
    # Made-up export rows covering each rejection reason.
    exports = spark.createDataFrame(
        [(0, "a", "h", "0.5"), (1, None, "h", "0.4"), (2, "b", "h", "nan"), (3, "c", "h", ""), (4, "d", "h", None)],
        "export_row long, article_id string, headline string, score string",
    )
    valid, rejected = sc.split_exports(exports)
    assert [r.export_row for r in valid.collect()] == [0]
    assert sorted((r.export_row, r.reason) for r in rejected.collect()) == [
        (1, "no_article_id"), (2, "invalid_score"), (3, "invalid_score"), (4, "invalid_score")
    ]
