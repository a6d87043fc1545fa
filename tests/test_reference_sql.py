"""Each query with reference SQL gives the same rows as DuckDB running that SQL."""

import datetime
import decimal
import math

import duckdb
import pytest

from inkwell.plans import landing, publishing, reporting, scoring, training
from inkwell.plans.sql import reference_sql
from inkwell.sources.tables import TABLE_COLUMNS
from tests.conftest import data_dir

QUERIES = {
    "read_search_pages": landing.read_search_pages,
    "reject_bad_pages": landing.reject_bad_pages,
    "crawl_coverage_by_state": landing.crawl_coverage_by_state,
    "article_state_overlap": landing.article_state_overlap,
    "search_filter_hits": landing.search_filter_hits,
    "read_score_exports": scoring.read_score_exports,
    "overall_sentiment": reporting.overall_sentiment,
    "sentiment_by_year": reporting.sentiment_by_year,
    "sentiment_by_state": reporting.sentiment_by_state,
    "count_regions": reporting.count_regions,
    "sentiment_by_desk": reporting.sentiment_by_desk,
    "most_mentioned_people": reporting.most_mentioned_people,
    "sentiment_by_section": reporting.sentiment_by_section,
    "refetch_revisions": landing.refetch_revisions,
    "location_name_matches": reporting.location_name_matches,
    "newest_articles_preview": reporting.newest_articles_preview,
    "extreme_desks": reporting.extreme_desks,
    "sentiment_by_top_people": reporting.sentiment_by_top_people,
    "state_map_data": reporting.state_map_data,
    "paginate_search_results": landing.paginate_search_results,
    "merge_headline_scores": scoring.merge_headline_scores,
    "unscored_facts_audit": scoring.unscored_facts_audit,
    "tokenize_headlines": training.tokenize_headlines,
    "build_vocabulary": training.build_vocabulary,
    "encode_sequences": training.encode_sequences,
    "distinctive_subjects_by_state": reporting.distinctive_subjects_by_state,
    "merge_score_runs": scoring.merge_score_runs,
    "publish_flat_articles": publishing.publish_flat_articles,
    "author_profiles": reporting.author_profiles,
    "state_sentiment_trends": reporting.state_sentiment_trends,
}


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    """Order rows by their values, with floats coarsened so that rounding noise cannot reorder them."""
    return repr(tuple(float("%.6g" % v) if isinstance(v, float) else v for v in row))


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=sort_key)


def same(a, b):
    """Values equal, floats up to a relative 1e-9 (sums may be added in any order)."""
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLE_COLUMNS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, landed, name):
    folder, con = landed
    df = QUERIES[name](spark, folder)
    expected = con.execute(reference_sql()[name]).fetchall()
    assert [d[0] for d in con.description] == df.columns
    got, want = rows(df.collect()), rows(expected)
    assert len(got) == len(want)
    assert all(same(g, w) for g, w in zip(got, want)), [(g, w) for g, w in zip(got, want) if not same(g, w)][:3]
