"""Scores kept up with changed headlines, and model scores against the lexicon. All headlines and scores are made up."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators.reports import author_profiles, scores_by_lexicon_score, state_sentiment_trends
from inkwell.plans import ingest, reporting
from inkwell.plans.rescoring import refresh_outdated_scores, refresh_scores
from inkwell.plans.scoring import SCORE, UNSCORED, apply_scores
from inkwell.session import scratch_dir
from inkwell.sources.scores import read_score_exports
from inkwell.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.pages import article, page, pages_df

EXPORTS = "export_row long, article_id string, headline string, score string"


class LengthModel:
    """Stands in for a trained classifier: the score is a tenth of the headline's length."""

    def probability(self, rows, text, out):
        return rows.where(F.col(text).isNotNull()).withColumn(out, F.length(text) / 10)


def test_only_outdated_headlines_are_scored(spark, seeds):
    headlines = {"a": "same", "b": "changed", "c": "never", "d": None, "e": "", "f": "Case"}
    pages = pages_df(spark, [page(1, [article(uid, headline={"main": text}) for uid, text in headlines.items()])])
    warehouse = Warehouse(spark, scratch_dir(spark, "upkeep"))
    ingest.load(pages, seeds, warehouse)
    exports = spark.createDataFrame(
        [(1, "a", "same", "0.9"), (2, "b", "before", "0.9"), (3, "c", "never", "2"), (4, "d", "gone", "0.9"), (5, "f", "case", "0.9")], EXPORTS
    )
    apply_scores(warehouse, read_score_exports(exports))
    for _ in range(2):
        found = refresh_scores(warehouse, exports, LengthModel())
        assert {(r.headline, r[SCORE], r.rescored) for r in found.collect()} == {
            ("same", 0.9, False), ("changed", 0.7, True), ("never", 0.5, True), (None, None, False), ("", 0.0, True), ("Case", 0.4, True),
        }
        assert warehouse.read(UNSCORED).count() == 1


def test_model_scores_by_lexicon_score(spark):
    rows = [(1, "A good day", 0.9), (2, "GOOD, good", 0.7), (3, "good", 0.5), (4, "", 0.2), (5, None, 0.2), (6, "good", None)]
    headlines = spark.createDataFrame(rows, f"fact_id long, headline string, {SCORE} double")
    lexicon = spark.createDataFrame([("good", 2)], "term string, valence int")
    found = {r.lexicon_score: tuple(r)[1:] for r in scores_by_lexicon_score(headlines, lexicon).collect()}
    assert found == {2.0: (2, pytest.approx(0.7), 1), 4.0: (1, 0.7, 1), 0.0: (1, 0.2, 0)}


def test_trends_on_a_line_off_it_and_without_one(spark):
    facts = [(i, f"{2000 + i}-05-01", 0.1 * i) for i in range(4)] + [(4, "2001-01-01", 0.4), (5, None, 0.4), (6, "2001-01-01", None)]
    table = spark.createDataFrame(facts, f"fact_id long, publication_date string, {SCORE} double").withColumn(
        "publication_date", F.col("publication_date").cast("date")
    )
    mentions = [(i, "On") for i in range(4)] * 2 + [(0, "Off"), (3, "Off"), (4, "Off"), (1, "One"), (4, "One"), (5, "None"), (6, "None")]
    found = {r.state: tuple(r)[1:] for r in state_sentiment_trends(spark.createDataFrame(mentions, "fact_id long, state string"), table).collect()}
    assert found["On"] == (4, 2000, 2003, pytest.approx(0.1), 0.0)
    assert found["Off"] == (3, 2000, 2003, pytest.approx(0.55 / 7), pytest.approx((0.405 / 7 * 3 / 14) ** 0.5))
    assert found["One"] == (2, 2001, 2001, None, None) and "None" not in found


def test_author_listed_twice_and_tied_desks(spark):
    authors = spark.createDataFrame(
        [(1, "ANN", None, "LOW", None), (1, "ANN", None, "LOW", None), (2, "ANN", None, "LOW", None), (3, "BO", None, None, None)],
        "fact_id long, first_name string, middle string, last_name string, qualifier string",
    )
    facts = spark.createDataFrame([(1, None, 7, 0.5), (2, None, 3, None), (3, None, None, None)], f"fact_id long, publication_date date, news_desk_id int, {SCORE} double")
    desks = spark.createDataFrame([(3, "City"), (7, "World")], "news_desk_id int, news_desk string")
    found = {tuple(r) for r in author_profiles(authors, facts, desks).collect()}
    assert found == {("ANN LOW", 2, None, None, "City", 1, 0.5), ("BO", 1, None, None, None, 0, None)}


def test_landed_headlines_end_with_a_score_of_their_own(spark):
    rows = refresh_outdated_scores(spark, data_dir("sf0.01")).collect()
    assert len({r.fact_id for r in rows}) == len(rows) > 0
    assert all((r.headline is None) == (r[SCORE] is None) for r in rows)
    rescored = {(r.headline, r[SCORE]) for r in rows if r.rescored}
    assert rescored and len(dict(rescored)) == len(rescored)
    by_lexicon = reporting.model_scores_by_lexicon_score(spark, data_dir("sf0.01")).collect()
    assert 0 < sum(r.articles for r in by_lexicon) <= len(rows) and all(r.positive_articles <= r.articles for r in by_lexicon)
