"""Weak labels, balanced sample, splits and the classifier on the smallest corpus."""

import pytest

from inkwell.operators import model as mdl
from inkwell.plans import training
from inkwell.session import scratch_dir
from inkwell.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_label_distribution_and_training_set(spark, folder):
    dist = {(r.stage, r.label): r.rows for r in training.label_distribution(spark, folder).collect()}
    labelled = training.weak_label_corpus(spark, folder)
    corpus = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    for label, n in corpus.items():
        assert dist[("corpus", label)] == n
    for label in (0, 1):
        assert dist[("balanced", label)] == min(training.PER_CLASS, corpus.get(label, 0))
    sample = training.build_training_set(spark, folder)
    assert sample.count() == sum(min(training.PER_CLASS, corpus.get(k, 0)) for k in (0, 1))
    truth = {r.line_no: (r.headline_text, r.label) for r in labelled.collect()}
    for r in sample.collect():
        assert truth[r.line_no] == (r.headline_text, r.label)


def test_small_sample_size_is_respected(spark, folder):
    labelled = training.labelled_corpus(spark, folder)
    sample = training.training_sample(labelled, n=50)
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert counts == {0: 50, 1: 50}


@pytest.fixture(scope="module")
def trained(spark, folder):
    return training.trained_model(spark, folder)


def test_classifier_beats_majority_class(trained):
    quality = {r.split: r for r in trained.quality.collect()}
    assert set(quality) == {"train", "validation", "test"}
    test_rows = trained.splits.where("split = 'test'")
    ones = test_rows.where("label = 1").count()
    majority = max(ones, test_rows.count() - ones) / test_rows.count()
    assert quality["test"].accuracy > majority
    assert quality["test"].rows == test_rows.count()


def test_reloaded_model_gives_equal_scores(spark, trained, folder):
    path = scratch_dir(spark, "test-model")
    trained.model.save(path)
    again = mdl.HeadlineModel.load(spark, path)
    texts = training.tokenize_headlines(spark, folder).select("line_no").join(
        training.labelled_corpus(spark, folder), "line_no"
    )
    a = {r.line_no: r.score for r in training.score_text(trained.model, texts, "headline_text").collect()}
    b = {r.line_no: r.score for r in training.score_text(again, texts, "headline_text").collect()}
    assert a == b and len(a) > 0


def test_evaluation_formula(spark):
    rows = spark.createDataFrame([("t", 1, 0.9), ("t", 0, 0.2), ("t", 1, 0.0)], "split string, label int, p double")
    r = mdl.evaluate(rows, "label").collect()[0]
    import math

    expected = -(math.log(0.9) + math.log(0.8) + math.log(1e-7)) / 3
    assert r.rows == 3 and abs(r.log_loss - expected) < 1e-9 and abs(r.accuracy - 2 / 3) < 1e-12


def test_equal_headlines_get_equal_scores(spark, trained):
    # Made-up headlines; two rows share the same text.
    df = spark.createDataFrame([(1, "Markets rally"), (2, "Markets rally"), (3, None)], "id int, headline string")
    got = {r.id: r.score for r in training.score_text(trained.model, df, "headline").collect()}
    assert set(got) == {1, 2} and got[1] == got[2] and 0 <= got[1] <= 1


def test_exported_scores_read_back(spark, trained):
    # Made-up headlines with marks that JSON escapes.
    df = spark.createDataFrame([("a", 'He said "up"\n'), ("b", "é \\ down"), ("c", "")], "article_id string, headline string")
    scored = training.score_text(trained.model, df, "headline").select("article_id", "headline", "score")
    path = scratch_dir(spark, "exported")
    training.export_scores(scored, path)
    assert sorted(map(tuple, training.read_exported_scores(spark, path).collect())) == sorted(map(tuple, scored.collect()))


def test_token_effects_explain_one_word_headlines(spark, trained, folder):
    effects = {r.token: r.effect for r in mdl.token_effects(trained.model).collect()}
    assert set(effects) == set(trained.model.vocabulary.tokens)
    words = sorted(effects)[:50]
    df = spark.createDataFrame([(w,) for w in ["", *words]], "headline string")
    p = {r.headline: r.p for r in trained.model.probability(df, "headline").collect()}
    assert all(abs(p[w] - p[""] - effects[w]) < 1e-12 for w in words)
    valence = {r.term: r.valence for r in Tables(spark, folder).lexicon.collect()}
    kinds = [[effects[w] for w in effects if valence.get(w, 0) * sign > 0] for sign in (1, -1)]
    assert sum(kinds[0]) / len(kinds[0]) > sum(kinds[1]) / len(kinds[1])


def test_sentiment_by_outlet_year_counts_every_line(spark):
    folder = data_dir("sf0.001")
    labels = {r.line_no: r.label for r in training.weak_label_corpus(spark, folder).collect()}
    expected = {}
    for r in Tables(spark, folder).headline_corpus.distinct().collect():
        year = None if r.publish_day is None else r.publish_day // 10000
        expected.setdefault((r.outlet, year), []).append(labels[r.line_no])
    got = {(r.outlet, r.publication_year): r for r in training.sentiment_by_outlet_year(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, found in expected.items():
        known = [x for x in found if x >= 0]
        share = sum(known) / len(known) if known else None
        assert (got[key].headlines, got[key].labelled_headlines, got[key].positive_share) == (len(found), len(known), share)
