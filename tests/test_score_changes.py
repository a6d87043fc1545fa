"""Changes between scoring runs and sentiment differences between states, on made-up rows."""

from datetime import datetime
from statistics import mean, variance

import pytest

from inkwell.operators.reports import state_sentiment_difference
from inkwell.operators.score_runs import run_changes

RUNS = "score_row long, run_id string, scored_at timestamp, article_id string, score string"


def test_run_changes(spark):
    # Made-up scores: 'a' turns positive and back, 'b' skips a run, a retry replaces an earlier score, 'r4' has no usable one.
    rows = [
        (1, "r1", datetime(2024, 1, 1), "a", "0.2"),
        (1, "r1", datetime(2024, 1, 1), "a", "0.2"),
        (2, "r1", datetime(2024, 1, 1), "b", "9e-01"),
        (3, "r2", datetime(2024, 2, 1), "a", "0.1"),
        (4, "r2", datetime(2024, 2, 2), "a", "0.8"),
        (5, "r2", datetime(2024, 2, 3), "a", "nan"),
        (6, "r3", datetime(2024, 3, 1), "a", "0.5"),
        (7, "r3", datetime(2024, 3, 1), "b", "0.7"),
        (8, "r4", datetime(2024, 4, 1), "b", None),
    ]
    got = [tuple(r) for r in run_changes(spark.createDataFrame(rows, RUNS)).orderBy("run_order").collect()]
    assert got == [
        ("r1", 1, 2, 0, None, None, 0, 0),
        ("r2", 2, 1, 1, 0.2, 0.8, 1, 0),
        ("r3", 3, 2, 2, pytest.approx(0.85), pytest.approx(0.6), 0, 1),
        ("r4", 4, 0, 0, None, None, 0, 0),
    ]


def test_state_sentiment_difference(spark):
    scores = {1: 0.2, 2: 0.4, 3: 0.9, 4: None, 5: 0.5, 6: 0.61234}
    mentions = [(1, "Ohio"), (1, "Ohio"), (2, "Ohio"), (3, "Utah"), (4, "Iowa"), (2, "Utah"), (5, "Guam")]
    facts = spark.createDataFrame(list(scores.items()), "fact_id long, headline_sentiment_score double")
    rows = state_sentiment_difference(spark.createDataFrame(mentions, "fact_id long, state string"), facts).collect()
    known = {k: v for k, v in scores.items() if v is not None}
    assert {r.state for r in rows} == {"Ohio", "Utah", "Guam"}
    for r in rows:
        ids = {i for i, s in mentions if s == r.state and i in known}
        own, other = [known[i] for i in ids], [v for i, v in known.items() if i not in ids]
        assert (r.articles, r.other_articles) == (len(own), len(other))
        assert (r.mean_score, r.other_mean) == (pytest.approx(mean(own)), pytest.approx(mean(other)))
        if len(own) < 2:
            assert r.t_value is None
        else:
            t = (mean(own) - mean(other)) / (variance(own) / len(own) + variance(other) / len(other)) ** 0.5
            assert r.t_value == pytest.approx(t)
