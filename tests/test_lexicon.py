"""Lexicon scoring, weak labels and tokens, against a direct Python scan."""

import os
import string

import regex
from pyspark.sql import functions as F

from inkwell.functions.text import tokens
from inkwell.operators.lexicon import weak_label, with_lexicon_score
from inkwell.sources.tables import read_table
from tests.conftest import data_dir

WORD = regex.compile(r"[\p{L}\p{Nd}']")


def python_score(text, lexicon):
    """Left-to-right scan taking the longest term that occurs at each position."""
    if text is None:
        return None
    low = text.lower()
    terms = sorted(lexicon, key=len, reverse=True)
    i, total = 0, 0
    while i < len(low):
        taken = None
        if i == 0 or not WORD.match(low[i - 1]):
            for t in terms:
                end = i + len(t)
                if low.startswith(t, i) and (end == len(low) or not WORD.match(low[end])):
                    taken = t
                    break
        if taken:
            total += lexicon[taken]
            i += len(taken)
        else:
            i += 1
    return float(total)


def score_all(spark, texts, lexicon):
    terms = spark.createDataFrame(list(lexicon.items()), "term string, valence int")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.s for r in with_lexicon_score(df, terms, "t").select("i", F.col("lexicon_score").alias("s")).orderBy("i").collect()]


def test_longest_term_wins_and_resumes_after(spark):
    lexicon = {"big": 1, "big win": 3, "win": 2}
    assert score_all(spark, ["Big win, big", "bigwin", "a big-win", "", None], lexicon) == [4.0, 0.0, 3.0, 0.0, None]


def test_boundaries_and_phrases(spark):
    lexicon = {"can't cope": -2, "cope": -1, "falls short": -2, "good": 3, "a+b": 1}
    texts = ["We can't cope", "coping", "x'good", "good2", "GOOD.good", "falls  short", "(a+b)", "éGood"]
    assert score_all(spark, texts, lexicon) == [python_score(t, lexicon) for t in texts]


def test_matches_python_scan_on_corpus(spark):
    folder = data_dir("sf0.001")
    lex_rows = read_table(spark, folder, "lexicon").collect()
    lexicon = {r.term: r.valence for r in lex_rows}
    texts = [r.headline_text for r in read_table(spark, folder, "headline_corpus").limit(400).collect()]
    assert score_all(spark, texts, lexicon) == [python_score(t, lexicon) for t in texts]


def test_lines_are_put_together_from_found_terms_only(spark):
    lines = spark.createDataFrame([(1, "a bad day"), (2, "nothing here")], "i int, t string")
    scored = with_lexicon_score(lines, spark.createDataFrame([("bad", -2)], "term string, valence int"), "t")
    plan = scored._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouping = [line for line in plan if "collect_list" in line]
    assert grouping and not any("_window" in line for line in grouping)
    assert {(r.i, r.lexicon_score) for r in scored.collect()} == {(1, -2.0), (2, 0.0)}


def test_weak_label(spark):
    df = spark.createDataFrame([(2.0,), (0.0,), (-3.0,), (None,)], "s double")
    assert [r.l for r in df.select(weak_label(F.col("s")).alias("l")).collect()] == [1, 0, 0, -1]


def test_tokens_match_python(spark):
    texts = ["Hello, World!", "  spaced\tout\n", "", None, "Ünïcode—dash don't", "a_b-c"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.tok for r in df.select("i", tokens(F.col("t")).alias("tok")).orderBy("i").collect()]
    table = str.maketrans("", "", string.punctuation)
    expected = [None if t is None else t.lower().translate(table).split() for t in texts]
    assert got == expected
    assert os.environ["TEST_DATA_DIR"]
