"""Exact ranks without a single-task window, checked against sorting in Python."""

import random

from pyspark.sql import functions as F

from inkwell.operators.ranking import consecutive_ids, rank_within


def test_rank_within_matches_sorting(spark):
    rng = random.Random(3)
    # One group holds most rows, as a skewed class would.
    rows = [(i, "big" if rng.random() < 0.8 else rng.choice(["a", "b"]), rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    for ranges in (1, 3, 16):
        got = {(r.g, r.id): r.rk for r in rank_within(df, ["g"], ["v", "id"], "rk", num_ranges=ranges).collect()}
        expected = {}
        for g in {r[1] for r in rows}:
            members = sorted((v, i) for i, gg, v in rows if gg == g)
            expected.update({(g, i): n + 1 for n, (v, i) in enumerate(members)})
        assert got == expected


def test_consecutive_ids_dense_from_start(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    got = sorted((r.k, r.fid) for r in consecutive_ids(df, ["k"], "fid", start=1000, num_ranges=7).collect())
    assert got == [(k, 1000 + k) for k in range(500)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert consecutive_ids(df, ["k"], "fid").count() == 0
