"""Exact sizes of the balanced sample and the stratified split."""

from inkwell.operators.sampling import balanced_sample, split_counts, stratified_split


def test_balanced_sample_sizes_and_repeatability(spark):
    rows = [(i, 1) for i in range(3)] + [(100 + i, 0) for i in range(9)]
    df = spark.createDataFrame(rows, "line_no long, label int")
    first = balanced_sample(df, "label", "line_no", 5, seed=1)
    counts = {r.label: r["count"] for r in first.groupBy("label").count().collect()}
    assert counts == {1: 3, 0: 5}
    again = balanced_sample(df, "label", "line_no", 5, seed=1)
    assert sorted(r.line_no for r in first.collect()) == sorted(r.line_no for r in again.collect())


def test_split_of_eleven_is_8_1_2(spark):
    df = spark.createDataFrame([(i, 0) for i in range(11)], "line_no long, label int")
    splits = stratified_split(df, "label", "line_no", seed=5)
    sizes = {r.split: r["count"] for r in splits.groupBy("split").count().collect()}
    assert sizes == {"train": 8, "validation": 1, "test": 2}
    assert splits.select("line_no").distinct().count() == 11


def test_split_sizes_exact_for_many_classes(spark):
    import math

    rows = [(k * 1000 + i, k) for k in (1, 2, 5, 7, 13, 100) for i in range(k)]
    splits = stratified_split(spark.createDataFrame(rows, "line_no long, label int"), "label", "line_no")
    got = {(r.label, r.split): r["count"] for r in splits.groupBy("label", "split").count().collect()}
    for k in (1, 2, 5, 7, 13, 100):
        m = math.ceil(4 * k / 5)
        t = math.ceil(4 * m / 5)
        assert got.get((k, "train"), 0) == t and got.get((k, "validation"), 0) == m - t and got.get((k, "test"), 0) == k - m
    totals = {(r.split, r.label): r.rows for r in split_counts(splits).collect()}
    assert totals[(None, None)] == len(rows)


def test_threshold_sample_equals_smallest_seeded_values(spark):

    from inkwell.operators.sampling import seeded_uniform

    rows = [(i, i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_no long, label int")
    got = {(r.label, r.line_no) for r in balanced_sample(df, "label", "line_no", 150, seed=7).collect()}
    u = {r.line_no: (r.u, r.label) for r in df.select("line_no", "label", seeded_uniform("line_no", 7).alias("u")).collect()}
    expected = set()
    for label in range(3):
        members = sorted((v, i) for i, (v, lab) in u.items() if lab == label)
        expected |= {(label, i) for _, i in members[:150]}
    assert got == expected
