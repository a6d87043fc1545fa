"""Label matching, quality checks, the update-only merge and the vocabulary."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators import quality
from inkwell.operators.matching import nearest_names, unmatched_labels
from inkwell.operators.merge import merge_update
from inkwell.operators.vocabulary import Vocabulary, build_vocabulary


def test_nearest_name_ties_to_lowest_id(spark):
    dim = spark.createDataFrame([(2, "Car"), (1, "Cat"), (5, "National"), (6, "Sports")], "id int, name string")
    labels = spark.createDataFrame([("Cap",), ("National Desk",), ("Sports",), (None,), ("Cap",)], "l string")
    got = {r.l: (r.dimension_id, r.dimension_name, r.distance) for r in nearest_names(labels, "l", dim, "id", "name").collect()}
    assert got == {"Cap": (1, "Cat", 1), "National Desk": (5, "National", 5), "Sports": (6, "Sports", 0)}


def test_nearest_name_across_chunks(spark, monkeypatch):
    import inkwell.operators.matching as m

    monkeypatch.setattr(m, "CHUNKS", 3)
    dim = spark.createDataFrame([(i, n) for i, n in enumerate(["Apple", "Apply", "Maple", "Ample", "Pale"])], "id int, name string")
    labels = spark.createDataFrame([("Appl",), ("Mapl",), ("pale",)], "l string")
    got = {r.l: r.dimension_name for r in m.nearest_names(labels, "l", dim, "id", "name").collect()}
    assert got == {"Appl": "Apple", "Mapl": "Maple", "pale": "Pale"}


def test_unmatched_is_case_sensitive_and_untrimmed(spark):
    dim = spark.createDataFrame([(1, "Sports")], "id int, name string")
    labels = spark.createDataFrame([("Sports",), ("sports",), ("Sports ",)], "l string")
    assert sorted(r.l for r in unmatched_labels(labels, "l", dim, "name").collect()) == ["Sports ", "sports"]


@pytest.mark.parametrize(
    "keys, passed",
    [([(1,), (1,)], False), ([(1,), (None,)], False), ([(None,), (None,)], False), ([], True), ([(1,), (2,)], True)],
)
def test_key_checks(spark, keys, passed):
    df = spark.createDataFrame(keys, "k int")
    report = quality.key_checks({"t": df}, {"t": ["k"]}).collect()
    assert report[0].passed is passed


def test_key_checks_count_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    row = quality.key_checks({"t": df}, {"t": ["k"]}).collect()[0]
    assert (row.rows, row.distinct_keys) == (3, 2)


def test_gate_names_every_failing_table(spark):
    bad = spark.createDataFrame([(1,), (1,)], "k int")
    good = spark.createDataFrame([(1,)], "k int")
    keys = quality.key_checks({"a": bad, "b": good, "c": bad}, {"a": ["k"], "b": ["k"], "c": ["k"]})
    empty = spark.createDataFrame([], "table_name string, violations long")
    with pytest.raises(quality.QualityGateError, match="a, c"):
        quality.gate(keys, empty)


def test_merge_updates_matched_only(spark):
    target = spark.createDataFrame([(1, 0.1), (2, None)], "fact_id long, s double")
    updates = spark.createDataFrame([(2, 0.9), (3, 0.5)], "fact_id long, s double")
    got = {r.fact_id: r.s for r in merge_update(target, updates, "fact_id", "s").collect()}
    assert got == {1: 0.1, 2: 0.9}


def test_merge_matched_null_overwrites(spark):
    target = spark.createDataFrame([(1, 0.1)], "fact_id long, s double")
    updates = spark.createDataFrame([(1, None)], "fact_id long, s double")
    assert merge_update(target, updates, "fact_id", "s").collect()[0].s is None


def test_merge_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, 0.1)], "fact_id long, s double")
    updates = spark.createDataFrame([(1, 0.2), (1, 0.3)], "fact_id long, s double")
    with pytest.raises(Exception, match="duplicate keys"):
        merge_update(target, updates, "fact_id", "s").collect()


def test_vocabulary_and_encoding(spark):
    rows = spark.createDataFrame([(["b", "a", "b"],), (["c", "a", "b"],), ([],)], "tokens array<string>")
    vocab = build_vocabulary(rows, size=4)
    got = [(r.token, r.token_id, r.occurrences) for r in vocab.orderBy("token_id").collect()]
    assert got == [("", 0, None), ("[UNK]", 1, None), ("b", 2, 3), ("a", 3, 2)]
    enc = Vocabulary.from_table(vocab)
    seqs = spark.createDataFrame([(["a", "zz", "b"],), ([str(i) for i in range(12)],), (None,)], "t array<string>")
    out = [r.ids for r in seqs.select(enc.encode(F.col("t")).alias("ids")).collect()]
    assert out == [[3, 1, 2, 0, 0, 0, 0, 0, 0, 0], [1] * 10, None]
