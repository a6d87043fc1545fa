"""Readers and writers of the text inputs, seeds and exports, by round trip."""

import json

from inkwell.sources.corpus import read_corpus_csv, read_lexicon_tsv
from inkwell.sources.dimensions import read_dimension_csv
from inkwell.sources.scores import read_score_store
from inkwell.sources.warehouse import SCHEMAS, Warehouse


def test_dimension_csv(spark, tmp_path):
    path = tmp_path / "desks.csv"
    path.write_text("news_desk_id,news_desk\n2,City Room\nx,Bad Id\n7, Market Room\n", encoding="utf-8")
    got = {r.news_desk: r.news_desk_id for r in read_dimension_csv(spark, str(path), "news_desk_id", "news_desk").collect()}
    assert got == {"City Room": 2, " Market Room": 7, "Bad Id": None}


def test_lexicon_tsv(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text("good\t3\ncan't cope\t-2\nBad\t-3\nbroken\n", encoding="utf-8")
    got = {r.term: r.valence for r in read_lexicon_tsv(spark, str(path)).collect()}
    assert got == {"good": 3, "can't cope": -2, "bad": -3}


def test_corpus_csv_numbers_lines_in_file_order(spark, tmp_path):
    path = tmp_path / "corpus.csv"
    # Made-up headlines, one of them quoted with a comma and a newline.
    path.write_text('publish_date,headline_text\n20200101,first one\n20200102,"second, with\nnewline"\n20200103,third\n', encoding="utf-8")
    got = [(r.line_no, r.headline_text) for r in read_corpus_csv(spark, str(path)).orderBy("line_no").collect()]
    assert got == [(1, "first one"), (2, "second, with\nnewline"), (3, "third")]


def test_lines_of_several_files_are_numbered_in_name_order(spark, tmp_path):
    # Made-up headlines. Spark reads the largest file first and packs small ones into one task.
    expected = []
    for name, size in (("a", 3), ("b", 400), ("c", 1), ("d", 50)):
        lines = [f"headline {name} {i}" for i in range(size)]
        (tmp_path / f"{name}.csv").write_text("\n".join(["headline_text", *lines]) + "\n", encoding="utf-8")
        expected += lines
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for multi_line in (True, False):
            got = read_corpus_csv(spark, str(tmp_path), multi_line=multi_line).orderBy("line_no").collect()
            assert [(r.line_no, r.headline_text) for r in got] == list(enumerate(expected, start=1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)


def test_score_store_object_layout(spark, tmp_path):
    # Made-up export in the single-object layout.
    store = {"0": [{"article_id": "a", "headline": "h1", "score": "0.12345"}], "1": [{"article_id": "b", "headline": "h2", "score": "0.5"}]}
    path = tmp_path / "scores.json"
    path.write_text(json.dumps(store, indent=2), encoding="utf-8")
    got = sorted(tuple(r) for r in read_score_store(spark, str(path), whole_files=True).collect())
    assert got == [(0, "a", "h1", "0.12345"), (1, "b", "h2", "0.5")]


def test_create_tables_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    assert sorted(warehouse.create_tables()) == sorted(SCHEMAS)
    assert warehouse.create_tables() == []
    assert warehouse.read("facts").count() == 0
    assert "publication_year" in warehouse.read("facts").columns
