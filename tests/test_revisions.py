"""Changes to stored articles: late revisions, repeated scoring runs, stopped jobs. All pages and scores are made up."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from inkwell.operators import quality
from inkwell.plans import ingest
from inkwell.plans.revisions import REVISED, apply_revisions
from inkwell.plans.scoring import UNSCORED, UNUSABLE, apply_scores, merge_runs
from inkwell.session import scratch_dir
from inkwell.sources.warehouse import ARTICLE_IDS, FACTS, Warehouse
from tests.pages import article, page, pages_df

RUNS = "score_row long, run_id string, scored_at timestamp, article_id string, score string"


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def people(*names):
    return [{"name": "persons", "value": name, "rank": i + 1, "major": "N"} for i, name in enumerate(names)]


def stored(warehouse):
    return {table: rows(warehouse.read(table)) for table in [*REVISED, ARTICLE_IDS]}


def test_latest_copies_replace_stored_rows(spark, seeds):
    same = article("same", headline={"main": "As it was"}, word_count=5)
    first = [article("a", headline={"main": "Old"}, news_desk="City", keywords=people("Low, Ann", "Orr, Bo")), same]
    late = [article("a", headline={"main": "New"}, news_desk="World", pub_date="2021-02-01", keywords=people("Orr, Bo")), same]
    pages = pages_df(spark, [page(1, first), page(2, late, hour=3), page(2, late, hour=3)])
    warehouse = Warehouse(spark, scratch_dir(spark, "revised"))
    ingest.load(pages, seeds, warehouse)
    apply_scores(warehouse, spark.createDataFrame([("a", 0.25)], "article_id string, headline_score double"))
    found = {r.article_id: r for r in apply_revisions(pages, seeds, warehouse).collect()}
    assert (found["a"].changed, found["a"].headline, found["a"].latest_fetched_at.hour) == (True, "New", 3)
    assert (found["same"].changed, found["same"].headline, found["same"].word_count) == (False, "As it was", 5)
    facts = {r.fact_id: r for r in warehouse.read(FACTS).collect()}
    assert (facts[1000].news_desk_id, facts[1000].publication_year, facts[1000].headline_sentiment_score) == (2, 2021, 0.25)
    assert [r.last_name for r in warehouse.read("subject_people").collect()] == ["ORR"]
    once = stored(warehouse)
    latest = Warehouse(spark, scratch_dir(spark, "latest"))
    ingest.load(pages.where("page_id = 2"), seeds, latest)
    assert {t: once[t] for t in once if t != FACTS} == {t: r for t, r in stored(latest).items() if t != FACTS}
    again = apply_revisions(pages, seeds, warehouse)
    assert not again.where("changed").count() and stored(warehouse) == once


@pytest.mark.parametrize("stop_at", ["gate", "authors", "article_text"])
def test_a_stopped_revision_changes_no_table(spark, seeds, monkeypatch, stop_at):
    pages = pages_df(spark, [page(1, [article("a", word_count=1)]), page(2, [article("a", word_count=2)], hour=1)])
    warehouse = Warehouse(spark, scratch_dir(spark, "stopped"))
    ingest.load(pages, seeds, warehouse)
    before = stored(warehouse)
    write = Warehouse.overwrite

    def stop(*args, **kwargs):
        if stop_at == "gate" or args[1] == stop_at:
            raise KeyboardInterrupt
        write(*args, **kwargs)

    monkeypatch.setattr(quality, "gate_tables", stop) if stop_at == "gate" else monkeypatch.setattr(Warehouse, "overwrite", stop)
    with pytest.raises(KeyboardInterrupt):
        apply_revisions(pages, seeds, warehouse)
    monkeypatch.undo()
    assert stored(warehouse) == before
    assert apply_revisions(pages, seeds, warehouse).first().word_count == 2


@pytest.mark.parametrize("stop_at", ["facts", "subject_others", "article_text", "article_ids"])
def test_a_stopped_load_leaves_nothing_behind(spark, seeds, monkeypatch, stop_at):
    warehouse = Warehouse(spark, scratch_dir(spark, "stopped"))
    write = Warehouse.append

    def stop(self, table, *args, **kwargs):
        write(self, table, *args, **kwargs)
        if table == stop_at:
            raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.load(pages_df(spark, [page(1, [article("old", headline={"main": "Old"})])]), seeds, warehouse)
    monkeypatch.undo()
    assert not warehouse.exists(FACTS)
    ingest.load(pages_df(spark, [page(2, [article("new", headline={"main": "New"})])]), seeds, warehouse)
    texts = warehouse.read("article_text").join(warehouse.read(ARTICLE_IDS), ["fact_id", "article_id"])
    assert [(r.fact_id, r.headline) for r in texts.collect()] == [(1000, "New")]


def test_an_incomplete_version_file_is_passed_over(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "versions"))
    warehouse.overwrite("t", spark.range(3))
    folder, files = warehouse._versions()
    stream = files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{2:012d}.json"), False)
    stream.write(b'{"t": {"fold')
    stream.close()
    assert warehouse.read("t").count() == 3
    warehouse.append("t", spark.range(2))
    assert warehouse.read("t").count() == 5


def test_replaced_partitions_and_new_columns(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "partitions"))
    warehouse.append(FACTS, spark.createDataFrame([(1, 2001), (2, 2002), (3, None)], "fact_id long, publication_year int"))
    warehouse.add_column(FACTS, "x", DoubleType())
    for value in (0.1, 0.2):
        new = warehouse.read(FACTS).where("publication_year IS NULL").withColumn("x", F.lit(value))
        warehouse.replace_partitions(FACTS, new, [None])
    assert sorted((r.fact_id, r.publication_year, r.x) for r in warehouse.read(FACTS).collect()) == [(1, 2001, None), (2, 2002, None), (3, None, 0.2)]


def test_scoring_runs_merge_in_any_order(spark, seeds):
    def at(day):
        return datetime.datetime(2025, 1, day)

    runs = [
        (1, "r1", at(1), "a", "0.5"),
        (1, "r1", at(1), "a", "0.5"),
        (2, "r2", at(9), "a", " 4.2e-04 "),
        (3, "r3", at(20), "a", "nan"),
        (4, "r1", at(2), "b", "0.7"),
        (5, "r2", at(2), "b", "0.8"),
        (6, "r2", at(9), "unknown", "0.8"),
        (7, "r2", at(9), "c", None),
    ]
    table = spark.createDataFrame(runs, RUNS)
    pages = pages_df(spark, [page(1, [article("a"), article("b"), article("c")])])
    expected = [(1000, 4.2e-4, "r2", at(9)), (1001, 0.8, "r2", at(2)), (1002, None, None, None)]
    for order in (["r1", "r2", "r3"], ["r3", "r2", "r1", "r2"]):
        warehouse = Warehouse(spark, scratch_dir(spark, "runs"))
        ingest.load(pages, seeds, warehouse)
        for run in order:
            merged = merge_runs(warehouse, table.where(F.col("run_id") == run))
        assert sorted(tuple(r) for r in merged.collect()) == expected
        assert [r.article_id for r in warehouse.read(UNSCORED).collect()] == ["c"]
        assert sorted(r.score_row for r in warehouse.read(UNUSABLE).collect()) == [3, 7]


def test_the_score_column_exists_without_a_match(spark, seeds):
    warehouse = Warehouse(spark, scratch_dir(spark, "no-match"))
    ingest.load(pages_df(spark, [page(1, [article("a")])]), seeds, warehouse)
    apply_scores(warehouse, spark.createDataFrame([("x", 0.25)], "article_id string, headline_score double"))
    assert [r.headline_sentiment_score for r in warehouse.read(FACTS).collect()] == [None]
