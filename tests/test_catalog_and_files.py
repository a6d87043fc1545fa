"""Tables by name and folders of page files. All pages are made up."""

import json

import pytest

from inkwell.plans import publishing
from inkwell.session import scratch_dir
from inkwell.sources.catalog import create_table
from inkwell.sources.tables import Tables
from tests.conftest import data_dir
from tests.pages import article, body


def test_nine_tables_by_name(spark):
    folder = data_dir("sf0.001")
    first = sorted(map(tuple, publishing.create_warehouse_tables(spark, folder).collect()))
    assert first == sorted(map(tuple, publishing.create_warehouse_tables(spark, folder).collect()))
    assert len({table for table, *_ in first}) == 9
    assert ("authors", "table_id", "decimal(22,3)", 0) in first
    assert ("dim_subject_ids", "subject_name", "string", 4) in first
    assert not any(column == "publication_year" for _, column, *_ in first)
    assert spark.sql("SELECT news_desk FROM dim_news_desks").count() == Tables(spark, folder).news_desks.count()
    partitions = spark.sql("DESCRIBE TABLE facts").collect()
    assert "# Partition Information" in [row.col_name for row in partitions]


def test_a_replaced_table_keeps_its_files(spark):
    schema = spark.range(1).schema
    paths = [scratch_dir(spark, "named") for _ in range(2)]
    create_table(spark, "replaced", schema, paths[0])
    spark.range(3).write.insertInto("replaced")
    create_table(spark, "replaced", schema, paths[1])
    assert spark.table("replaced").count() == 0
    assert spark.read.parquet(paths[0]).count() == 3


@pytest.fixture
def page_folder(tmp_path):
    pages = {
        ("OHIO", 10): body([article("late", headline={"main": "Ohio 10"})]),
        ("OHIO", 9): body([article("late", headline={"main": "Ohio 9"}), article("only")]),
        ("ALASKA", 30): body([article("early", headline={"main": "Alaska"}), {"_id": "no-id"}]),
        ("NEW YORK", 1): body([article("early", headline={"main": "New York"})]),
        ("NEW YORK", 2): json.dumps({"fault": "rate limit"}),
        ("NEW YORK", 3): body([article("cut")])[:-5],
    }
    for (state, number), text in pages.items():
        file = tmp_path / "pages" / f"query_state={state}" / f"page_id={number}" / "page.json"
        file.parent.mkdir(parents=True)
        file.write_text(text)
    return str(tmp_path / "pages")
