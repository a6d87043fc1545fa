"""Edge cases of the scalar column functions."""

import datetime

from pyspark.sql import functions as F

from inkwell.functions import (
    blank_to_null,
    clean_page_number,
    full_name,
    person_name_parts,
    publication_date,
    publication_timestamp,
    title_case,
    words_in_headline,
    yes_flag,
)
from inkwell.sources.search_pages import article_id_of


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_article_id(spark):
    got = one_column(spark, ["x://article/ab-12", "ab-12", "x://article/", None, "a/b/c"], article_id_of)
    assert got == ["ab-12", None, None, None, "c"]


def test_publication_date_uses_own_offset(spark):
    got = one_column(
        spark, ["2020-01-01T23:30:00-0500", "2019-05-06", "0000-00-00T00:00:00+0000", None, "junk"], publication_date
    )
    assert got == [datetime.date(2020, 1, 1), datetime.date(2019, 5, 6), None, None, None]


def test_publication_timestamp_in_utc(spark):
    got = one_column(spark, ["2020-01-01T23:30:00-0500", "2019-05-06", "0000-00-00T00:00:00+0000"], publication_timestamp)
    assert got == [datetime.datetime(2020, 1, 2, 4, 30), datetime.datetime(2019, 5, 6, 0, 0), None]


def test_words_in_headline(spark):
    assert one_column(spark, ["", "a b", "a  b", None], words_in_headline) == [1, 2, 3, None]


def test_blank_to_null(spark):
    assert one_column(spark, ["", "None", "none", None, "Sports"], blank_to_null) == [None, None, "none", None, "Sports"]


def test_clean_page_number(spark):
    got = one_column(spark, ["7", "25A", "", None, "A12", "25AB"], clean_page_number)
    assert got == [7.0, 25.0, None, None, None, None]


def test_yes_flag(spark):
    assert one_column(spark, ["Y", "y", "N", None], yes_flag) == [True, False, False, False]


def test_person_name_parts(spark):
    values = [
        "Stone, Ada",
        "Stone, Ada B. Jr.",
        "Stone, Ada Bea Cy",
        "Stone, Ada V",
        "O'Neil, José (1950- )",
        "Solo",
        "Stone, Ada, Jr",
    ]
    got = [tuple(r) for r in one_column(spark, values, person_name_parts)]
    assert got == [
        ("ADA", None, "STONE", None),
        ("ADA", "B", "STONE", "JR"),
        ("ADA", "CY", "STONE", None),
        ("ADA", None, "STONE", "V"),
        ("JOS", None, "O'NEIL", None),
        ("SOLO", None, "SOLO", None),
        (None, None, "STONE", "JR"),
    ]


def test_title_case_breaks_at_non_letters(spark):
    got = one_column(spark, ["NEW MEXICO", "WINSTON-SALEM (NC)", "DISTRICT OF COLUMBIA", "OHIO ", "o'neil", None], title_case)
    assert got == ["New Mexico", "Winston-Salem (Nc)", "District Of Columbia", "Ohio ", "O'Neil", None]


def test_title_case_matches_python(spark):
    samples = ["ÉTÉ À PARIS", "mcdonald's x2y", "  lead", "ÅNGSTRÖM-ÖL", "a1b2c"]
    assert one_column(spark, samples, title_case) == [s.title() for s in samples]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([("ADA", None, "STONE", "JR"), ("", "B", "C", None)], "a string, b string, c string, d string")
    got = [r.n for r in df.select(full_name(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("n")).collect()]
    assert got == ["ADA STONE JR", " B C"]
