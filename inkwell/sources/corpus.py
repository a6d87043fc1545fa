"""Readers for the text inputs of the sentiment job: the raw corpus and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.ranking import consecutive_ids


def read_corpus_csv(spark: SparkSession, path: str, text_col: str = "headline_text", multi_line: bool = True) -> DataFrame:
    """A header CSV corpus; every column is kept as text and ``line_no`` counts rows in the files' name order.

    Spark may read files in any order and several in one task, so rows are
    ordered by file, by the place of their block in it, and by row. With
    ``multi_line`` a field may hold line breaks, but one task reads a whole
    file; without it, large files are split.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(path)
    if text_col not in raw.columns:
        raise ValueError(f"corpus has no column {text_col!r}")
    place = {"_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"), "_row": F.monotonically_increasing_id()}
    ordered = raw.select("*", *[column.alias(name) for name, column in place.items()])
    return consecutive_ids(ordered, list(place), "line_no", start=1).drop(*place)


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless tab-separated word list: term, valence."""
    raw = spark.read.option("sep", "\t").schema("term string, valence string").csv(path)
    return raw.select(F.lower(F.col("term")).alias("term"), F.col("valence").try_cast("int").alias("valence")).where(
        F.col("term").isNotNull() & F.col("valence").isNotNull()
    )
