"""Dimension seeds: article types, news desks, section names and keyword kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keyword kinds stored in the warehouse: (subject_id, kind name).
KEYWORD_KINDS = [(1, "persons"), (2, "organizations"), (3, "glocations"), (4, "subject")]

# (dimension label, seed table, id column, name column, warehouse table)
SEEDS = [
    ("article_type", "article_types", "article_type_id", "article_type", "dim_article_types"),
    ("news_desk", "news_desks", "news_desk_id", "news_desk", "dim_news_desks"),
    ("section_name", "section_names", "section_name_id", "section_name", "dim_section_names"),
]


def keyword_kinds(spark: SparkSession) -> DataFrame:
    """The four-row keyword-kind dimension (subject_id, subject_name)."""
    return spark.createDataFrame(KEYWORD_KINDS, "subject_id int, subject_name string")


def read_dimension_csv(spark: SparkSession, path: str, id_col: str, name_col: str) -> DataFrame:
    """A header CSV seed (id, name); ids that are not integers read as null."""
    raw = spark.read.option("header", True).schema(f"{id_col} string, {name_col} string").csv(path)
    return raw.select(F.col(id_col).try_cast("int").alias(id_col), F.col(name_col))
