"""Loading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each landed table is read with; pruning here keeps scans narrow.
TABLE_COLUMNS = {
    "search_pages": ["page_id", "crawl_id", "query_state", "page_number", "fetched_at", "http_status", "body"],
    "score_exports": ["export_row", "article_id", "headline", "score"],
    "score_runs": ["score_row", "run_id", "scored_at", "article_id", "score"],
    "headline_corpus": ["line_no", "publish_day", "outlet", "headline_text"],
    "lexicon": ["term", "valence"],
    "article_types": ["article_type_id", "article_type"],
    "news_desks": ["news_desk_id", "news_desk"],
    "section_names": ["section_name_id", "section_name"],
    "regions": ["region_name", "postal_code", "region_fips", "division", "land_area_km2"],
}


def table_path(folder: str, name: str) -> str:
    """Path of ``<name>.parquet`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its known columns."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, folder).search_pages``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
