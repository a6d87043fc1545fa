"""Streaming crawl monitor: fetches, rate limits and broken bodies per hour of fetch time.

Fetches are deduplicated on page_id in the stream's state store (landed
copies of a page are identical), and each first-seen fetch is appended once
to a Parquet sink whose commit log makes the append exactly-once across
restarts. The hourly report is an aggregation over that sink, so rows that
arrive days late are counted in their own hour, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.sources import search_pages as sp
from inkwell.streaming.common import run_available, use_rocksdb_state


def fetch_rows(pages: DataFrame) -> DataFrame:
    """Per fetch: hour window, status flags and page identity (no body)."""
    classified = sp.classify_fetches(pages)
    return classified.select(
        "page_id",
        "crawl_id",
        "query_state",
        "page_number",
        "fetched_at",
        F.window("fetched_at", "1 hour")["start"].alias("window_start"),
        (F.col("http_status") == 429).alias("rate_limited"),
        (F.col("reason") == sp.REASON_JSON).alias("invalid_json"),
    )


def start_fetch_monitor(pages_stream: DataFrame, sink: str, checkpoint: str):
    """Run the monitor over what has arrived: distinct fetches appended to ``sink``."""
    use_rocksdb_state(pages_stream.sparkSession)
    fetches = fetch_rows(pages_stream).dropDuplicates(["page_id"])
    writer = fetches.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run_available(writer, checkpoint)


def hourly_report(spark: SparkSession, sink: str) -> DataFrame:
    """Fetches, rate limits, broken bodies and distinct pages per hour, from the sink."""
    fetches = spark.read.parquet(sink)
    return fetches.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("rate_limited").alias("rate_limited"),
        F.count_if("invalid_json").alias("invalid_json"),
        F.count_distinct(F.struct("crawl_id", "query_state", "page_number")).alias("distinct_pages"),
    )
