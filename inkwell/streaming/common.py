"""Shared streaming helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inkwell.sources.tables import TABLE_COLUMNS

# Disk-backed state for large deduplication state; only used when a query starts fresh.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LANDED_TYPES = {
    "search_pages": "page_id bigint, crawl_id string, query_state string, page_number int, "
    "fetched_at timestamp, http_status int, body string",
    "score_exports": "export_row bigint, article_id string, headline string, score string",
    "headline_corpus": "line_no bigint, publish_day int, outlet string, headline_text string",
}


def landed_stream(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of a landed table arriving as Parquet files in folder ``path``."""
    reader = spark.readStream.schema(LANDED_TYPES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*TABLE_COLUMNS[name])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (disk-backed) for queries started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything that has arrived, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"
