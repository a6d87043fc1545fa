"""Streaming ingest of landed pages: every article stored once, with a fact id.

Two streaming queries read the same landing folder, each with its own
checkpoint:

* registration: documents are deduplicated on article_id in the stream's
  state store, so each micro-batch carries only articles never seen before;
  ``foreachBatch`` numbers them after the previous high-water mark and writes
  them, with the new mark, to folders named by the batch id. A batch's cost
  depends on the batch, not on how many articles are already registered.
* copies: each micro-batch sets aside its unusable fetches and records, per
  article, its earliest copy in the batch.

Every write overwrites the folder of its batch id, so a batch replayed after a
restart rewrites the same rows (the state store and the ids are restored with
it). The current view takes each article's headline from its earliest copy
over all batches, so a copy that arrives late but was fetched earlier wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.articles import FIRST_FACT_ID, first_seen_key
from inkwell.operators.ranking import consecutive_ids
from inkwell.sources import search_pages as sp
from inkwell.streaming.common import batch_path, run_available, use_rocksdb_state

REGISTRY_SCHEMA = "article_id string, fact_id bigint, batch_id bigint"
MARK_SCHEMA = "next_fact_id bigint, batch_id bigint"
COPIES_SCHEMA = (
    "article_id string, seen struct<fetched_at: timestamp, page_id: bigint, position: int>, "
    "headline string, batch_id bigint"
)


class StreamIngest:
    """State folders under ``root``: registry, marks, copies and quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self._path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def register(self, new_articles: DataFrame, batch_id: int) -> None:
        """Number the batch's new articles after the previous batches' high-water mark."""
        marks = self._read("marks", MARK_SCHEMA).where(F.col("batch_id") < batch_id)
        top = marks.agg(F.max("next_fact_id")).first()[0]
        start = FIRST_FACT_ID if top is None else int(top)
        ordered = new_articles.select(
            "article_id",
            F.col("seen.fetched_at").alias("_f"),
            F.col("seen.page_id").alias("_p"),
            F.col("seen.position").alias("_o"),
        )
        ids = consecutive_ids(ordered, ["_f", "_p", "_o"], "fact_id", start).select("article_id", "fact_id")
        ids.write.mode("overwrite").parquet(batch_path(self._path("registry"), batch_id))
        written = self.spark.read.parquet(batch_path(self._path("registry"), batch_id))
        mark = written.agg(F.coalesce(F.max("fact_id") + 1, F.lit(start)).cast("long").alias("next_fact_id"))
        mark.coalesce(1).write.mode("overwrite").parquet(batch_path(self._path("marks"), batch_id))

    def record_copies(self, pages: DataFrame, batch_id: int) -> None:
        """Set aside unusable fetches and keep each article's earliest copy of the batch."""
        sp.rejected_fetches(pages).write.mode("overwrite").parquet(batch_path(self._path("quarantine"), batch_id))
        docs = sp.usable_documents(pages, sp.article_fields("headline"), print_keys=False)
        copies = docs.groupBy("article_id").agg(
            F.min(first_seen_key()).alias("seen"),
            F.min_by(F.col("a.headline.main"), first_seen_key()).alias("headline"),
        )
        copies.write.mode("overwrite").parquet(batch_path(self._path("copies"), batch_id))

    def start(self, pages_stream: DataFrame, checkpoint: str):
        """Run both queries over what has arrived; progress is kept under ``checkpoint``."""
        use_rocksdb_state(pages_stream.sparkSession)
        docs = sp.usable_documents(pages_stream, sp.ID_SCHEMA, print_keys=False)
        first_arrivals = docs.select("article_id", first_seen_key().alias("seen")).dropDuplicates(["article_id"])
        run_available(first_arrivals.writeStream.foreachBatch(self.register), f"{checkpoint.rstrip('/')}/registry")
        return run_available(pages_stream.writeStream.foreachBatch(self.record_copies), f"{checkpoint.rstrip('/')}/copies")

    def articles(self) -> DataFrame:
        """article_id, fact_id and the headline of the earliest copy over all batches."""
        registry = self._read("registry", REGISTRY_SCHEMA).select("article_id", "fact_id")
        copies = self._read("copies", COPIES_SCHEMA)
        best = copies.groupBy("article_id").agg(F.min_by("headline", "seen").alias("headline"))
        return registry.join(best, "article_id", "left").select("article_id", "fact_id", "headline")
