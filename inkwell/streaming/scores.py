"""Streaming merge of exported scores into facts, one micro-batch at a time.

Valid export rows feed a streaming aggregation per article (lowest and highest
valid score so far, kept in the state store), written in update mode: each
micro-batch carries only the articles it touched, with values over the whole
stream. An article whose lowest and highest score differ has two different
valid scores, and the job fails. The touched articles' scores are merged into
the warehouse facts with the update-only merge, so applying a row twice writes
the same value again and a restart changes nothing. Rejected rows go to an
exactly-once Parquet sink by a second query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.plans.scoring import apply_scores
from inkwell.sources import scores as sc
from inkwell.sources.warehouse import Warehouse
from inkwell.streaming.common import run_available, use_rocksdb_state


class StreamScoreMerge:
    def __init__(self, warehouse: Warehouse, root: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.root = root.rstrip("/")

    def process(self, per_article: DataFrame, batch_id: int) -> None:
        clash = per_article.where(F.col("_lo") != F.col("_hi")).select("article_id").limit(1).collect()
        if clash:
            raise ValueError(f"conflicting scores for article {clash[0].article_id}")
        resolved = per_article.select("article_id", F.col("_lo").cast("double").alias("headline_score"))
        apply_scores(self.warehouse, resolved)

    def start(self, exports_stream: DataFrame, checkpoint: str):
        use_rocksdb_state(exports_stream.sparkSession)
        valid, rejected = sc.split_exports(exports_stream)
        run_available(
            rejected.writeStream.format("parquet").option("path", f"{self.root}/rejected").outputMode("append"),
            f"{checkpoint.rstrip('/')}/rejected",
        )
        per_article = valid.groupBy("article_id").agg(
            F.min("headline_score").alias("_lo"), F.max("headline_score").alias("_hi")
        )
        writer = per_article.writeStream.outputMode("update").foreachBatch(self.process)
        return run_available(writer, f"{checkpoint.rstrip('/')}/merge")
