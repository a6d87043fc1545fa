"""Streaming weak labelling of corpus lines as they are delivered.

Lines delivered twice are dropped by the stream's deduplication state on line_no.
Each micro-batch writes its labelled lines to a folder of its own, which a repeated
batch overwrites, so a restart from the checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkwell.operators.lexicon import label_corpus
from inkwell.streaming.common import batch_path, run_available, use_rocksdb_state


def start_labelling(corpus_stream: DataFrame, lexicon: DataFrame, sink: str, checkpoint: str):
    """Label what has arrived, dropping lines already labelled; one folder in ``sink`` for each micro-batch."""
    use_rocksdb_state(corpus_stream.sparkSession)
    lines = corpus_stream.select("line_no", "headline_text").dropDuplicates(["line_no"])

    def label(batch: DataFrame, batch_id: int) -> None:
        label_corpus(batch, lexicon).write.mode("overwrite").parquet(batch_path(sink, batch_id))

    return run_available(lines.writeStream.foreachBatch(label), checkpoint)
