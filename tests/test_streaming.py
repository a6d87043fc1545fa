"""Streaming jobs over made-up landed files: restarts, repeats and conflicts."""

import pytest

from inkwell.session import scratch_dir
from inkwell.sources.warehouse import Warehouse
from inkwell.streaming.common import landed_stream
from inkwell.streaming.corpus import start_labelling
from inkwell.streaming.scores import StreamScoreMerge

EXPORTS = "export_row bigint, article_id string, headline string, score string"
CORPUS = "line_no bigint, publish_day int, outlet string, headline_text string"


def land(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_labelling_stream_drops_repeated_lines_across_restarts(spark):
    landing, sink, ckpt = (scratch_dir(spark, n) for n in ("t-land", "t-sink", "t-ckpt"))
    lexicon = spark.createDataFrame([("good", 2), ("bad", -3)], "term string, valence int")
    # Made-up corpus lines; line 2 is delivered again in the second file.
    land(spark, landing, [(1, 20200101, "x", "Good day"), (2, 20200101, "x", "bad")], CORPUS)
    start_labelling(landed_stream(spark, "headline_corpus", landing, 1), lexicon, sink, ckpt)
    land(spark, landing, [(2, 20200101, "x", "bad"), (3, None, None, None)], CORPUS)
    start_labelling(landed_stream(spark, "headline_corpus", landing, 1), lexicon, sink, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("line_no", "lexicon_score", "label").collect())
    assert got == [(1, 2.0, 1), (2, -3.0, 0), (3, None, -1)]


def test_score_stream_fails_on_a_conflict_across_batches(spark):
    landing, ckpt = scratch_dir(spark, "t-land"), scratch_dir(spark, "t-ckpt")
    warehouse = Warehouse(spark, scratch_dir(spark, "t-wh"))
    job = StreamScoreMerge(warehouse, scratch_dir(spark, "t-scores"))
    # Made-up exports: article 'a' gets 0.5, then 0.7 in a later file.
    land(spark, landing, [(0, "a", "h", "0.5"), (1, "b", "h", "bad")], EXPORTS)
    job.start(landed_stream(spark, "score_exports", landing, 1), ckpt)
    land(spark, landing, [(2, "a", "h", "0.7")], EXPORTS)
    with pytest.raises(Exception, match="conflicting scores"):
        job.start(landed_stream(spark, "score_exports", landing, 1), ckpt)
    rejected = spark.read.parquet(f"{job.root}/rejected").select("export_row", "reason").collect()
    assert [(r.export_row, r.reason) for r in rejected] == [(1, "invalid_score")]
