"""Token counts with a cache keyed by digests of the content and of the tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.tokenizer import Tokenizer

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def count_tokens(documents: DataFrame, tokenizer: Tokenizer, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for each document.

    ``cache`` is a folder that this call may create; each of its rows holds the
    count of one content under one tokenizer. Contents not found there are
    encoded once, however many documents repeat them, and appended. A null text
    counts as the empty text. The content isn't altered before its digest is
    taken, because any change could change the count.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text"), F.sha2(F.encode(text, "UTF-8"), 256).alias("content"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    counted = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer.digest)
    missing = keyed.join(counted, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_tokens = [len(ids) // 4 for ids in tokenizer.encode(batch["text"])]
            yield pd.DataFrame({"content": batch["content"], "tokenizer": tokenizer.digest, "n_tokens": n_tokens})

    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two runs at once may both have appended a content, with the same count.
    stored = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache)
        .where(F.col("tokenizer") == tokenizer.digest)
        .groupBy("content")
        .agg(F.first("n_tokens").alias("n_tokens"))
    )
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").join(
        stored, "content"
    ).select("doc_id", "n_bytes", "n_tokens")
