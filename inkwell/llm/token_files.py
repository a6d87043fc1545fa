"""Files of token ids in document order, compressed with one Huffman code for the whole corpus.

A token store is a folder with two Parquet tables:

- ``code``: id and length (bits) of each id's canonical Huffman code;
- ``tokens``: one row for each document, in ascending doc_id: doc_id, start (ids
  of all documents before it), n_tokens, payload (the code bits) and blocks (the
  bit offset of every 256th token, from which decoding can begin).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.huffman import Code, code_lengths
from inkwell.llm.tokenizer import Tokenizer
from inkwell.session import scratch_dir


def write_token_files(documents: DataFrame, tokenizer: Tokenizer, end_id: int, path: str) -> None:
    """Encode each document's whole text, append ``end_id`` and write the store at ``path``.

    Null texts hold only the end id. A null doc_id comes first, and rows with the
    same doc_id are ordered by their text. Texts are moved once, into doc_id
    ranges, and encoded once.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ids = [x + end for x in tokenizer.encode(batch["text"].to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            firsts = before + np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "range": batch["range"], "before": firsts, "ids": pa.array(ids, pa.binary())}
            )
            before += int(sizes.sum())

    scratch = scratch_dir(spark, "token-ids")
    order = ["doc_id", F.xxhash64("text")]
    (
        documents.select("doc_id", "text")
        .repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("range", F.spark_partition_id())
        .mapInArrow(encode, "doc_id long, range int, before long, ids binary")
        .write.option("compression", "zstd")
        .parquet(scratch)
    )
    encoded = spark.read.parquet(scratch)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), "<u4"))
            total = np.pad(total, (0, max(0, found.size - total.size)))
            total[: found.size] += found
        present = np.flatnonzero(total)
        yield pd.DataFrame({"id": present, "n": total[present]})

    counts = encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    lengths = code_lengths(dict(map(tuple, counts)))
    spark.createDataFrame(sorted(lengths.items()), "id long, length int").coalesce(1).write.parquet(f"{path}/code")
    code = Code(lengths)

    @F.pandas_udf("payload binary, blocks array<long>")
    def compress(ids: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(code.encode([np.frombuffer(x, "<u4") for x in ids]), columns=["payload", "blocks"])

    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    sizes = encoded.groupBy(F.col("range").alias("_range")).agg(F.sum(n_tokens).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    (
        encoded.join(F.broadcast(firsts), F.col("range") == F.col("_range"))  # one row for each range
        .select("range", "doc_id", (F.col("_first") + F.col("before")).alias("start"), n_tokens, compress("ids").alias("code"))
        .repartitionById(ranges, "range")  # files were read back in any order
        .sortWithinPartitions("start")
        .select("doc_id", "start", "n_tokens", "code.*")
        .write.option("compression", "none")
        .parquet(f"{path}/tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers) of each document in a store."""
    lengths = spark.read.parquet(f"{path}/code").collect()
    code = Code(dict(map(tuple, lengths)))

    @F.pandas_udf("binary")
    def expand(payload: pd.Series, blocks: pd.Series, n_tokens: pd.Series) -> pd.Series:
        ids = code.decode(payload.tolist(), blocks.tolist(), n_tokens.tolist())
        return pd.Series([x.astype("<u4").tobytes() for x in ids], dtype=object)

    stored = spark.read.parquet(f"{path}/tokens")
    return stored.select("doc_id", "start", "n_tokens", expand("payload", "blocks", "n_tokens").alias("ids"))
