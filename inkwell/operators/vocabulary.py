"""Token vocabulary and fixed-length id sequences.

The vocabulary is capped at ``size`` entries by construction, so it is
collected once and shipped inside the plan as a map for encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAD, UNKNOWN = "", "[UNK]"
PAD_ID, UNKNOWN_ID = 0, 1
VOCAB_SIZE = 5000
SEQUENCE_LENGTH = 10


def build_vocabulary(token_rows: DataFrame, tokens_col: str = "tokens", size: int = VOCAB_SIZE) -> DataFrame:
    """token, token_id, occurrences: id 0 pad, 1 unknown, then the most frequent tokens (ties by token)."""
    counts = (
        token_rows.select(F.explode(tokens_col).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    top = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(size - 2)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    ranked = top.select("token", (F.row_number().over(w) + 1).cast("int").alias("token_id"), "occurrences")
    spark = token_rows.sparkSession
    reserved = spark.createDataFrame([(PAD, PAD_ID, None), (UNKNOWN, UNKNOWN_ID, None)], "token string, token_id int, occurrences bigint")
    return reserved.unionByName(ranked)


class Vocabulary:
    """A collected vocabulary (at most ``VOCAB_SIZE`` entries) used to encode token arrays."""

    def __init__(self, tokens: list[str], ids: list[int]):
        self.tokens = tokens
        self.ids = ids

    @classmethod
    def from_table(cls, vocab: DataFrame, limit: int = VOCAB_SIZE) -> Vocabulary:
        rows = vocab.where(F.col("token_id") >= 2).select("token", "token_id").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"vocabulary has more than {limit} entries")
        return cls([r.token for r in rows], [int(r.token_id) for r in rows])

    def encode(self, tokens: Column, length: int = SEQUENCE_LENGTH) -> Column:
        """Ids of the first ``length`` tokens (1 if unknown), padded with 0; null stays null."""
        lookup = F.map_from_arrays(F.lit(self.tokens).cast("array<string>"), F.lit(self.ids).cast("array<int>"))
        ids = F.transform(
            F.slice(tokens, 1, length), lambda t: F.coalesce(F.try_element_at(lookup, t), F.lit(UNKNOWN_ID))
        )
        padded = F.concat(ids, F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size(ids)))
        return F.when(tokens.isNotNull(), padded.cast("array<int>"))
