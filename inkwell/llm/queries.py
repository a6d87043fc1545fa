"""Each operator over a folder of tables, with its production parameters.

Every function takes (spark, folder), reads ``<folder>/<table>.parquet`` whole and
returns one row for each input row unless it says otherwise. Tokenizer files lie
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import (
    decontamination,
    hard_negatives,
    language,
    main_text,
    mixing,
    quality,
    sharding,
    similar_lines,
    simhash,
    token_alignment,
    token_counts,
    token_files,
)
from inkwell.llm.byte_pairs import BytePairs, encode_documents
from inkwell.llm.tokenizer import Tokenizer
from inkwell.session import scratch_dir
from inkwell.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
CONTEXT_TOKENS = 4096
SHARDS = 16
VECTOR_SCALE = 256


def _tokenizer(name: str, **options: int) -> Tokenizer:
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), **options)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage: one row for each document and passage, with the edit distance."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    judged = quality.judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by id, that no language model learns from."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, predicted from its text by models of the labelled, not held-out documents."""
    documents = read_table(spark, folder, "documents")
    model = language.train(documents.where(~held_out()).select("lang", "text"), _tokenizer(PIECE_TOKENIZER))
    found = language.identify(documents.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture with weighted sources takes from every document."""
    mixed = mixing.mixture(read_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards of near equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"), SHARDS)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the files written."""
    path = scratch_dir(spark, "token-files")
    tokenizer = _tokenizer(WORD_TOKENIZER, drops_spaces=True)
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer, END_ID, path)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one context."""
    cache = scratch_dir(spark, "token-counts")
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer(PIECE_TOKENIZER), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat or resemble an earlier line of the corpus; one row for each doc_id."""
    return similar_lines.repeated_lines(read_table(spark, folder, "documents"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their links are in the corpus."""
    # Two tokenizers share each process's memory.
    first = BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), special_as_text=True, remembered_chars=1 << 21)
    second = _tokenizer(PIECE_TOKENIZER, remembered_words=200_000)
    aligned = token_alignment.align(read_table(spark, folder, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text that they decode to, as checksums."""
    tokenizer = BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    return encode_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Each seventh vector has a wrong label, as mined data would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(hard_negatives.whole_vectors(vectors, VECTOR_SCALE), F.col("vec_id") % 100 == 0)
