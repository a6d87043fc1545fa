"""SimHash fingerprints and the documents they link, by covering locality-sensitive hashing.

Two fingerprints are linked when they differ in at most ``radius`` bits. For a
radius r, every bit position gets a non-zero vector of r + 1 bits, and every
non-zero vector v of r + 1 bits gives one mask: the positions whose vector has
an odd number of bits in common with v. Up to r differing positions span at most
r of the r + 1 dimensions, so some v is orthogonal to all of them, and the pair
agrees on every bit of that mask. Comparing fingerprints that agree under a mask
therefore finds every linked pair, with no tuning and no missed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.components import connected_components
from inkwell.llm.digests import digest
from inkwell.session import scratch_dir

BITS = 64
HASH_SEED = 42
#: Fingerprints of one bucket that a task compares with each other; larger buckets are cut into tiles.
TILE = 4096
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; 0 for a null text or one without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), last[at : at + _CHUNK].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint`` (long) of the column ``text``; an existing column of that name is replaced."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprint("text"))


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks over 64 bits; any two words within the radius agree under one of them."""
    if not 0 <= radius <= 5:
        raise ValueError("radius must lie between 0 and 5")
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect each group of ``members`` (uint64) reachable in steps of at most ``radius`` bits: a tree each."""
    rest = members
    while rest.size > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                for other in rest[near]:
                    yield int(at), int(other)
                queue.extend(rest[near])
                rest = rest[~near]


def fingerprint_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between distinct values of ``fingerprint``, enough to connect all that lie within ``radius`` bits.

    Buckets above TILE members are cut into chunks, and every pair of chunks is
    compared in a task of its own, so no task holds a whole crowded bucket.
    """
    tables = [
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bucket"))
        for i, m in enumerate(covering_masks(radius))
    ]
    keyed = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*tables)))
    crowded = (
        keyed.groupBy("mask", "bucket")
        .count()
        .where(F.col("count") > TILE)
        .select("mask", "bucket", F.ceil(F.col("count") / TILE).cast("int").alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    tile = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.least(chunk, other) * F.col("chunks") + F.greatest(chunk, other),
    )
    tiled = keyed.join(crowded, ["mask", "bucket"], "left").select(
        "mask", "bucket", F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(tile)).alias("tile"), "fingerprint"
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows[["mask", "bucket", "tile"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            done = int(cuts[-1]) if cuts.size else 0
            held = rows.iloc[done:]
            yield linked(rows["fingerprint"].to_numpy(np.int64)[:done].view(np.uint64), cuts)
        if held is not None:
            yield linked(held["fingerprint"].to_numpy(np.int64).view(np.uint64), np.array([len(held)]))

    def linked(values: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        starts = np.concatenate(([0], ends[:-1]))
        shared = ends - starts > 1
        pairs = [
            pair
            for a, b in zip(starts[shared].tolist(), ends[shared].tolist(), strict=True)
            for pair in spanning_links(values[a:b], radius)
        ]
        return pd.DataFrame(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (
        tiled.repartition("mask", "bucket", "tile")
        .sortWithinPartitions("mask", "bucket", "tile")
        .mapInPandas(link, "a long, b long")
        .distinct()
    )


def _groups(marked: DataFrame, radius: int) -> DataFrame:
    """fingerprint and group for every fingerprint of ``marked``; linked fingerprints share a group."""
    found = marked.select("fingerprint").distinct()
    linked = connected_components(fingerprint_links(found, radius)).withColumnRenamed("node", "fingerprint")
    return found.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest doc_id reachable over linked fingerprints.

    Null texts and texts without words have fingerprint 0 and are linked like
    any other. Repeated rows each appear. A null doc_id never names a component
    unless all of its component's ids are null.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "fingerprints")
    with_fingerprint(documents.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").write.parquet(path)
    marked = spark.read.parquet(path)
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(_groups(marked, radius), "fingerprint")
    names = firsts.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(names, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component: the one with the smallest doc_id; of repeated rows, one.

    Rows are chosen by their digests, so texts move only for the final join.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "fingerprints")
    row = digest(*documents.columns)
    with_fingerprint(documents.withColumn("_row", row), shingle_words).select("doc_id", "_row", "fingerprint").write.parquet(path)
    marked = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col("_row").alias("row"))
    chosen = marked.join(_groups(marked, radius), "fingerprint").groupBy("group").agg(F.min(order).alias("first"))
    return (
        documents.withColumn("_row", row)
        .join(chosen.select(F.col("first.row").alias("_row")), "_row", "left_semi")
        .dropDuplicates(["_row"])
        .drop("_row")
    )
