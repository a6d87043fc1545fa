"""Aligning the tokens of two tokenizers, and counting which tokens meet.

Both tokenizers cut the same bytes. Byte offsets where a token of each ends split
a text into groups; a token of the first is linked to every token of the second
in its group. The offsets are found by a galloping intersection: the shorter list
of ends drives an exponential, then a binary search through the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.byte_pairs import BytePairs
from inkwell.llm.tokenizer import Tokenizer, parts
from inkwell.session import scratch_dir

#: Most id pairs that are looked up by broadcast; each other pair is linked in less than one in so many links.
FREQUENT_PAIRS = 1 << 18
#: A pair of ids is one number: the first tokenizer's id, then so many bits for the second's.
ID_BITS = 21
#: Every so many-th end is searched first, from the one before; the ends between then have a short way to go.
_STRIDE = 8

#: Characters of the texts that the first tokenizer encodes together: its time grows with the number of calls.
ENCODED_CHARS = 1 << 22
#: Characters of the texts aligned in one step.
PART_CHARS = 1 << 18

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def _gallop(keys: np.ndarray, values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of the first value not below each key, searched from ``start``; the last value is no less than any key."""
    place, step, last = start.copy(), 1, values.size - 1
    moving, stopped = np.arange(keys.size), []
    while moving.size:
        below = values[np.minimum(place[moving] + step - 1, last)] < keys[moving]
        stopped.append(moving[~below])
        moving = moving[below]
        place[moving] += step
        step *= 2
    halving = moving
    for found in reversed(stopped):
        step //= 2
        if halving.size:
            below = values[np.minimum(place[halving] + step - 1, last)] < keys[halving]
            place[halving[below]] += step
        halving = np.concatenate([halving, found])
    return place


def common_places(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the common values in two ascending lists that end with the same value."""
    if first.size > second.size:
        return common_places(second, first)[::-1]
    found = np.zeros(first.size, np.int64)
    stride = _STRIDE ** int(np.log(max(first.size, 1)) / np.log(_STRIDE) + 1)
    found[:1] = _gallop(first[:1], second, found[:1])
    while stride > 1:
        finer = stride // _STRIDE
        at = np.arange(0, first.size, finer)
        at = at[at % stride != 0]
        found[at] = _gallop(first[at], second, found[at - at % stride])
        stride = finer
    same = np.flatnonzero(second[found] == first)
    return same, found[same]


def _distinct(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their times (default: once each)."""
    order = np.argsort(keys, kind="stable") if times is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if keys.size else np.zeros(0, np.int64)
    if order is None:
        return keys[firsts], np.diff(np.append(firsts, keys.size))
    return keys[firsts], np.add.reduceat(times[order], firsts) if keys.size else times


def _linked(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, documents: np.ndarray):
    """document, pair and times of the distinct id pairs that share a group; ``documents`` holds each group's document."""
    # Ids that repeat within a group are counted before they are paired.
    keys_a, times_a = _distinct(group_a << ID_BITS | a)
    keys_b, times_b = _distinct(group_b << ID_BITS | b)
    low = (1 << ID_BITS) - 1
    sizes_b = np.bincount(keys_b >> ID_BITS, minlength=documents.size)
    firsts_b = np.cumsum(sizes_b) - sizes_b
    partners = sizes_b[keys_a >> ID_BITS]
    left = np.repeat(np.arange(keys_a.size), partners)
    right = np.arange(left.size) - np.repeat(np.cumsum(partners) - partners, partners) + firsts_b[keys_a[left] >> ID_BITS]
    document = documents[keys_a[left] >> ID_BITS]
    pairs = (keys_a[left] & low) << ID_BITS | keys_b[right] & low
    order = np.lexsort([pairs, document])
    document, pairs, times = document[order], pairs[order], (times_a[left] * times_b[right])[order]
    firsts = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
    return document[firsts], pairs[firsts], np.add.reduceat(times, firsts) if firsts.size else times


class _Vocabulary:
    """The bytes of each id of one tokenizer."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        self.lengths = np.diff(_ends(self.bytes))


def _ends(values: pa.LargeBinaryArray) -> np.ndarray:
    """Where each value ends in the array's joined bytes, after a zero."""
    return np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1]


def _numbers(count: int) -> pa.LargeBinaryArray:
    """Each number below ``count`` as text, with the four marks that may follow an id in a list of groups."""
    return pa.array([b"%d%s" % (i, mark) for i in range(count) for mark in (b",", b"|", b";", b"")], pa.large_binary())


def _written(
    numbers: pa.LargeBinaryArray,
    a: np.ndarray,
    b: np.ndarray,
    groups: tuple[np.ndarray, np.ndarray],
    cuts: tuple[np.ndarray, np.ndarray],
    last: tuple[np.ndarray, np.ndarray],
) -> pa.StringArray:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``.

    ``groups`` has the group of each token, ``cuts`` the places of the groups' last
    tokens, and ``last`` the number of tokens up to the end of each document.
    """
    row = np.zeros(a.size + b.size, np.int64)
    marks_a, marks_b = np.zeros(a.size, np.int64), np.zeros(b.size, np.int64)
    marks_a[cuts[0]], marks_b[cuts[1]] = 1, 2
    marks_b[last[1][last[1] > 0] - 1] = 3
    row[np.arange(a.size) + np.append(-1, cuts[1])[groups[0]] + 1] = 4 * a + marks_a
    row[np.arange(b.size) + cuts[0][groups[1]] + 1] = 4 * b + marks_b
    text = numbers.take(pa.array(row))
    ends = _ends(text)[np.append(0, last[0] + last[1])]
    return pa.StringArray.from_buffers(last[0].size, pa.py_buffer(ends.astype(np.int32)), text.buffers()[2])


def align(documents: DataFrame, first: BytePairs, second: Tokenizer) -> DataFrame:
    """The aligned tokens of each document's whole text, one row for each row of ``documents``.

    The text is read with a space before it, which ``second`` adds by itself.
    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` their groups. ``groups``
    lists the ids: ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct linked id
    pairs (see ID_BITS) in ascending order and ``times`` how often each is linked.
    Null and empty texts, and texts whose bytes ``second`` alters, have no tokens.
    Extra columns are left out. Memory grows with the text and, within one
    group, with the product of its distinct ids.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc_a, voc_b = _Vocabulary(first.token_bytes()), _Vocabulary(second.token_bytes())
        numbers = _numbers(max(len(voc_a.bytes), len(voc_b.bytes)))
        for batch in batches:
            at = 0
            # Only these texts are Python strings at a time, not the whole batch.
            for texts in parts((text.as_py() for text in batch["text"]), ENCODED_CHARS):
                encoded = first.encode([" " + text for text in texts])
                for part in parts(texts, PART_CHARS):
                    columns = _aligned_part(part, list(islice(encoded, len(part))), second, voc_a, voc_b, numbers)
                    yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(at, len(part)), **columns})
                    at += len(part)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED_SCHEMA)


def _aligned_part(
    texts: list[str], encoded: list[bytes], second: Tokenizer, voc_a: _Vocabulary, voc_b: _Vocabulary, numbers: pa.LargeBinaryArray
) -> dict[str, pa.Array]:
    rows_a = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in encoded]
    rows_b = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in second.encode(texts)]
    none = np.zeros(0, np.int64)
    read = voc_b.bytes.take(pa.array(np.concatenate(rows_b)))
    ends = _ends(read)[np.cumsum([0, *(row.size for row in rows_b)])].tolist()
    for i, text in enumerate(texts):
        same = read.buffers()[2][ends[i] : ends[i + 1]] == (" " + text).encode() if text else False
        if not same:  # the first tokenizer never alters a text
            rows_a[i] = rows_b[i] = none
    n_a, n_b = (np.array([row.size for row in rows], np.int64) for rows in (rows_a, rows_b))
    a, b = np.concatenate(rows_a), np.concatenate(rows_b)
    # Both have the same bytes, so running offsets agree over all texts, and a text's end is a common one.
    cut_a, cut_b = common_places(np.cumsum(voc_a.lengths[a]), np.cumsum(voc_b.lengths[b])) if a.size else (none, none)
    last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
    group_ends = np.searchsorted(cut_a, last_a)
    documents = np.searchsorted(last_a, cut_a, side="right")
    group_a = np.repeat(np.arange(cut_a.size), np.diff(cut_a, prepend=-1))
    group_b = np.repeat(np.arange(cut_b.size), np.diff(cut_b, prepend=-1))
    document, pairs, times = _linked(group_a, a, group_b, b, documents)
    offsets = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)), pa.int32())
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(np.diff(group_ends, prepend=0)),
        "groups": _written(numbers, a, b, (group_a, group_b), (cut_a, cut_b), (last_a, last_b)),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
    }


def link_counts(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum instead of ``pairs`` and ``times``.

    The count of an id pair is the number of rows that link it. ``n_links`` counts
    a row's links, ``n_best`` those whose pair has the highest count of all pairs
    with its first id, and ``count_sum`` adds up the counts of its links.
    """
    spark = aligned.sparkSession
    folder = scratch_dir(spark, "aligned-tokens")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    first = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(first.alias("_first")).agg(F.max("n").alias("_highest"))
    ranked = counts.join(highest, first == F.col("_first")).select("pair", "n", (F.col("n") == F.col("_highest")).alias("best"))
    # No more pairs than frequent_pairs can each hold that share of all; the others have no common key to join on.
    frequent = ranked.where(F.col("n") * frequent_pairs >= total)
    rare = ranked.where(F.col("n") * frequent_pairs < total)
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    met = links.join(F.broadcast(frequent), "pair").unionByName(
        links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    )
    sums = met.groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    return rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
