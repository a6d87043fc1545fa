"""Finding test items inside documents, up to a share of edits.

An item of n characters may differ by k edits. Cut into k + 1 pieces, at least
one piece survives unchanged, so exact hits of pieces find every candidate place,
and Myers' bit-parallel edit distance decides there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.session import scratch_dir

#: Edits allowed for each character of an item; pieces then have about 1 / ERROR_RATE characters.
ERROR_RATE = 0.04
#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
_WORDS = re.compile(r"\w+")

Items = list[tuple[int | None, str]]


def normalise(text: str | None) -> str:
    """Lower-case words joined by single spaces, with one at each end; empty if there is no word."""
    words = " ".join(_WORDS.findall((text or "").lower()))
    return f" {words} " if words else ""


def best_match(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` nearest to ``item``, by Myers' bit vectors; the first such end."""
    masks: dict[str, int] = {}
    for place, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << place
    ones, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = ones, 0, len(item)
    best = (distance, 0)
    for end, letter in enumerate(text, 1):
        match = masks.get(letter, 0)
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (ones & ~(across | up)), up & across
        distance += bool(rise & last) - bool(fall & last)
        # A match may begin anywhere, so the top row stays 0 and nothing is carried in.
        rise, fall = rise << 1 & ones, fall << 1 & ones
        across = match | down
        up, down = fall | (ones & ~(across | rise)), rise & across
        best = min(best, (distance, end))
    return best


class ItemFinder:
    """Finds items (id, normalised text) in normalised texts."""

    def __init__(self, items: Items, error_rate: float):
        self.items = [(key, text, int(error_rate * len(text))) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            cuts = [i * len(text) // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                places.setdefault(text[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int]]:
        """(item id, distance) of every item within its edits of some part of ``text``."""
        found: dict[int, int] = {}
        tried: dict[int, list[int]] = {}
        for at, places in self.pieces.iter(text):
            for number, end in places:
                _, item, edits = self.items[number]
                start = max(0, at + 1 - end - edits)
                # Pieces of one occurrence point to starts at most 2 * edits apart; one look covers them all.
                looks = tried.setdefault(number, [])
                after = bisect_right(looks, start)
                if found.get(number) == 0 or (after and start <= looks[after - 1] + 2 * edits):
                    continue
                looks.insert(after, start)
                window = text[start : start + len(item) + 4 * edits]
                distance = 0 if item in window else best_match(item, window)[0]
                if distance <= edits:
                    found[number] = min(distance, found.get(number, distance))
        return [(self.items[number][0], distance) for number, distance in found.items()]


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Items with a word, in blocks of BLOCK_CHARS, so that no process holds a whole large test set."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if text := normalise(row.text):
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(items: Broadcast, error_rate: float) -> Callable[[str], Column]:
    @F.pandas_udf("array<struct<item_id: long, distance: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items.value, error_rate)
        for texts in batches:
            yield pd.Series(
                [[{"item_id": i, "distance": d} for i, d in finder.find(normalise(text))] for text in texts], dtype=object
            )

    return search


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """doc_id, item_id and distance for every test item that a document holds, up to edits.

    Texts are compared as lower-case words, whole, so case, punctuation and line
    breaks don't matter. Each block of items is one pass over the documents, which
    are not moved. Items and documents without a word match nothing; repeated rows
    of either give one result.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "test-items")
    schema = "doc_id long, item_id long, distance int"
    spark.createDataFrame([], schema).write.parquet(path)
    for items in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)  # at most BLOCK_CHARS characters and one item
        found = documents.select("doc_id", F.inline(_search(shared, error_rate)("text")))
        found.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def _holds_none(items: Broadcast, error_rate: float) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def holds_none(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items.value, error_rate)
        for texts in batches:
            yield pd.Series([not finder.find(normalise(text)) for text in texts], dtype=bool)

    return holds_none


def without_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no test item, judged row by row by their text; no row is moved."""
    for items in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(items)  # at most BLOCK_CHARS characters and one item
        documents = documents.where(_holds_none(shared, error_rate)("text"))
    return documents
