"""Main text of web pages by differencing each page with its nearest neighbours on the same host.

Pages of a host are ordered by URL path, and each is aligned with the nearest page
before and after it that has another article, by the longest common subsequence of
their lines. Copies and revisions of a page are passed over, however many there are.
Lines the others share are the site's template and go. Menus, adverts and footers count as shared when
both pages have one in that place, whatever its words. Lines of a declared
article are never template: two copies of an article share them rightly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import zip_longest

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.page_lines import ARTICLE, FURNITURE, OTHER, page_lines
from inkwell.operators.ranking import consecutive_ids
from inkwell.session import scratch_dir

_ANY_FURNITURE = -1
#: A line's number has its length in the low bits.
_LENGTH = 0xFFFF
#: Pages without a declared article are copies if they share this part of the shorter one's text.
COPY_SHARE = 0.7
#: Rows of one task when runs of copies are looked for.
_STRETCH = 100_000
_HOST = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"


def common_subsequence(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Places (in a, in b) of a longest common subsequence, by bit vectors with one row for each line of ``a``."""
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    row, ones = (1 << len(b)) - 1, (1 << len(b)) - 1
    rows = [row]
    for line in a:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & ones
        rows.append(row)
    # A cleared bit j means that line j of b raises the length reached by a's lines so far.
    pairs, j = [], len(b) - 1
    for i in range(len(a) - 1, -1, -1):
        while j >= 0 and rows[i + 1] >> j & 1:
            j -= 1
        if j < 0:
            break
        if rows[i] >> j & 1:
            pairs.append((i, j))
            j -= 1
    return pairs[::-1]


def _size(lines: Iterable[int]) -> int:
    """Characters of the ordinary lines among ``lines``."""
    return sum(line & _LENGTH for line in lines if line != _ANY_FURNITURE)


def is_copy(lines: Sequence[int], other: Sequence[int], shared: Sequence[int] | None = None) -> bool:
    """Whether two pages have the same article, up to some changed lines. ``shared`` has the places they share, if known."""
    if shared is None:
        shared = [i for i, _ in common_subsequence(lines, other)]
    return _size(lines[i] for i in shared) >= max(COPY_SHARE * min(_size(lines), _size(other)), 1)


def template_lines(
    lines: Sequence[int], neighbours: Sequence[Sequence[int] | None], declared: bool, others_declared: Sequence[bool | None] = ()
) -> list[int]:
    """Places of ``lines`` that a neighbour shares.

    If neither page declares its article, a neighbour that is a copy of the page
    shows nothing about the template.
    """
    found: set[int] = set()
    for other, other_declared in zip_longest(neighbours, others_declared):
        shared = [i for i, _ in common_subsequence(lines, other)] if other is not None else []
        if declared or other_declared or (shared and not is_copy(lines, other, shared)):
            found.update(shared)
    return sorted(found)


def _signature(html: str | None) -> tuple[list[int], bool]:
    """One number for each line outside a declared article, and whether there is one."""
    lines = page_lines(html)
    keys = [
        _ANY_FURNITURE if place == FURNITURE else xxhash.xxh64_intdigest(text) >> 1 & ~_LENGTH | min(len(text), _LENGTH)
        for place, text in lines
        if place != ARTICLE
    ]
    return keys, len(keys) < len(lines)


def _article(html: str | None, template: Sequence[int] | None) -> str:
    """The page's lines without its template, as paragraphs.

    What the neighbours don't show to be template is then held against the
    page's own markup: furniture goes, and so does text outside a declared article.
    """
    lines = page_lines(html)
    gone = set(template if template is not None else ())
    places = [place for place, _ in lines]
    outside = [i for i, place in enumerate(places) if place != ARTICLE]
    shared = {line for number, line in enumerate(outside) if number in gone}
    wanted = ARTICLE if ARTICLE in places else OTHER
    return "\n\n".join(text for i, (place, text) in enumerate(lines) if i not in shared and place == wanted)


def _beyond_copies(placed: DataFrame) -> DataFrame:
    """place, and the places ``left`` and ``right`` of the run of copies that it stands in.

    Runs are followed in stretches of places, so one of any length is spread over
    tasks; only one row for each stretch is then put in order.
    """

    @F.pandas_udf("boolean")
    def copy(lines: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([is_copy(a, b) for a, b in zip(lines, other, strict=True)], dtype=bool)

    loose = placed.where(~F.col("declared"))
    last = loose.select((F.col("place") + 1).alias("place"), F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    again = loose.join(last, "place").where(F.col("host") == F.col("_host")).where(copy("lines", "_lines"))
    path = scratch_dir(placed.sparkSession, "page-runs")
    starts = placed.select("place").join(again.select("place", F.lit(True).alias("again")), "place", "left")
    starts.select("place", F.when(F.col("again").isNull(), F.col("place")).alias("start")).write.parquet(path)
    stored = placed.sparkSession.read.parquet(path).withColumn("stretch", F.floor(F.col("place") / _STRETCH))

    so_far = Window.partitionBy("stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    to_come = Window.partitionBy("stretch").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    ends = stored.groupBy("stretch").agg(F.max("start").alias("last"), F.min("start").alias("first"))
    ends = ends.select("stretch", F.max("last").over(earlier).alias("earlier"), F.min("first").over(later).alias("later"))
    found = stored.select("place", "stretch", F.max("start").over(so_far).alias("start"), F.min("start").over(to_come).alias("next"))
    return found.join(F.broadcast(ends), "stretch").select(
        "place", (F.coalesce("start", "earlier") - 1).alias("left"), F.coalesce("next", "later").alias("right")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text, paragraphs joined by empty lines), one row for each input row.

    A null page has empty text. A page without a url, or alone on its host, is
    judged by its own markup. Neighbours meet by their place in one order of all
    urls, so a host with most of the pages is spread like any other; only numbers
    that stand for lines are compared, and pages are moved once.
    """
    key = F.xxhash64("page_id", "url", "html")

    @F.pandas_udf("lines array<long>, declared boolean")
    def signature(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_signature(x) for x in html], columns=["lines", "declared"])

    signed = (
        pages.where("url is not null")
        .select(key.alias("page"), F.lower(F.regexp_extract("url", _HOST, 1)).alias("host"), F.regexp_extract("url", _HOST, 2).alias("path"), signature("html").alias("s"))
        .select("page", "host", "path", "s.*")
    )
    placed = consecutive_ids(signed, ["host", "path", "page"], "place")
    beside = placed.select("place", F.struct("page", "host", "lines", "declared").alias("beside"))
    near = (
        placed.join(_beyond_copies(placed), "place")
        .join(beside.select(F.col("place").alias("left"), F.col("beside").alias("before")), "left", "left")
        .join(beside.select(F.col("place").alias("right"), F.col("beside").alias("after")), "right", "left")
    )

    def of(side: str, what: str) -> Column:
        other = F.col(side)
        return F.when((other["host"] == F.col("host")) & (other["page"] != F.col("page")), other[what])

    @F.pandas_udf("array<int>")
    def template(
        lines: pd.Series, declared: pd.Series, before: pd.Series, after: pd.Series, first: pd.Series, second: pd.Series
    ) -> pd.Series:
        rows = zip(lines, declared, before, after, first, second, strict=True)
        return pd.Series([template_lines(x, (b, a), d, (f is True, s is True)) for x, d, b, a, f, s in rows], dtype=object)

    sides = [of(side, what) for what in ("lines", "declared") for side in ("before", "after")]
    templates = near.select(F.col("page").alias("_page"), template("lines", "declared", *sides).alias("_template")).dropDuplicates(
        ["_page"]
    )

    @F.pandas_udf("string")
    def article(html: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([_article(x, t) for x, t in zip(html, gone, strict=True)], dtype=object)

    return (
        pages.select("page_id", "url", "html", key.alias("_page"))
        .join(templates, "_page", "left")
        .select("page_id", "url", article("html", "_template").alias("text"))
    )
