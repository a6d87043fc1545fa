"""One row per article from its first-seen landed copy, with a dense fact id.

The first-seen copy of an article is the one with the least
(fetched_at, page_id, position). Picking it is an aggregation (``min_by``), not
a window: partial aggregation collapses repeated landings inside each map task,
so an article that appears under many states (or a page landed many times)
cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.ranking import consecutive_ids

FIRST_FACT_ID = 1000
SEEN_KEY = ["fetched_at", "page_id", "position"]
# Crawl runs loaded together: an earlier run's copy comes first, whenever it was fetched.
RUN_KEY = ["crawl_id", *SEEN_KEY]


def first_seen_key(order: Sequence[str] = SEEN_KEY):
    """The ordering key of a landed copy: (fetched_at, page_id, position)."""
    return F.struct(*[F.col(c) for c in order])


def first_seen_articles(documents: DataFrame, order: Sequence[str] = SEEN_KEY) -> DataFrame:
    """Collapse usable documents to their first-seen copy per ``article_id``.

    Columns: article_id, seen (struct of the columns of ``order``),
    first_crawl_id, first_query_state, a (parsed article), in_print.
    """
    payload = F.struct(
        F.col("crawl_id").alias("first_crawl_id"),
        F.col("query_state").alias("first_query_state"),
        F.col("a"),
        F.col("in_print"),
    )
    picked = documents.groupBy("article_id").agg(
        F.min(first_seen_key(order)).alias("seen"),
        F.min_by(payload, first_seen_key(order)).alias("p"),
    )
    return picked.select("article_id", "seen", "p.*")


def latest_articles(documents: DataFrame) -> DataFrame:
    """Usable documents' latest copy per ``article_id``: article_id, seen, a and in_print."""
    picked = documents.groupBy("article_id").agg(
        F.max(first_seen_key()).alias("seen"), F.max_by(F.struct("a", "in_print"), first_seen_key()).alias("p")
    )
    return picked.select("article_id", "seen", "p.*")


def first_seen_keys(documents: DataFrame) -> DataFrame:
    """Narrow form: article_id, seen, occurrences (document rows, each (page_id, position) once).

    Landed copies of a page are identical rows, so ``distinct`` over the narrow
    projection removes them with a hash aggregate before the per-article step.
    """
    return (
        documents.select("article_id", "page_id", "position", "fetched_at")
        .distinct()
        .groupBy("article_id")
        .agg(F.min(first_seen_key()).alias("seen"), F.count(F.lit(1)).alias("occurrences"))
    )


def assign_fact_ids(articles: DataFrame, start=FIRST_FACT_ID, name: str = "fact_id") -> DataFrame:
    """Dense ids from ``start`` in first-seen order (``seen`` is unique per article).

    The articles are stored in that order with their numbers, so every table made
    of them reads only the fields it needs, without another join or shuffle.
    """
    order = [F.col("seen")[field] for field in articles.schema["seen"].dataType.fieldNames()]
    return consecutive_ids(articles, order, name, start).select(name, *articles.columns)


def keyed_articles(documents: DataFrame, start=FIRST_FACT_ID) -> DataFrame:
    """First-seen article rows with ``fact_id`` (the input of every warehouse table)."""
    return assign_fact_ids(first_seen_articles(documents), start)


def article_keys(documents: DataFrame, start=FIRST_FACT_ID) -> DataFrame:
    """Narrow keyed articles: article_id, seen, occurrences, fact_id."""
    return assign_fact_ids(first_seen_keys(documents), start)


def extract_articles(documents: DataFrame) -> DataFrame:
    """fact_id, article_id, first_page_id, first_position, occurrences."""
    return article_keys(documents).select(
        "fact_id",
        "article_id",
        F.col("seen.page_id").alias("first_page_id"),
        F.col("seen.position").alias("first_position"),
        "occurrences",
    )
