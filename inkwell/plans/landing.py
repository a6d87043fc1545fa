"""Reports over the landed search pages: parsing, rejects, crawl health, search hits.

Every function takes (spark, folder of landed tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.functions import publication_date, publication_timestamp
from inkwell.operators.articles import first_seen_articles
from inkwell.plans import ingest
from inkwell.session import scratch_dir
from inkwell.sources import search_pages as sp
from inkwell.sources.tables import Tables
from inkwell.sources.warehouse import Warehouse

HOUSE_SOURCE = "The Morning Ledger"
SINCE = "2000-01-01"
NOT_SEARCHED = ["Puerto Rico", "District of Columbia"]
RESULTS_PER_STATE = 100
RESULTS_PER_PAGE = 10


def read_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (page_id, position) of usable fetches."""
    return sp.read_search_pages(Tables(spark, folder).search_pages)


def reject_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed fetch that cannot be loaded, with its reason, as stored in a fresh quarantine table."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    ingest.write_quarantine(Tables(spark, folder).search_pages, warehouse)
    fetches = warehouse.read(ingest.QUARANTINE).where(F.col("position").isNull())  # the others are single documents
    return fetches.drop("position")


def fetch_summary(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch: page columns, status, reason, document count, hits."""
    classified = sp.classify_fetches(pages.select(*sp.PAGE_COLUMNS, "http_status", "body"))
    return classified.select(
        "page_id",
        "crawl_id",
        "query_state",
        "page_number",
        "http_status",
        "reason",
        F.when(F.col("reason").isNull(), F.size("docs")).alias("n_docs"),
        F.when(F.col("reason").isNull(), F.col("hits")).alias("hits"),
    ).distinct()


def crawl_coverage(pages: DataFrame) -> DataFrame:
    """Per queried state: fetches, rate limits, unusable fetches, usable pages, documents, articles, largest hit count."""
    fetches = fetch_summary(pages)
    usable = F.col("reason").isNull()
    per_state = fetches.groupBy("query_state").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.count_if(~usable).alias("unusable"),
        F.count_distinct(F.when(usable, F.struct("crawl_id", "page_number"))).alias("usable_pages"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("documents"),
        F.max("hits").cast("int").alias("max_hits"),
    )
    articles = (
        sp.usable_documents(pages, sp.ID_SCHEMA, print_keys=False)
        .select("query_state", "article_id")
        .distinct()
        .groupBy("query_state")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    return per_state.join(articles, "query_state", "left").select(
        "query_state",
        "fetches",
        "rate_limited",
        "unusable",
        "usable_pages",
        "documents",
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
        "max_hits",
    )


def crawl_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl health per queried state: fetches, failures, usable pages, documents, articles."""
    return crawl_coverage(Tables(spark, folder).search_pages)


def state_overlap(pages: DataFrame) -> DataFrame:
    """Articles and document rows by the number of distinct queried states an article appears under."""
    docs = sp.read_search_pages(pages)
    per_article = docs.groupBy("article_id").agg(
        F.count_distinct("query_state").cast("int").alias("states_per_article"),
        F.count(F.lit(1)).alias("documents"),
    )
    return per_article.groupBy("states_per_article").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("documents").cast("long").alias("documents")
    )


def article_state_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many articles appear under 1, 2, ... queried states, with their document rows."""
    return state_overlap(Tables(spark, folder).search_pages)


def searched_states(regions: DataFrame) -> DataFrame:
    """Upper-cased region names a location search is run for."""
    return (
        regions.where(~F.col("region_name").isin(*NOT_SEARCHED))
        .select(F.upper("region_name").alias("state"))
        .distinct()
    )


def search_hits(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """(state, article_id, pub_ts) for house articles since 2000 carrying the state as a location."""
    docs = sp.usable_documents(pages, sp.article_fields("source", "pub_date", "keywords"), print_keys=False)
    articles = first_seen_articles(docs)
    a = F.col("a")
    eligible = articles.where(
        (a["source"] == HOUSE_SOURCE) & (publication_date(a["pub_date"]) >= F.lit(SINCE).cast("date"))
    )
    locations = eligible.select(
        "article_id",
        publication_timestamp(a["pub_date"]).alias("pub_ts"),
        F.explode(F.filter(a["keywords"], lambda k: k["name"] == "glocations")).alias("k"),
    ).select("article_id", "pub_ts", F.upper(F.trim(F.col("k.value"))).alias("state"))
    states = searched_states(regions)
    return locations.join(states, "state", "left_semi").select("state", "article_id", "pub_ts").distinct()


def search_filter_hits(spark: SparkSession, folder: str) -> DataFrame:
    """House articles since 2000 that carry a searched state as a location keyword, per state."""
    t = Tables(spark, folder)
    return search_hits(t.search_pages, t.regions)


def paginate(hits: DataFrame, per_state: int = RESULTS_PER_STATE, per_page: int = RESULTS_PER_PAGE) -> DataFrame:
    """Newest ``per_state`` hits per state (ties by article id), as (state, page, position, article_id).

    ``row_number() <= k`` is planned with a per-task group limit before the
    shuffle, so a state with most of the hits still ships only k rows per task.
    """
    w = Window.partitionBy("state").orderBy(F.col("pub_ts").desc(), F.col("article_id").asc())
    ranked = hits.where(F.col("pub_ts").isNotNull()).withColumn("rn", F.row_number().over(w))
    kept = ranked.where(F.col("rn") <= per_state)
    return kept.select(
        "state",
        ((F.col("rn") - 1) / per_page).cast("int").alias("page"),
        ((F.col("rn") - 1) % per_page).cast("int").alias("position"),
        "article_id",
    )


def land_result_pages(result_pages: DataFrame, path: str) -> None:
    """Write one JSON file per (state, page), grouped in one folder per state."""
    (
        result_pages.repartition("state", "page")
        .sortWithinPartitions("state", "page", "position")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("state", "page")
        .json(path)
    )


def paginate_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the per-state result pages (newest hundred hits, ten per page) and land them."""
    t = Tables(spark, folder)
    pages = paginate(search_hits(t.search_pages, t.regions))
    path = scratch_dir(spark, "result-pages")
    land_result_pages(pages, path)
    return spark.read.schema("article_id string, position int, state string, page int").json(path).select(*pages.columns)


def approx_distinct_articles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct articles per queried state (1% relative standard deviation)."""
    docs = sp.usable_documents(Tables(spark, folder).search_pages, sp.ID_SCHEMA, print_keys=False)
    return docs.groupBy("query_state").agg(
        F.approx_count_distinct("article_id", rsd=0.01).cast("double").alias("approx_articles")
    )


REVISED_FIELDS = ["word_count", "headline", "news_desk", "section_name", "type_of_material"]


def refetch_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that differ between landed copies of the same article.

    One row per (article_id, field) whose usable copies (distinct page_id,
    position) carry more than one value, null counting as a value: the value
    of the first-seen copy, the value of the latest copy (greatest fetched_at,
    page_id, position), the number of copies and of distinct values. Shows
    which late re-fetches revised an article after it was first stored.
    """
    pages = Tables(spark, folder).search_pages
    schema = sp.article_fields("word_count", "headline", "news_desk", "section_name", "type_of_material")
    docs = sp.usable_documents(pages, schema, print_keys=False)
    values = docs.select(
        "article_id",
        F.struct("fetched_at", "page_id", "position").alias("seen"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        (F.col("a.headline.main") if f == "headline" else F.col("a")[f]).alias("value"),
                    )
                    for f in REVISED_FIELDS
                ]
            )
        ).alias("v"),
    ).select("article_id", "seen", "v.field", "v.value").distinct()
    per_field = values.groupBy("article_id", "field").agg(
        F.min_by("value", "seen").alias("first_value"),
        F.max_by("value", "seen").alias("latest_value"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("value")).alias("variants"),
    )
    return per_field.where(F.col("variants") > 1)
