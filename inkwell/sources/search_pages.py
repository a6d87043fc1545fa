"""Landed search-result pages: fixed-schema parsing, usable pages, documents, rejects.

A landed page is one fetch of one result page of a location search. Its body is
the JSON text returned by the search service. Parsing happens inside the scan's
tasks (``from_json`` with a fixed schema), so no page ever leaves its partition
until a later aggregation needs it, and repeated landings of the same page are
collapsed by the aggregations that consume the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value read as a string keeps its JSON text, so one field of an unexpected type spoils nothing beside it.
STRICT = {"allowSingleQuotes": "false"}

KEYWORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("rank", T.StringType()),
    T.StructField("major", T.StringType()),
])

PERSON = T.StructType([
    T.StructField("firstname", T.StringType()),
    T.StructField("middlename", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("organization", T.StringType()),
    T.StructField("rank", T.StringType()),
])

# The article fields the warehouse uses. Scalars are read as text and cast
# afterwards, so a number written as a string does not silently become null.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("web_url", T.StringType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("pub_date", T.StringType()),
    T.StructField("word_count", T.StringType()),
    T.StructField("headline", T.StructType([
        T.StructField("main", T.StringType()),
        T.StructField("kicker", T.StringType()),
        T.StructField("print_headline", T.StringType()),
    ])),
    T.StructField("abstract", T.StringType()),
    T.StructField("lead_paragraph", T.StringType()),
    T.StructField("print_page", T.StringType()),
    T.StructField("print_section", T.StringType()),
    T.StructField("news_desk", T.StringType()),
    T.StructField("section_name", T.StringType()),
    T.StructField("type_of_material", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("keywords", T.ArrayType(KEYWORD)),
    T.StructField("byline", T.StructType([
        T.StructField("original", T.StringType()),
        T.StructField("person", T.ArrayType(PERSON)),
        T.StructField("organization", T.StringType()),
    ])),
])

PAGE_COLUMNS = ["page_id", "crawl_id", "query_state", "page_number", "fetched_at"]


def article_fields(*names: str) -> T.StructType:
    """The article schema cut down to ``_id`` and the named top-level fields (parse only what is used)."""
    keep = {"_id", *names}
    return T.StructType([f for f in ARTICLE_SCHEMA.fields if f.name in keep])


ID_SCHEMA = article_fields()

REASON_HTTP = "http_status"
REASON_JSON = "invalid_json"
REASON_DOCS = "no_docs"
REASON_ID = "bad_id"


def _is_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value; repeated keys are allowed.

    The first test allows single quotes, raw line breaks and text that closes the brackets around it; the
    second takes empty text for a missing value.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)
    return one_value & F.try_parse_json(F.concat(F.lit('{"v": '), text, F.lit("}"))).isNotNull()


def _envelope(pages: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with ``valid`` (body is one JSON value), ``docs`` (JSON text of each of response.docs) and ``hits``."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    response = F.from_json("body", "response struct<docs: array<string>, meta: string>", STRICT)["response"]
    return (
        pages.withColumn("_response", response)
        .withColumn("valid", _is_json(F.col("body")))
        .withColumn("docs", F.col("_response.docs"))
        .withColumn("hits", F.from_json("_response.meta", "hits string", STRICT)["hits"].try_cast("int"))
        .select(*columns, "valid", "docs", "hits")
    )


def classify_fetches(pages: DataFrame) -> DataFrame:
    """Parse each landed fetch's envelope and say whether it can be loaded.

    Adds ``docs`` (JSON text of each of ``response.docs``), ``hits`` and ``reason``:
    null for a usable fetch, else ``http_status`` (not 200), ``invalid_json``
    (body is not JSON) or ``no_docs`` (``response.docs`` missing or not an array).
    """
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), F.lit(REASON_HTTP))
        .when(~F.col("valid"), F.lit(REASON_JSON))
        .when(F.col("docs").isNull(), F.lit(REASON_DOCS))
    )
    return _envelope(pages, *pages.columns).withColumn("reason", reason).drop("valid")


def rejected_fetches(pages: DataFrame) -> DataFrame:
    """One row per distinct page_id whose fetch cannot be loaded, with its reason."""
    return (
        classify_fetches(pages.select(*PAGE_COLUMNS, "http_status", "body"))
        .where(F.col("reason").isNotNull())
        .select("page_id", "query_state", "page_number", "fetched_at", "reason")
        .distinct()
    )


def article_id_of(raw_id: Column) -> Column:
    """Text after the last '/' of an article's ``_id``; null when it cannot name an article."""
    ok = raw_id.contains("/") & ~raw_id.endswith("/")
    return F.when(ok, F.substring_index(raw_id, "/", -1))


def rejected_rows(pages: DataFrame) -> DataFrame:
    """Fetches that cannot be loaded (null position) and documents that name no article, with the reason.

    Each body and each document is parsed once for both. One row per distinct page_id and position.
    """
    fetches = classify_fetches(pages.select(*PAGE_COLUMNS, "http_status", "body"))
    raw_ids = F.transform("docs", lambda doc: F.from_json(doc, ID_SCHEMA)["_id"])
    bad_id = F.lit(REASON_ID).alias("reason")
    places = F.transform(raw_ids, lambda raw, i: F.when(article_id_of(raw).isNull(), F.struct(i.alias("position"), bad_id)))
    page = F.array(F.struct(F.lit(None).cast("int").alias("position"), F.col("reason").alias("reason")))
    rejected = F.when(F.col("reason").isNotNull(), page).otherwise(F.filter(places, lambda place: place.isNotNull()))
    return fetches.select("page_id", "query_state", "page_number", "fetched_at", F.explode(rejected).alias("_r")).select(
        "page_id", "_r.position", "query_state", "page_number", "fetched_at", "_r.reason"
    ).distinct()


def document_occurrences(pages: DataFrame, schema: T.StructType = ARTICLE_SCHEMA, print_keys: bool = True) -> DataFrame:
    """Every document of every usable fetch, parsed; map-side only (no shuffle).

    Columns: the page columns, ``position`` (0-based index in ``response.docs``),
    ``raw_id``, ``article_id`` (null for a rejected document), ``a`` (the parsed
    article struct, with the fields of ``schema``) and ``in_print`` (both print
    keys present, even if null; always false when ``print_keys`` is off).
    Repeated landings of one page appear once per landing; consumers collapse them
    with ``distinct()`` over narrow projections (copies are identical, so grouping
    by every projected column is a hash aggregate with map-side combining).

    Each body is parsed once for its envelope and each document once for its
    fields and once for its key names. Unusable fetches explode a null array
    instead of being filtered, and documents are parsed inside ``transform``
    before the explode, so no later filter can be pushed down in a way that
    would repeat a parse.
    """
    fetches = _envelope(pages, *PAGE_COLUMNS, "http_status")
    usable = F.col("http_status").eqNullSafe(200) & F.col("valid") & F.col("docs").isNotNull()

    def parse(doc: Column) -> Column:
        in_print = F.lit(False)
        if print_keys:
            # One expression names the keys once; two tests for a name would read the document twice.
            found = F.array_intersect(F.json_object_keys(doc), F.array(F.lit("print_page"), F.lit("print_section")))
            in_print = F.coalesce(F.size(found) == 2, F.lit(False))
        return F.struct(F.from_json(doc, schema).alias("a"), in_print.alias("in_print"))

    parsed = F.transform(F.col("docs"), parse)
    exploded = fetches.select(*PAGE_COLUMNS, F.posexplode(F.when(usable, parsed)).alias("position", "item"))
    return exploded.select(
        *PAGE_COLUMNS,
        F.col("position").cast("int").alias("position"),
        F.col("item.a").alias("a"),
        F.col("item.in_print").alias("in_print"),
        F.col("item.a._id").alias("raw_id"),
        article_id_of(F.col("item.a._id")).alias("article_id"),
    )


def usable_documents(pages: DataFrame, schema: T.StructType = ARTICLE_SCHEMA, print_keys: bool = True) -> DataFrame:
    """Documents that name an article (see ``document_occurrences``)."""
    return document_occurrences(pages, schema, print_keys).where(F.col("article_id").isNotNull())


def read_search_pages(pages: DataFrame) -> DataFrame:
    """One row per (page_id, position) of usable fetches, with the article id and headline."""
    return (
        usable_documents(pages, article_fields("headline"), print_keys=False)
        .select(
            "page_id",
            "position",
            "query_state",
            "fetched_at",
            "article_id",
            F.col("a.headline.main").alias("headline"),
        )
        .distinct()
    )
