"""Warehouse tables derived from keyed articles (one row per article with fact_id).

Child tables (authors, people, other keywords) are numbered inside each
article by sorting that article's own array, so numbering needs no shuffle:
every child row is produced in the task that holds its article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import (
    blank_to_null,
    clean_page_number,
    full_name,
    person_name_parts,
    publication_date,
    try_int,
    words_in_headline,
    yes_flag,
)
from inkwell.operators.matching import nearest_names
from inkwell.sources.dimensions import SEEDS

MAX_CHILDREN = 999

# Kinds of keywords kept in subject_others, with their subject_id.
OTHER_KINDS = {"organizations": 2, "glocations": 3, "subject": 4}
PERSON_KIND = "persons"

# Article fields holding the three dimension labels, by dimension.
LABEL_FIELDS = {"article_type": "type_of_material", "news_desk": "news_desk", "section_name": "section_name"}


def child_key(fact_id: Column, n: Column) -> Column:
    """fact_id + n / 1000 as DECIMAL(22,3); a load with more than 999 children fails."""
    key = ((fact_id * 1000 + n).cast("decimal(22,0)") / F.lit(1000)).cast("decimal(22,3)")
    return F.when(n > MAX_CHILDREN, F.raise_error(F.lit("an article has more than 999 child rows"))).otherwise(key)


def _numbered(items: Column, keep=None) -> Column:
    """Array elements ordered by (rank, position), null ranks last, as struct(n-1 order, item)."""
    tagged = F.transform(
        items,
        lambda x, i: F.struct(
            x["rank"].try_cast("int").isNull().alias("_rank_null"),
            x["rank"].try_cast("int").alias("_rank"),
            i.alias("_pos"),
            x.alias("item"),
        ),
    )
    if keep is not None:
        tagged = F.filter(tagged, lambda t: keep(t["item"]))
    return F.array_sort(tagged)


def article_ids_table(keyed: DataFrame) -> DataFrame:
    """fact_id and article_id of each keyed article."""
    return keyed.select("fact_id", "article_id")


def article_text_table(keyed: DataFrame) -> DataFrame:
    """fact_id, article_id and the four text fields exactly as in the document."""
    return keyed.select(
        "fact_id",
        "article_id",
        F.col("a.headline.main").alias("headline"),
        F.col("a.abstract").alias("abstract"),
        F.col("a.lead_paragraph").alias("lead_paragraph"),
        F.col("a.web_url").alias("web_url"),
    )


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Fact columns before dimension lookup; the three raw labels are kept as *_label."""
    a = F.col("a")
    keywords = a["keywords"]
    persons = a["byline"]["person"]
    in_print = F.col("in_print")
    return keyed.select(
        "fact_id",
        publication_date(a["pub_date"]).alias("publication_date"),
        try_int(a["word_count"]).alias("word_count"),
        F.when(keywords.isNotNull(), F.size(keywords)).cast("int").alias("total_keywords"),
        F.when(persons.isNotNull(), F.size(persons)).cast("int").alias("total_authors"),
        words_in_headline(a["headline"]["main"]).cast("int").alias("words_in_headline"),
        in_print.alias("in_print"),
        F.when(in_print, clean_page_number(a["print_page"])).cast("float").alias("print_page"),
        F.when(in_print, a["print_section"]).alias("print_section"),
        *[blank_to_null(a[field]).alias(f"{dim}_label") for dim, field in LABEL_FIELDS.items()],
    )


FACT_COLUMNS = [
    "fact_id",
    "publication_date",
    "word_count",
    "total_keywords",
    "total_authors",
    "words_in_headline",
    "in_print",
    "print_page",
    "print_section",
    "article_type_id",
    "news_desk_id",
    "section_name_id",
]


def facts_table(keyed: DataFrame, seeds: dict[str, DataFrame]) -> DataFrame:
    """One fact row per article with dimension ids resolved by nearest name.

    ``seeds`` maps 'article_type', 'news_desk', 'section_name' to the seed tables.
    Only the distinct labels are matched; the fact rows then join the small
    label -> id mappings (AQE broadcasts them when their runtime size is small).
    """
    facts = fact_rows(keyed)
    for dimension, seed_table, id_col, name_col, _ in SEEDS:
        label = f"{dimension}_label"
        mapping = nearest_names(facts, label, seeds[dimension], id_col, name_col).select(
            label, F.col("dimension_id").alias(f"{dimension}_id")
        )
        facts = facts.join(mapping, label, "left")
    return facts.select(*FACT_COLUMNS)


def authors_table(keyed: DataFrame) -> DataFrame:
    """One row per byline person, numbered by (rank, position), names upper-cased."""
    people = _numbered(F.col("a.byline.person"))
    exploded = keyed.select("fact_id", F.posexplode(people).alias("_i", "_t"))
    p = F.col("_t.item")
    return exploded.select(
        child_key(F.col("fact_id"), F.col("_i") + 1).alias("table_id"),
        "fact_id",
        p["role"].alias("author_role"),
        p["rank"].try_cast("int").alias("role_rank"),
        F.upper(p["firstname"]).alias("first_name"),
        F.upper(p["middlename"]).alias("middle"),
        F.upper(p["lastname"]).alias("last_name"),
        p["qualifier"].alias("qualifier"),
    )


def subject_people_table(keyed: DataFrame) -> DataFrame:
    """One row per persons keyword, numbered by (rank, position), with name parts."""
    people = _numbered(F.col("a.keywords"), lambda k: k["name"] == F.lit(PERSON_KIND))
    exploded = keyed.select("fact_id", F.posexplode(people).alias("_i", "_t"))
    k = F.col("_t.item")
    parts = person_name_parts(k["value"])
    return exploded.select(
        child_key(F.col("fact_id"), F.col("_i") + 1).alias("table_id"),
        "fact_id",
        F.lit(1).alias("subject_id"),
        k["rank"].try_cast("int").alias("subject_rank"),
        yes_flag(k["major"]).alias("major_subject"),
        parts["first_name"].alias("first_name"),
        parts["middle"].alias("middle"),
        parts["last_name"].alias("last_name"),
        parts["qualifier"].alias("qualifier"),
    )


def person_names(articles: DataFrame) -> DataFrame:
    """``full_name`` of each persons keyword of ``articles``, which need no fact ids."""
    people = articles.select(F.explode(F.filter("a.keywords", lambda k: k["name"] == F.lit(PERSON_KIND))).alias("k"))
    parts = person_name_parts(F.col("k.value"))
    return people.select(full_name(*[parts[p] for p in ("first_name", "middle", "last_name", "qualifier")]).alias("full_name"))


def subject_id_of(kind: Column) -> Column:
    """subject_id of a keyword kind (2 organizations, 3 glocations, 4 subject)."""
    expr = None
    for name, sid in OTHER_KINDS.items():
        expr = (F.when(kind == name, F.lit(sid)) if expr is None else expr.when(kind == name, F.lit(sid)))
    return expr


def subject_others_table(keyed: DataFrame) -> DataFrame:
    """One row per organizations, glocations or subject keyword, numbered together."""
    others = _numbered(F.col("a.keywords"), lambda k: k["name"].isin(*OTHER_KINDS))
    exploded = keyed.select("fact_id", F.posexplode(others).alias("_i", "_t"))
    k = F.col("_t.item")
    return exploded.select(
        child_key(F.col("fact_id"), F.col("_i") + 1).alias("table_id"),
        "fact_id",
        subject_id_of(k["name"]).cast("int").alias("subject_id"),
        k["rank"].try_cast("int").alias("subject_rank"),
        yes_flag(k["major"]).alias("major_subject"),
        F.upper(k["value"]).alias("subject"),
    )
