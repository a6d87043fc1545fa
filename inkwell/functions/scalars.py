"""Scalar column functions for cleaning article fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name suffixes treated as a qualifier when they end a person keyword.
QUALIFIERS = ["JR", "SR", "II", "III", "IV", "V"]

# Labels that mean "no value" for desk, section and type.
BLANK_LABELS = ["", "None"]


def try_int(c: Column) -> Column:
    """Integer value of a column, null where it does not convert."""
    return c.try_cast("int")


def publication_date(pub_date: Column) -> Column:
    """Calendar date of the first 10 characters (the date in the text's own offset)."""
    head = F.substring(pub_date, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def publication_timestamp(pub_date: Column) -> Column:
    """Instant of ``pub_date`` read in its own offset; a bare date is midnight UTC."""
    bare = F.concat(pub_date, F.lit("T00:00:00+0000"))
    return F.coalesce(
        F.try_to_timestamp(pub_date, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
        F.try_to_timestamp(pub_date, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(pub_date, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
        F.try_to_timestamp(pub_date, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.when(pub_date.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(bare, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))),
    )


def words_in_headline(headline: Column) -> Column:
    """Pieces of the headline split on each single space: '' is 1, 'a  b' is 3."""
    return F.when(headline.isNotNull(), F.size(F.split(headline, " ", -1)))


def blank_to_null(label: Column) -> Column:
    """Null for '', the text 'None' and null; the label otherwise (case kept)."""
    return F.when(~label.isin(*BLANK_LABELS), label)


def clean_page_number(raw: Column) -> Column:
    """Print page as a number: '7' is 7.0, '25A' is 25.0, '' / 'A12' / null are null."""
    whole = raw.try_cast("float")
    cut = F.substring(raw, F.lit(1), F.length(raw) - 1)
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("float")).otherwise(
        F.coalesce(whole, cut.try_cast("float"))
    )


def yes_flag(flag: Column) -> Column:
    """True only for exactly 'Y'; anything else, null included, is false."""
    return flag.eqNullSafe("Y")


def person_name_parts(value: Column) -> Column:
    """Split 'Last, First Middle Qualifier' into a struct of name parts.

    last_name is the upper-cased text before the first comma (all of it when
    there is none). The text after the last comma is upper-cased, reduced to
    ASCII letters and spaces and split into tokens; a final JR, SR, II, III, IV
    or V is the qualifier, the first remaining token is first_name and, with
    two or more remaining, the last one is middle.
    """
    last = F.upper(F.substring_index(value, ",", 1))
    rest = F.upper(F.substring_index(value, ",", -1))
    letters = F.trim(F.regexp_replace(rest, "[^A-Z ]", ""))
    tokens = F.array_remove(F.split(letters, " +"), "")
    n = F.size(tokens)
    has_q = (n > 0) & F.element_at(tokens, -1).isin(*QUALIFIERS)
    names = F.when(has_q, F.slice(tokens, 1, n - 1)).otherwise(tokens)
    return F.when(
        value.isNotNull(),
        F.struct(
            F.get(names, 0).alias("first_name"),
            F.when(F.size(names) >= 2, F.element_at(names, -1)).alias("middle"),
            last.alias("last_name"),
            F.when(has_q, F.element_at(tokens, -1)).alias("qualifier"),
        ),
    )


def title_case(text: Column) -> Column:
    """Each maximal run of letters gets an upper-case first letter and lower-case rest.

    Any non-letter ends a run, so 'WINSTON-SALEM (NC)' becomes 'Winston-Salem (Nc)'.
    (Spark's ``initcap`` only breaks at spaces.)
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def full_name(first: Column, middle: Column, last: Column, qualifier: Column) -> Column:
    """Parts joined by single spaces, skipping nulls (empty strings are kept)."""
    return F.concat_ws(" ", first, middle, last, qualifier)
