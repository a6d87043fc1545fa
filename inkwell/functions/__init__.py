"""Column -> Column helpers. All are built-in Spark expressions (no Python UDFs)."""

from inkwell.functions.scalars import (
    blank_to_null,
    clean_page_number,
    full_name,
    person_name_parts,
    publication_date,
    publication_timestamp,
    title_case,
    try_int,
    words_in_headline,
    yes_flag,
)
