"""Lexicon scoring and weak labels for the headline corpus.

Texts and terms are cut into the same parts: runs of word characters, and single
other characters. A term can only occur where its first part does, so lines and
terms are joined on that part; the terms found in a line are then taken from left
to right. A lexicon of any size works, and Spark broadcasts a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import WORD_CHAR

_PART = f"{WORD_CHAR}+|[^{WORD_CHAR[1:]}"


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PART), F.lit(0))


def _touches(a: Column, b: Column) -> Column:
    """Whether ``a`` is a run of word characters right beside ``b``, which is none; ``b`` can't be the edge of a term then."""
    return a.rlike(f"^{WORD_CHAR}") & ~b.rlike(f"^{WORD_CHAR}")


def _terms(lexicon: DataFrame) -> DataFrame:
    """first_part, term (its parts) and valence of each term that isn't empty."""
    parts = lexicon.where(F.length("term") > 0).select(_parts(F.col("term")).alias("_term"), F.col("valence").alias("_valence"))
    return parts.withColumn("_first", F.col("_term")[0])


def _total(found: Column) -> Column:
    """Sum of the valences of terms (start, -size, valence) in order, each beginning after the last one taken."""
    nothing = F.struct(F.lit(0).alias("free"), F.lit(0).cast("long").alias("total"))

    def take(state: Column, term: Column) -> Column:
        taken = F.struct(
            (term["start"] - term["minus_size"]).alias("free"), (state["total"] + term["valence"].cast("long")).alias("total")
        )
        return F.when(term["start"] >= state["free"], taken).otherwise(state)

    return F.aggregate(F.array_sort(found), nothing, take, lambda state: state["total"].cast("double"))


def with_lexicon_score(lines: DataFrame, lexicon: DataFrame, text: str = "headline_text") -> DataFrame:
    """Add ``lexicon_score`` to distinct ``lines``: the sum of the valences of the terms in ``text``.

    Case is ignored in the text. At each place the longest term counts, and the
    search goes on after it; a term is no part of a longer word. The score is 0
    without a term and null for a null text. ``lexicon`` has term and valence.
    """
    terms = _terms(lexicon)
    longest = terms.agg(F.max(F.size("_term"))).first()[0] or 0
    edge = F.array(F.lit(""))
    inner = F.coalesce(_parts(F.lower(F.col(text))), F.array().cast("array<string>"))
    # Each window holds the part before a place and as many after it as the longest term and its next part need.
    window = F.slice("_parts", F.greatest("_start", F.lit(1)), longest + 2)
    placed = (
        lines.withColumn("_parts", F.concat(edge, inner, edge))
        .select(*lines.columns, "_parts", F.posexplode("_parts").alias("_start", "_first"))
        .select(*lines.columns, "_start", "_first", window.alias("_window"))
    )
    size = F.size("_term")
    before, last, after = F.col("_window")[0], F.element_at("_term", -1), F.get("_window", size + 1)
    occurs = (
        (placed["_first"] == terms["_first"])
        & (F.slice("_window", 2, size) == F.col("_term"))
        & ~_touches(before, terms["_first"])
        & ~_touches(after, last)
    )
    term = F.struct(F.col("_start").alias("start"), (-size).alias("minus_size"), F.col("_valence").alias("valence"))
    found = F.when(F.col("_term").isNotNull(), term)
    # Places without a term are dropped before the lines are put together again; place 0 keeps lines without any.
    return (
        placed.join(terms, occurs, "left")
        .where((F.col("_start") == 0) | F.col("_term").isNotNull())
        .select(*lines.columns, found.alias("_term_found"))
        .groupBy(*lines.columns)
        .agg(F.collect_list("_term_found").alias("_found"))
        .select(*lines.columns, F.when(F.col(text).isNotNull(), _total(F.col("_found"))).alias("lexicon_score"))
    )


def weak_label(score: Column) -> Column:
    """-1 for a missing score, 1 above 0, else 0 (neutral counts as not positive)."""
    return F.when(score.isNull(), F.lit(-1)).when(score > 0, F.lit(1)).otherwise(F.lit(0))


def distinct_lines(corpus: DataFrame) -> DataFrame:
    """One row per line_no (lines delivered twice are identical rows)."""
    return corpus.select("line_no", "headline_text").distinct()


def score_corpus(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct corpus lines with their lexicon score."""
    return with_lexicon_score(distinct_lines(corpus), lexicon)


def label_corpus(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct corpus lines with lexicon score and weak label."""
    scored = score_corpus(corpus, lexicon)
    return scored.withColumn("label", weak_label(F.col("lexicon_score")).cast("int"))
