"""Quality rules for documents, run as a cascade: the rule that rejects most per second of work comes first.

Everything is a DataFrame expression, so statistics and rules run inside the
scan's tasks and no row moves.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
_WHITE_RUN = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Documents measured to order the rules.
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document, over the columns ``text`` and STATISTICS."""

    name: str
    rejects: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Words of a text: runs of characters other than space, tab, line and page breaks."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WHITE_RUN))


def _repeated_window_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours; the positions of
    repeated windows, sorted again, then give the words they cover.
    """

    def hashed(w: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(w) - 3),
                lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")),
            )
        )

    def repeated(s: Column) -> Column:
        def position(x: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(s, k - 1)["h"])
            after = F.get(s, k + 1)["h"]
            same = F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))
            return F.when(same, x["i"])

        return F.sort_array(F.array_compact(F.transform(s, position)))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    counted = _let(words, lambda w: _let(_let(hashed(w), repeated), covered))
    return F.when(F.size(words) >= 4, counted).otherwise(F.lit(0).cast("long"))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add STATISTICS (long) of the column ``text``; a null text has none of anything.

    n_words and word_chars count words and the characters in them, n_symbols
    the characters of SYMBOLS, n_dup_lines the lines with a word that equal an
    earlier line, n_repeat_words the words in 3-word windows found twice or more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    words = F.col("_words")
    return (
        documents.drop(*STATISTICS)
        .withColumn("_words", _words(text))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
                "n_repeat_words": _repeated_window_words(words),
            }
        )
        .drop("_words")
    )


def base_failed() -> Column:
    """Too short, or more than half of the words inside repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Signs of tables, markup, shouting and padding; ordinary prose stays far from every bound."""
    text, words = F.coalesce(F.col("text"), F.lit("")), F.col("n_words")
    letters = F.length(F.regexp_replace(text, "\\P{L}+", ""))
    capitals = F.length(F.regexp_replace(text, "\\P{Lu}+", ""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > words),
        Rule("repeated lines", F.col("n_dup_lines") * 2 > F.size(F.split(text, "\n"))),
        Rule("word length", (F.col("word_chars") > 15 * words) | (F.col("word_chars") < 2 * words)),
        Rule("few letters", letters * 2 < F.col("word_chars")),
        Rule("capitals", capitals * 2 > letters),
        Rule("exclamations", (F.length(text) - F.length(F.translate(text, "!", ""))) * 5 > words),
    ]


def order_rules(documents: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on a sample, highest first.

    ``documents`` has ``text`` and STATISTICS. The sample is drawn from as few
    partitions as give ``sample_rows`` rows. The order changes only the work
    done: a document is rejected if any rule rejects it.
    """
    spark = documents.sparkSession
    drawn = documents.select("text", *STATISTICS).sample(fraction=0.2, seed=7).take(sample_rows)
    if not drawn:
        return list(rules)
    sample = spark.createDataFrame(drawn, documents.select("text", *STATISTICS).schema).coalesce(1)

    def rejected_per_second(rule: Rule) -> float:
        count = sample.select(F.count_if(rule.rejects))
        count.collect()  # compiles the expression, which is no part of its cost per row
        began = time.perf_counter()
        rejected = count.collect()[0][0]
        return rejected / (time.perf_counter() - began)

    return sorted(rules, key=rejected_per_second, reverse=True)


def passes(rules: Sequence[Rule]) -> Column:
    """False at the first rule that rejects a document; later rules aren't evaluated for it."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(documents: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Documents with STATISTICS, base_failed and kept, one row for each input row.

    Null and empty texts fail the base checks, and extra columns pass through.
    """
    measured = with_statistics(documents.drop("base_failed", "kept"))
    ordered = order_rules(measured, rules or default_rules())
    return measured.withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(ordered))
    )
