"""Removing repeated and nearly repeated lines across documents, by an exact set-similarity join.

A line is the set of its 5-word shingles. Two lines are similar if their sets'
Jaccard similarity is at least 0.8. Shingles are put in one order, rarest first;
similar lines then share shingles within short prefixes, and the number and places
of those and the sizes of both sets rule out most pairs before any set is compared.
Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.digests import digest
from inkwell.session import scratch_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles are counted in this many groups by hash; the groups' counts order them by rarity.
RARITY_GROUPS = 1 << 16
_LAST_DOCUMENT = (1 << 63) - 1


def document_lines(documents: DataFrame) -> DataFrame:
    """place and line for every line with a word; places order lines by doc_id, then by line number from 0."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    doc = F.coalesce("doc_id", F.lit(_LAST_DOCUMENT)).cast("decimal(20,0)")
    place = (doc * F.lit(1 << 31).cast("decimal(10,0)") + F.col("number")).cast("decimal(38,0)")
    return lines.where(F.col("line").rlike("[^ \\t-\\r]")).select("doc_id", "number", place.alias("place"), "line")


def shingles(line: Column) -> Column:
    """Distinct hashes of a line's shingles; a line of fewer words has one, of all its words."""
    spaced = F.contains(F.concat(F.lit(" "), line, F.lit(" ")), F.lit("  "))
    for other_space in "\t\n\x0b\x0c\r":
        spaced = spaced | F.contains(line, F.lit(other_space))
    # Splitting at single spaces is much faster than by a pattern, and enough for most lines.
    words = F.when(spaced, F.split(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), "[ \\t-\\r]+")).otherwise(F.split(line, " "))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))

    return F.array_distinct(F.transform(F.array(words), hashed)[0])


def _rarity(lines: DataFrame) -> Column:
    """Rough base-2 logarithm of the count of each shingle group, as an array constant of RARITY_GROUPS small numbers."""
    counts = lines.select(F.explode("shingles").alias("t")).groupBy(_group(F.col("t")).alias("group")).count()
    levels = [0] * RARITY_GROUPS
    for row in counts.select("group", F.least(F.floor(F.log2("count")), F.lit(31)).cast("int").alias("level")).collect():
        levels[row.group] = row.level
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _group(shingle: Column) -> Column:
    return shingle.bitwiseAND(F.lit(RARITY_GROUPS - 1)).cast("int")


def _rest(n: Column) -> Column:
    """Size of a set without its prefix."""
    return F.ceil(n * F.lit(SIMILARITY) - 1e-9).cast("int") - 1


def _prefixes(lines: DataFrame) -> DataFrame:
    """token, id, n (size of the set) and at (place of the token in it) for each line's prefix.

    A token is a shingle's rarity in 5 bits and 58 bits of its hash, one number that sorts fast.
    """
    levels = _rarity(lines)
    tokens = F.transform("shingles", lambda t: F.shiftleft(levels[_group(t)], 58).bitwiseOR(F.shiftrightunsigned(t, 6)))
    n = F.size("shingles")
    return lines.select("id", n.alias("n"), F.posexplode(F.slice(F.sort_array(tokens), 1, n - _rest(n))).alias("at", "token"))


def _candidates(met: DataFrame) -> DataFrame:
    """id and other of the pairs that may be similar, from one row for each token that both have in their prefixes.

    The set whose prefix ends first has no other token of it in common, and after
    the last common token no more can follow than the shorter remainder.
    """
    n, other_n = F.col("n"), F.col("other_n")
    needed = F.ceil((n + other_n) * F.lit(SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    after = F.least(n - F.col("last"), other_n - F.col("other_last")) - 1
    return (
        met.where(F.least(n, other_n) >= F.greatest(n, other_n) * F.lit(SIMILARITY) - 1e-9)
        .groupBy("id", "other", "n", "other_n")
        .agg(F.count(F.lit(1)).alias("common"), F.max("at").alias("last"), F.max("other_at").alias("other_last"))
        .where(F.col("common") + F.least(F.greatest(_rest(n), _rest(other_n)), after) >= needed)
        .select("id", "other")
    )


def _verified(pairs: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """``id`` of each pair (id, other) that is similar indeed.

    Pairs are stored first, so that Spark knows their size; only lines that occur in one are made into sets and moved.
    """
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    paired = pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct()
    lines.join(paired, "id", "left_semi").select("id", shingles(F.col("line")).alias("shingles")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    own = sets.select("id", F.col("shingles").alias("a"))
    others = sets.select(F.col("id").alias("other"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = common >= F.lit(SIMILARITY) * (F.size("a") + F.size("b") - common) - 1e-9
    return pairs.join(own, "id").join(others, "other").where(similar).select("id").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines and removed (numbers of its lines to remove), one row for each doc_id.

    A line goes if it equals or resembles a line at an earlier place, whether or
    not that one goes too. Blank lines neither count nor go. Rows that repeat a
    doc_id are one document here; null ids come last. Documents without a word
    have no row.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "similar-lines")
    lines = document_lines(documents)
    (
        lines.groupBy("line")
        .agg(F.min("place").alias("place"))
        .withColumn("id", F.monotonically_increasing_id())
        .write.option("compression", "zstd")
        .parquet(f"{folder}/lines")
    )
    distinct = spark.read.parquet(f"{folder}/lines")
    sets = distinct.select("id", shingles(F.col("line")).alias("shingles"))

    # Only tokens that two lines have in their prefixes matter, and they are few; places are looked up for those alone.
    alike = F.count(F.lit(1)).over(Window.partitionBy("token"))
    _prefixes(sets).withColumn("alike", alike).where("alike > 1").drop("alike").write.parquet(f"{folder}/tokens")
    first = F.first(F.struct("id", "n", "at")).over(Window.partitionBy("token").orderBy("place", "id"))
    placed = spark.read.parquet(f"{folder}/tokens").join(distinct.select("id", "place"), "id")
    placed.withColumn("first", first).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Most lines with an earlier match resemble the first line of their tokens; the rest meet all earlier ones.
    later = shared.where(F.col("first.id") != F.col("id"))
    own = ["id", "n", "at"]
    led = later.select(*own, F.col("first.id").alias("other"), F.col("first.n").alias("other_n"), F.col("first.at").alias("other_at"))
    _verified(_candidates(led), distinct, f"{folder}/led").write.parquet(f"{folder}/matched")
    matched = spark.read.parquet(f"{folder}/matched")
    earlier = shared.select("token", F.col("id").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("place", "n", "at")])
    others = (
        later.join(matched, "id", "left_anti")
        .join(earlier, "token")
        .where((F.col("other_place") < F.col("place")) & (F.col("other") != F.col("first.id")))
        .select(*own, "other", "other_n", "other_at")
    )
    met = led.join(matched, "id", "left_anti").unionByName(others)
    _verified(_candidates(met), distinct, f"{folder}/open").write.mode("append").parquet(f"{folder}/matched")

    # A line's digest stands for its text here, so texts aren't moved again.
    resembling = spark.read.parquet(f"{folder}/matched").withColumn("resembles", F.lit(True))
    verdicts = distinct.select("id", F.col("place").alias("first_place"), digest("line").alias("digest")).join(resembling, "id", "left").drop("id")
    goes = F.col("resembles").isNotNull() | (F.col("place") > F.col("first_place"))
    return (
        lines.select("doc_id", "number", "place", digest("line").alias("digest"))
        .join(verdicts, "digest")
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_set(F.when(goes, F.col("number")))).alias("removed"),
        )
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with those lines taken out of ``text``; a null text stays null."""
    found = repeated_lines(documents).select(F.col("doc_id").alias("_doc"), F.col("removed").alias("_removed"))
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(F.array_contains("_removed", i), F.lit(False))), "\n"
    )
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn("text", kept).drop("_doc", "_removed")
