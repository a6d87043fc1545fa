"""Mixing sources to token targets by entropy balancing.

Each source has a target number of words. Among all ways to weight a source's
documents between 0 and MAX_COPIES copies, the one closest to "every document
once" in relative entropy gives a document of relative size x the rate
``min(MAX_COPIES, exp(tilt * x))``, with one tilt for each source. The tilt is
the root of a monotone function, the derivative of the convex dual, found by
Newton steps kept inside a bracket. The steps run on counts of documents by
source and size, never on the documents themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.session import scratch_dir

MAX_COPIES = 2
#: Relative distance from its target at which a source's tilt is final.
TOLERANCE = 1e-6
MAX_STEPS = 80
_LIMIT = 1e4
_BINS = 8192


def with_size(documents: DataFrame) -> DataFrame:
    """Add ``size``: the words of ``text``, runs of characters other than white space; 0 for a null text."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \\t-\\r]+"))
    return documents.withColumn("size", words.cast("long"))


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5) -> DataFrame:
    """source, source_size, n_documents and target (double), one row for each source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` times all words by weight. No target exceeds MAX_COPIES times
    its source; the excess is shared among the others until none is above. The
    windows run over one row for each source, not over documents.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)]
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").isNull(), "source")
    # At a common level, a source gets level * weight until it is full; sources fill in the order of full_at.
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(MAX_COPIES))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * total_share)
        .withColumn("filled", F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("filled")) / F.col("open"))
        .withColumn(
            "level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
        )
        .select(
            "source",
            "source_size",
            "n_documents",
            F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def _rate(size: Column, tilt: Column, mean: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(tilt * size / mean))


def _uniform() -> Column:
    """A number in [0, 1) fixed by a document's id, source and size, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "source", "size"), 11) / F.lit(float(1 << 53))


def _priority(rate: Column) -> Column:
    """Bin of a document in the order in which its source hands out the fractional copies; null if it has none."""
    part = rate - F.floor(rate)
    return F.when(part > 0, F.floor((_uniform() - part + 1) * (_BINS // 2)).cast("int"))


def fit_mix(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row for each source: source, source_size, target, mean, tilt and last_bin.

    ``sized`` has doc_id, source and size. ``last_bin`` rounds rates to whole
    copies: a document gets its rate rounded down, and one more if its priority
    bin is at most last_bin, chosen so that the source's words meet the target.
    """
    spark = sized.sparkSession
    folder = scratch_dir(spark, "mix")
    sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).where("size > 0").write.parquet(f"{folder}/sizes")
    counts = spark.read.parquet(f"{folder}/sizes")
    state = targets.where("source_size > 0").select(
        "source",
        "source_size",
        "target",
        (F.col("source_size") / F.col("n_documents")).alias("mean"),
        # A source that is used in full needs no search: any large tilt gives every document MAX_COPIES.
        F.when(F.col("target") >= MAX_COPIES * F.col("source_size") * (1 - TOLERANCE), F.lit(float("inf")))
        .otherwise(0.0)
        .alias("tilt"),
        F.lit(-_LIMIT).alias("low"),
        F.lit(_LIMIT).alias("high"),
    )
    rate = _rate(F.col("size"), F.col("tilt"), F.col("mean"))
    words = F.col("n") * F.col("size") * rate
    state.write.parquet(f"{folder}/state-0")
    for step in range(1, MAX_STEPS):
        state = spark.read.parquet(f"{folder}/state-{step - 1}").drop("final")
        keyed = state.withColumnRenamed("source", "of")
        reached = (
            counts.join(keyed, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .agg(
                *[F.first(c).alias(c) for c in keyed.columns if c != "of"],
                F.sum(words).alias("reached"),
                F.sum(F.when(rate < MAX_COPIES, words * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope"),
            )
            .withColumn("excess", F.col("reached") - F.col("target"))
        )
        low = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("excess", "slope")
        final = (F.col("tilt") == float("inf")) | (F.abs("excess") <= TOLERANCE * F.col("target"))
        moved = reached.select(
            "source",
            "source_size",
            "target",
            "mean",
            F.when(final, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            final.alias("final"),
        )
        moved.write.parquet(f"{folder}/state-{step}")
        state = spark.read.parquet(f"{folder}/state-{step}")
        if state.where(~F.col("final")).isEmpty():
            break
    tilts = state.select("source", "source_size", "target", "mean", "tilt")
    rated = _rated(sized, tilts)
    bins = rated.groupBy("source", _priority(F.col("rate")).alias("bin")).agg(
        F.first("target").alias("target"),
        F.sum(F.col("size") * F.floor("rate")).alias("whole"),
        F.sum("size").alias("words"),
    )
    by_source = Window.partitionBy("source")
    left = F.first("target").over(by_source) - F.sum("whole").over(by_source)
    upto = F.sum(F.when(F.col("bin").isNotNull(), F.col("words"))).over(by_source.orderBy(F.col("bin").asc_nulls_first()))
    chosen = (
        bins.withColumn("left", left)
        .withColumn("upto", upto)
        .groupBy("source")
        .agg(F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("left"), F.col("bin"))).alias("last_bin"))
        .withColumnRenamed("source", "of")
    )
    return tilts.join(chosen, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _rated(sized: DataFrame, tilts: DataFrame) -> DataFrame:
    """``sized`` with its source's row of ``tilts`` and ``rate``; documents of sources without words have rate 1."""
    own = tilts.withColumnRenamed("source", "_of")
    joined = sized.join(own, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    return joined.withColumn(
        "rate", F.when(F.col("size") > 0, _rate(F.col("size"), F.col("tilt"), F.col("mean"))).otherwise(1.0)
    )


def with_copies(sized: DataFrame, fitted: DataFrame) -> DataFrame:
    """``sized`` with source_size, target, rate and copies: how often the mix holds each document, 0 to MAX_COPIES.

    Documents without words are kept once. The join is on one row for each source.
    """
    extra = F.coalesce(_priority(F.col("rate")) <= F.col("last_bin"), F.lit(False)).cast("int")
    return (
        _rated(sized.drop("source_size", "target", "mean", "tilt", "last_bin", "rate", "copies"), fitted)
        .withColumn("copies", (F.floor("rate") + extra).cast("int"))
        .withColumns({"source_size": F.coalesce("source_size", F.lit(0)), "target": F.coalesce("target", F.lit(0.0))})
        .drop("mean", "tilt", "last_bin")
    )


def _fitted_sizes(documents: DataFrame, weights: Sequence[float], total_share: float) -> tuple[DataFrame, DataFrame]:
    path = scratch_dir(documents.sparkSession, "sizes")
    with_size(documents).select("doc_id", "source", "size").write.parquet(path)
    sizes = documents.sparkSession.read.parquet(path)
    return sizes, fit_mix(sizes, source_targets(sizes, weights, total_share))


def mixture(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5) -> DataFrame:
    """doc_id, source, size, source_size, target, rate and copies, one row for each document.

    Null sources form one source. Only ids, sources and sizes are stored or moved.
    """
    return with_copies(*_fitted_sizes(documents, weights, total_share))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5) -> DataFrame:
    """The documents as the mix holds them: each row ``copies`` times, with its own columns."""
    fitted = _fitted_sizes(documents, weights, total_share)[1]
    keys = documents.select("doc_id", "source", F.struct(*documents.columns).alias("document"), "text")
    counted = with_copies(with_size(keys).drop("text"), fitted)
    return counted.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")
