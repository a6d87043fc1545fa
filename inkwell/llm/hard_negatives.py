"""Hard negatives: vectors of other labels that score somewhat below an anchor's best partners of its own label.

Vectors are compared by their integer inner product, exactly. Blocks of rows are
stored by dimension. An anchor reads its dimensions by falling magnitude; after
every few, the least and the most that the others can still add bound each row's
score, and rows that can't be among the results leave the bitmap of candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.session import scratch_dir

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these hundredths of its positive's score.
LEAST_SHARE, MOST_SHARE = 30, 90
#: Rows and anchors compared in one step.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
#: Dimensions read between two looks at the bounds.
STEP = 8


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector, each component x as floor(scale * x).

    Rows without an id, a label or a vector, and rows with a component that is
    null or not finite, are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector"))
    usable = given.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


class _Block:
    """Rows of one block by dimension, with the least and the greatest value of each."""

    def __init__(self, rows: pa.Table, width: int):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(_matrix(rows, width).T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, bitmap: np.ndarray, prune: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the rows in ``bitmap`` that ``prune`` keeps to the end.

        ``prune`` takes the least and the greatest score that each row can reach and says which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.least, anchor * self.most
        least, most = np.minimum(*ends)[order], np.maximum(*ends)[order]
        rows = np.flatnonzero(bitmap)
        found = np.zeros(rows.size)
        for at in range(0, order.size, STEP):
            dimensions = order[at : at + STEP]
            found += anchor[dimensions] @ self.columns[np.ix_(dimensions, rows)]
            stay = prune(found + least[at + STEP :].sum(), found + most[at + STEP :].sum())
            rows, found = rows[stay], found[stay]
        return rows, found

    def first(self, rows: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """Places in ``rows`` of the ``n`` highest scores, ties by id."""
        return np.lexsort([self.ids[rows], -scores])[:n]


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing ones at the end are zeros."""
    vectors = rows["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((sizes.size, width))
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _nth_highest(values: np.ndarray, n: int) -> float:
    return np.partition(values, -n)[-n] if values.size >= n else -np.inf


def _nearest_of_label(anchors: pa.Table, block: _Block, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    for anchor, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors, width), strict=True):
        same = (block.labels == label) & (block.ids != anchor)
        rows, scores = block.scores(vector, same, lambda least, most: most >= _nth_highest(least, POSITIVES))
        best = block.first(rows, scores, POSITIVES)
        yield anchor, block.ids[rows[best]], scores[best], 0


def _in_windows(anchors: pa.Table, block: _Block, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    known = zip(*[anchors[c].to_pylist() for c in ("vec_id", "label", "positive_scores")], _matrix(anchors, width), strict=True)
    for anchor, label, positives, vector in known:
        # Scores are whole numbers, so the windows' ends are too.
        windows = {score: (-(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100) for score in positives}

        def prune(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            stay = np.zeros(least.size, bool)
            for low, high in windows.values():
                inside = least[(least >= low) & (most <= high)]
                stay |= (most >= max(low, _nth_highest(inside, NEGATIVES))) & (least <= high)
            return stay

        rows, scores = block.scores(vector, block.labels != label, prune)
        for positive, (low, high) in windows.items():
            fits = np.flatnonzero((scores >= low) & (scores <= high))
            best = fits[block.first(rows[fits], scores[fits], NEGATIVES)]
            yield anchor, block.ids[rows[best]], scores[best], positive


FOUND_SCHEMA = "anchor_id long, found_id long, score long, positive_score long"


def _against_all(anchors: DataFrame, rows: DataFrame, n_blocks: int, n_groups: int, width: int, search: Callable) -> DataFrame:
    """What ``search`` finds for groups of anchors in every block of rows; each task holds one group and one block."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search(left, _Block(right, width), width)) if left.num_rows and right.num_rows else []
        sizes = [ids.size for _, ids, _, _ in found]
        columns = {
            "anchor_id": np.repeat([f[0] for f in found], sizes),
            "found_id": np.concatenate([np.zeros(0), *[f[1] for f in found]]),
            "score": np.concatenate([np.zeros(0), *[f[2] for f in found]]),
            "positive_score": np.repeat([f[3] for f in found], sizes),
        }
        return pa.table({name: pa.array(values.astype(np.int64)) for name, values in columns.items()})

    cell = ["group", "block"]
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    right = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, FOUND_SCHEMA)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector, as ``whole_vectors`` gives them.
    An anchor's positives are the POSITIVES other rows of its label with the
    highest scores. For each of them come the NEGATIVES highest rows of other
    labels whose score is in the window below the positive's. Ties go to the
    smaller vec_id; fewer rows come if fewer exist. All rows are searched.
    Rows that repeat a vec_id are searched as rows of their own, but such an
    anchor counts once, by its least label and vector. A shorter vector counts
    as ended by zeros. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "hard-negatives")
    numbered = vectors.select("vec_id", "label", "vector", F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = size.width or 0
    n_blocks, n_groups = -(-size.rows // BLOCK_ROWS) or 1, -(-size.anchors // BLOCK_ANCHORS) or 1
    anchors = (
        rows.where(is_anchor)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("a"))
        .select("vec_id", "a.*", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int").alias("group"))
    )
    blocks = rows.select(F.col("vec_id").alias("id"), "label", "vector", F.pmod("row", F.lit(n_blocks)).cast("int").alias("block"))

    def first(found: DataFrame, n: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = first(_against_all(anchors, blocks, n_blocks, n_groups, width, _nearest_of_label), POSITIVES, "anchor_id")
    near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives")
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    found = _against_all(anchors.join(scores, "vec_id"), blocks, n_blocks, n_groups, width, _in_windows)
    # Positives with equal scores share a window.
    return first(found, NEGATIVES, "anchor_id", "positive_score").join(positives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
