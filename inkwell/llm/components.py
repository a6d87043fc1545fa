"""Connected components of a link table, by contraction towards smaller nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links`` (a, b); a node may link to itself.

    Each round merges every node into its smallest neighbour and keeps only the
    links between nodes that are still apart, so the links shrink from round to
    round. Nodes should be in no particular order along chains, as hashes are;
    the rounds then grow with the logarithm of the largest component. Rounds are
    written: a lost executor costs one of them, and plans stay short.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    links.select("a", "b").write.parquet(f"{folder}/links-0")
    rounds = 0
    while True:
        apart = spark.read.parquet(f"{folder}/links-{rounds}")
        if rounds and apart.isEmpty():
            break
        sides = F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), F.col("a").alias("b")))
        merged = apart.select(F.inline(sides)).groupBy("node").agg(F.min("b").alias("into"))
        merged.select("node", F.least("node", "into").alias("into")).write.parquet(f"{folder}/merged-{rounds}")
        merged = spark.read.parquet(f"{folder}/merged-{rounds}")
        (
            apart.join(merged.toDF("a", "a_into"), "a")
            .join(merged.toDF("b", "b_into"), "b")
            .where("a_into != b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
            .distinct()
            .write.parquet(f"{folder}/links-{rounds + 1}")
        )
        rounds += 1
    found = spark.read.parquet(f"{folder}/merged-{rounds - 1}").toDF("node", "component")
    for earlier in range(rounds - 2, -1, -1):
        merged = spark.read.parquet(f"{folder}/merged-{earlier}")
        found = merged.join(found.toDF("into", "component"), "into", "left").select(
            "node", F.coalesce("component", "into").alias("component")
        )
        found.write.parquet(f"{folder}/found-{earlier}")
        found = spark.read.parquet(f"{folder}/found-{earlier}")
    return found
