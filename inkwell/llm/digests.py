"""128-bit digests for joins that stand in for long values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """A struct of two differently seeded hashes: equal for equal values, and in practice only for them."""
    return F.struct(F.xxhash64(*columns).alias("h1"), F.xxhash64(F.lit(1), *columns).alias("h2"))
