"""Keyed JSON text store: {article_id: {headline, abstract, lead_paragraph, web_url}}.

Each line of the written files is a JSON object with one key, so articles are
written where they are and any number of tasks can read a file. Reading takes
lines with any number of keys, or files that each hold a single, possibly
pretty-printed, object (``whole_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FIELDS = ["headline", "abstract", "lead_paragraph", "web_url"]

ENTRY = T.StructType([T.StructField(f, T.StringType()) for f in TEXT_FIELDS])
STORE_SCHEMA = T.MapType(T.StringType(), ENTRY)


def write_text_store(texts: DataFrame, path: str, key: str = "article_id") -> None:
    """Write each row of ``texts`` as a keyed JSON object on a line of its own."""
    entry = F.create_map(F.col(key), F.struct(*TEXT_FIELDS))
    texts.select(F.to_json(entry).alias("value")).write.mode("overwrite").text(path)


def read_text_store(spark: SparkSession, path: str, key: str = "article_id", whole_files: bool = False) -> DataFrame:
    """Rows (key, headline, abstract, lead_paragraph, web_url) of a keyed JSON store."""
    raw = spark.read.text(path, wholetext=whole_files)
    entries = raw.select(F.explode(F.from_json("value", STORE_SCHEMA)).alias(key, "v"))
    return entries.select(key, *[F.col("v")[f].alias(f) for f in TEXT_FIELDS])
