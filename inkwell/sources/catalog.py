"""Tables that SQL reads by name: created in the session's catalog, with their files in a folder of the caller's choice."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def make_room(spark: SparkSession, name: str) -> None:
    """Free a table name. No file is deleted: a table that owns its files is renamed instead."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{uuid.uuid4().hex[:12]}")
        else:
            spark.sql(f"DROP TABLE {name}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str, partition: str | None = None) -> None:
    """An empty table called ``name`` with its files at ``path``, in place of one that has the name."""
    make_room(spark, name)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    partitioned = f"PARTITIONED BY (`{partition}`)" if partition else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{path}'")


def publish(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``rows`` at ``path`` as the table ``name``, in place of one that has the name; returns the table."""
    spark = rows.sparkSession
    rows.write.parquet(path)
    create_table(spark, name, rows.schema, path)
    return spark.table(name)
