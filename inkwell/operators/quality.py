"""Data-quality checks: key uniqueness and declared-schema violations.

Each check is one aggregation per table; only the per-table summary rows
(a handful) are collected to decide whether a load may write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.sources.warehouse import KEYS, SCHEMAS


class QualityGateError(RuntimeError):
    """Raised when a load fails a check; names every failing table."""


def profile(tables: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS, schemas=SCHEMAS) -> DataFrame:
    """One row per table with every check's counts, from a single aggregation per table.

    ``keys``: array of (key_column, rows, distinct_keys, nulls), distinct keys
    counting null as one value. ``columns``: array of (column_name, nulls,
    violations), where violations are nulls in a non-null column plus strings
    longer than the declared length (characters, not bytes).
    """
    out = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for key in keys.get(name, []):
            aggs.append(F.count_distinct(F.struct(F.col(key))).alias(f"{key}__distinct"))
            aggs.append(F.count_if(F.col(key).isNull()).cast("long").alias(f"{key}__keynulls"))
        for col, _, required, max_len in schemas[name]:
            c = F.col(col)
            nulls = F.count_if(c.isNull())
            too_long = F.count_if(F.char_length(c) > max_len) if max_len else F.lit(0)
            aggs.append(nulls.cast("long").alias(f"{col}__nulls"))
            aggs.append(((nulls if required else F.lit(0)) + too_long).cast("long").alias(f"{col}__violations"))
        stats = df.agg(*aggs)
        key_items = [
            F.struct(
                F.lit(key).alias("key_column"),
                F.col("_rows").alias("rows"),
                F.col(f"{key}__distinct").cast("long").alias("distinct_keys"),
                F.col(f"{key}__keynulls").alias("nulls"),
            )
            for key in keys.get(name, [])
        ]
        col_items = [
            F.struct(
                F.lit(col).alias("column_name"),
                F.col(f"{col}__nulls").alias("nulls"),
                F.col(f"{col}__violations").alias("violations"),
            )
            for col, _, _, _ in schemas[name]
        ]
        key_array = F.array(*key_items) if key_items else F.array().cast(
            "array<struct<key_column:string,rows:bigint,distinct_keys:bigint,nulls:bigint>>"
        )
        out.append(
            stats.select(F.lit(name).alias("table_name"), key_array.alias("keys"), F.array(*col_items).alias("columns"))
        )
    return reduce(DataFrame.unionByName, out)


def key_report(profiled: DataFrame) -> DataFrame:
    """One row per (table_name, key_column): rows, distinct_keys, passed (unique and never null)."""
    k = profiled.select("table_name", F.explode("keys").alias("k")).select("table_name", "k.*")
    passed = (F.col("rows") == F.col("distinct_keys")) & (F.col("nulls") == 0)
    return k.select("table_name", "key_column", "rows", "distinct_keys", passed.alias("passed"))


def schema_report(profiled: DataFrame) -> DataFrame:
    """One row per (table_name, column_name): nulls, violations."""
    c = profiled.select("table_name", F.explode("columns").alias("c"))
    return c.select("table_name", "c.column_name", "c.nulls", "c.violations")


def key_checks(tables: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS) -> DataFrame:
    """One row per (table_name, key_column): rows, distinct_keys (null counts once), passed."""
    schemas = {name: [] for name in tables}
    return key_report(profile(tables, keys, schemas))


def schema_violations(tables: dict[str, DataFrame], schemas=SCHEMAS) -> DataFrame:
    """One row per (table_name, column_name): nulls, violations."""
    return schema_report(profile(tables, {}, schemas))


def failing(profiled_rows, columns: bool = True) -> list[str]:
    """Names of tables failing a key check or, with ``columns``, a column check, from collected profile rows."""
    bad = set()
    for row in profiled_rows:
        if any(k.rows != k.distinct_keys or k.nulls for k in row.keys):
            bad.add(row.table_name)
        if columns and any(c.violations for c in row.columns):
            bad.add(row.table_name)
    return sorted(bad)


def gate_tables(tables: dict[str, DataFrame], columns: bool = True) -> DataFrame:
    """Check every table in one job; raise ``QualityGateError`` naming each failing table.

    A load also checks declared ``columns``; the key gate alone leaves them out.

    Returns the profile as a small local DataFrame (five rows) for reporting.
    """
    profiled = profile(tables)
    rows = profiled.collect()
    bad = failing(rows, columns)
    if bad:
        raise QualityGateError("quality gate failed for: " + ", ".join(bad))
    return profiled.sparkSession.createDataFrame(rows, profiled.schema)


def failing_tables(key_rows: DataFrame, schema_rows: DataFrame) -> list[str]:
    """Names of tables failing a key or schema report (collects only the summary rows)."""
    bad_keys = key_rows.where(~F.col("passed")).select("table_name")
    bad_schema = schema_rows.where(F.col("violations") > 0).select("table_name")
    return sorted({r.table_name for r in bad_keys.union(bad_schema).distinct().collect()})


def gate(key_rows: DataFrame, schema_rows: DataFrame) -> None:
    """Raise ``QualityGateError`` naming every failing table, if any."""
    bad = failing_tables(key_rows, schema_rows)
    if bad:
        raise QualityGateError("quality gate failed for: " + ", ".join(bad))
