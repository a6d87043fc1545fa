"""Path-based warehouse of Parquet tables, changed together by one small version file.

Every write goes to a new folder ``<root>/<table>/<write>``. The newest file in
``<root>/_versions`` lists the folders and columns of all tables. A job that
stops before its version file is complete leaves every table as it was, and
readers of the old version can finish. Old folders stay until they are removed
by whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_IDS = "article_ids"
FACTS = "facts"
AUTHORS = "authors"
SUBJECT_PEOPLE = "subject_people"
SUBJECT_OTHERS = "subject_others"
ARTICLE_TEXT = "article_text"

# Partition column of each partitioned table.
PARTITIONS = {FACTS: "publication_year", SUBJECT_OTHERS: "subject_id"}

# Declared warehouse schemas: (column, Spark type, non-null, max characters).
SCHEMAS: dict[str, list[tuple[str, T.DataType, bool, int | None]]] = {
    ARTICLE_IDS: [
        ("fact_id", T.LongType(), True, None),
        ("article_id", T.StringType(), True, 255),
    ],
    FACTS: [
        ("fact_id", T.LongType(), True, None),
        ("publication_date", T.DateType(), False, None),
        ("word_count", T.IntegerType(), False, None),
        ("total_keywords", T.IntegerType(), False, None),
        ("total_authors", T.IntegerType(), False, None),
        ("words_in_headline", T.IntegerType(), False, None),
        ("in_print", T.BooleanType(), False, None),
        ("print_page", T.FloatType(), False, None),
        ("print_section", T.StringType(), False, 5),
        ("article_type_id", T.IntegerType(), False, None),
        ("news_desk_id", T.IntegerType(), False, None),
        ("section_name_id", T.IntegerType(), False, None),
    ],
    AUTHORS: [
        ("table_id", T.DecimalType(22, 3), True, None),
        ("fact_id", T.LongType(), True, None),
        ("author_role", T.StringType(), False, 255),
        ("role_rank", T.IntegerType(), False, None),
        ("first_name", T.StringType(), False, 255),
        ("middle", T.StringType(), False, 255),
        ("last_name", T.StringType(), False, 255),
        ("qualifier", T.StringType(), False, 255),
    ],
    SUBJECT_PEOPLE: [
        ("table_id", T.DecimalType(22, 3), True, None),
        ("fact_id", T.LongType(), True, None),
        ("subject_id", T.IntegerType(), False, None),
        ("subject_rank", T.IntegerType(), False, None),
        ("major_subject", T.BooleanType(), False, None),
        ("first_name", T.StringType(), False, 255),
        ("middle", T.StringType(), False, 255),
        ("last_name", T.StringType(), False, 255),
        ("qualifier", T.StringType(), False, 255),
    ],
    SUBJECT_OTHERS: [
        ("table_id", T.DecimalType(22, 3), True, None),
        ("fact_id", T.LongType(), True, None),
        ("subject_id", T.IntegerType(), False, None),
        ("subject_rank", T.IntegerType(), False, None),
        ("major_subject", T.BooleanType(), False, None),
        ("subject", T.StringType(), False, 255),
    ],
}

# Key columns checked for uniqueness, per table.
KEYS = {
    ARTICLE_IDS: ["fact_id", "article_id"],
    FACTS: ["fact_id"],
    AUTHORS: ["table_id"],
    SUBJECT_PEOPLE: ["table_id"],
    SUBJECT_OTHERS: ["table_id"],
}

# Load order: article_ids last, so a stopped load is visible as missing ids.
LOAD_ORDER = [FACTS, AUTHORS, SUBJECT_PEOPLE, SUBJECT_OTHERS, ARTICLE_IDS]


def declared_schema(table: str) -> T.StructType:
    """Declared columns of a keyed table, plus its partition column."""
    schema = T.StructType([T.StructField(c, t, True) for c, t, _, _ in SCHEMAS[table]])
    if table in PARTITIONS and PARTITIONS[table] not in schema.fieldNames():
        schema = schema.add(PARTITIONS[table], T.IntegerType())
    return schema


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns to the declared schema of ``table``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t, _, _ in SCHEMAS[table]])


class Warehouse:
    """Parquet tables under ``root``; see the module for how they change."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._changing: dict[str, dict] | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_versions")
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, dict[str, dict]]:
        """Number of the last version file, complete or not, and the tables of the last complete one."""
        folder, files = self._versions()
        names = sorted((f.getPath().getName() for f in files.listStatus(folder)), reverse=True) if files.exists(folder) else []
        last = int(names[0].removesuffix(".json")) if names else 0
        for name in names:
            stream = files.open(self.spark._jvm.org.apache.hadoop.fs.Path(folder, name))
            content = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            try:
                return last, json.loads(content)
            except json.JSONDecodeError:
                continue  # its writer stopped midway
        return last, {}

    def _tables(self) -> dict[str, dict]:
        return self._newest()[1] if self._changing is None else self._changing

    @contextmanager
    def together(self) -> Iterator[None]:
        """All changes made inside become visible at once at the end, or never if the block fails."""
        if self._changing is not None:  # part of a larger change
            yield
            return
        number, self._changing = self._newest()
        try:
            yield
            changed = self._changing
        finally:
            self._changing = None
        folder, files = self._versions()
        # Fails if another job has made this version since: its changes aren't in ours.
        stream = files.create(self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number + 1:012d}.json"), False)
        stream.write(json.dumps(changed).encode())
        stream.close()

    def exists(self, table: str) -> bool:
        return table in self._tables()

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; a missing one reads as empty with ``schema`` (or its declared one)."""
        known = self._tables().get(table)
        if known is None:
            fallback = schema if schema is not None else (declared_schema(table) if table in SCHEMAS else None)
            if fallback is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], fallback)
        columns = T.StructType.fromJson(known["schema"])
        parts = []
        for written in known["folders"]:
            rows = self.spark.read.schema(columns).parquet(f"{self.path(table)}/{written['name']}")
            for value in written["replaced"]:
                rows = rows.where(~F.col(known["partition"]).eqNullSafe(F.lit(value)))
            parts.append(rows)
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], columns)

    def read_declared(self, table: str) -> DataFrame:
        """Read one of the five keyed tables (empty with its schema if not yet written)."""
        return self.read(table, declared_schema(table))

    def _write(self, table: str, df: DataFrame, partition: str | None, kept: list[dict], values: list | None = None) -> None:
        """Write ``df`` beside the folders ``kept``; ``values`` are its partition values, if known."""
        name = uuid.uuid4().hex[:12]
        writer = df.write.partitionBy(partition) if partition else df.write
        writer.parquet(f"{self.path(table)}/{name}")
        with self.together():
            before = T.StructType.fromJson(self._changing[table]["schema"]).fields if kept else []
            names = {f.name for f in before}
            schema = T.StructType([*before, *(f for f in df.schema.fields if f.name not in names)])
            folders = [*kept, {"name": name, "replaced": [], "values": values}]
            self._changing[table] = {"schema": schema.jsonValue(), "partition": partition, "folders": folders}

    def append(self, table: str, df: DataFrame, cluster_key: str | None = None) -> None:
        """Append rows; partitioned tables are clustered by their partition column first.

        Rows are range-partitioned on (partition column, ``cluster_key``), so a
        partition value holding most rows is still spread over several tasks
        while each task writes few partition folders, sorted within each file.
        """
        part = PARTITIONS.get(table)
        self._write(table, self._clustered(df, part, cluster_key), part, self._tables().get(table, {}).get("folders", []))

    def _clustered(self, df: DataFrame, partition: str | None, key: str | None) -> DataFrame:
        if not partition:
            return df
        order = [partition, key] if key else [partition]
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(n, *order).sortWithinPartitions(*order)

    def overwrite(self, table: str, df: DataFrame, partition_by: str | None = None, cluster_key: str | None = None) -> None:
        """Replace the whole table, whose old rows ``df`` may be made of; with ``cluster_key``, clustered as by ``append``."""
        self._write(table, self._clustered(df, partition_by if cluster_key else None, cluster_key), partition_by, [])

    def replace_partitions(self, table: str, df: DataFrame, values: list) -> None:
        """Replace the rows of these partition ``values`` by ``df``, which holds all their rows; others aren't touched."""
        known = self._tables()[table]
        kept = []
        for written in known["folders"]:
            replaced = written["replaced"] + [v for v in values if v not in written["replaced"]]
            if written["values"] is None or not set(written["values"]) <= set(replaced):
                kept.append({**written, "replaced": replaced})
        self._write(table, df, known["partition"], kept, values) if kept else self.overwrite(table, df, known["partition"])

    def add_column(self, table: str, name: str, kind: T.DataType) -> None:
        """Give a table a column that is null in all its rows; no data is rewritten. An existing column stays.

        A declared table that isn't stored yet is created empty.
        """
        with self.together():
            known = self._changing.get(table) or self._empty(table)
            schema = T.StructType.fromJson(known["schema"])
            if name not in schema.fieldNames():
                self._changing[table] = {**known, "schema": schema.add(name, kind).jsonValue()}

    @staticmethod
    def _empty(table: str) -> dict:
        return {"schema": declared_schema(table).jsonValue(), "partition": PARTITIONS.get(table), "folders": []}

    def create_tables(self) -> list[str]:
        """Create the five keyed tables empty, with their declared schemas; existing ones are kept."""
        with self.together():
            created = [table for table in SCHEMAS if not self.exists(table)]
            for table in created:
                self._changing[table] = self._empty(table)
        return created
