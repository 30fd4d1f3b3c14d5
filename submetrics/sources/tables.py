"""Typed scans of the eleven tables and the bundle that carries them.

Each table is read with its declared schema, so a job never infers types
from the files, and only when a job first uses it.  Catalog tables are fixed
and small; before a job broadcasts one it checks the row count against a
bound (``Tables.lookup``), and falls back to an ordinary shuffle join when the
bound is exceeded.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from submetrics.schema import CATALOG_TABLES, READABLE, TABLE_NAMES

# A catalog table is broadcast only when it holds at most this many rows.
BROADCAST_ROW_LIMIT = 100_000

# Footers read at the same time when the files of a table are checked.
FOOTER_JOBS = 16

# Files that passed their check in this process: session, table and file.
_CONFORMING: set[tuple[str, str, str]] = set()


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def table_files(spark: SparkSession, path: str, name: str) -> list[str]:
    """The files of a stored table in order of name; a folder without files is an empty table."""
    return sorted(unquote(f) for f in spark.read.schema(READABLE[name]).parquet(table_path(path, name)).inputFiles())


def stored_schemas(spark: SparkSession, files: list[str]) -> list:
    """The schema of every one of these Parquet files, from the footers alone.

    Spark reads each footer in a job of its own; several jobs run side by side.
    """
    with ThreadPoolExecutor(FOOTER_JOBS) as pool:
        return list(pool.map(lambda file: spark.read.parquet(file).schema, files))


def conformance_problems(found, name: str) -> list[str]:
    expected = {f.name: f.dataType for f in READABLE[name].fields}
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for col, dtype in expected.items():
        if col not in have:
            problems.append(f"{name}.{col} is missing")
        elif have[col] != dtype:
            problems.append(f"{name}.{col} is {have[col].simpleString()}, "
                            f"declared {dtype.simpleString()}")
    return problems


def require_schema(spark: SparkSession, files: list[str], name: str) -> None:
    """Raise unless each of these files holds the table's declared columns and types."""
    problems = [p for schema in stored_schemas(spark, files) for p in conformance_problems(schema, name)]
    if problems:
        raise SchemaMismatchError("; ".join(dict.fromkeys(problems)))


def check_arrivals(spark: SparkSession, path: str, name: str, record: str) -> int:
    """Check the files of a table that are new since the last call, and return their number.

    ``record`` is a folder, shared by all tables and sessions, that keeps the path, size
    and time of each file that passed. One job compares it with the table's listing, so
    only new or rewritten files have their schema read. If one of them lacks a declared
    column, or has it in another type, none is recorded and ``SchemaMismatchError`` is raised.
    """
    # Spark lists binary files without opening them, as long as their content is not selected.
    listed = spark.read.format("binaryFile").load(table_path(path, name)).select("path", "length", "modificationTime")
    new = listed
    try:
        new = listed.join(spark.read.schema(listed.schema).parquet(record), listed.columns, "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    arrived = new.toArrow()
    if arrived.num_rows:
        require_schema(spark, arrived["path"].to_pylist(), name)
        spark.createDataFrame(arrived).coalesce(1).write.mode("append").parquet(record)
    return arrived.num_rows


def read_table(spark: SparkSession, path: str, name: str, check: bool = True, record: str | None = None) -> DataFrame:
    """Read one table with its declared schema.

    With ``check`` the schema of every file is compared first, and a missing or mistyped
    column stops the job before any row is read. A file is checked once per session, or
    once for all sessions that name the same ``record`` folder (see ``check_arrivals``).
    """
    if check and record:
        check_arrivals(spark, path, name, record)
    elif check:
        session = spark.sparkContext.applicationId
        files = [f for f in table_files(spark, path, name) if (session, name, f) not in _CONFORMING]
        require_schema(spark, files, name)
        _CONFORMING.update((session, name, f) for f in files)
    return spark.read.schema(READABLE[name]).parquet(table_path(path, name))


class Tables:
    """The tables of one data set, as lazy DataFrames opened on first use."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        self._spark = spark
        self._frames = dict(frames or {})
        self._loader = loader
        self._small: dict | None = None

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def get(self, name: str) -> DataFrame:
        if name not in READABLE:
            raise KeyError(name)
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in READABLE:
            return self.get(name)
        raise AttributeError(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.get(name) for name in TABLE_NAMES}

    def replace(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self._spark, merged, self._loader)

    def _catalog_sizes(self) -> dict:
        """Whether each catalog table is within the broadcast bound, counted in one small job."""
        if self._small is None:
            probes = [
                self.get(name).limit(BROADCAST_ROW_LIMIT + 1)
                .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
                for name in CATALOG_TABLES
            ]
            union = probes[0]
            for probe in probes[1:]:
                union = union.unionByName(probe)
            self._small = {row["t"]: row["n"] <= BROADCAST_ROW_LIMIT for row in union.collect()}
        return self._small

    def is_small(self, name: str) -> bool:
        return name in CATALOG_TABLES and self._catalog_sizes().get(name, False)

    def lookup(self, name: str) -> DataFrame:
        """A catalog table marked for broadcast when its size is within the bound."""
        df = self.get(name)
        return F.broadcast(df) if self.is_small(name) else df


def load_tables(spark: SparkSession, path: str, check: bool = True, record: str | None = None) -> Tables:
    """The eleven tables stored as ``<path>/<name>.parquet``, each checked and scanned when first used.

    Name a ``record`` folder for tables of many files, so that later sessions check new files only.
    """
    return Tables(spark, loader=lambda name: read_table(spark, path, name, check, record))


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Bundle DataFrames that already carry the declared schemas."""
    first = next(iter(frames.values()))
    return Tables(first.sparkSession, frames)
