"""A folder of stored tables whose current files are named by a manifest table.

Parquet folders cannot be replaced atomically, and a job may stop half way.
Writers therefore never touch files that readers use: each new version of a
table, of one month of it, or of one appended batch goes to a fresh folder,
and only when all its files are written does the job append rows to the
manifest (itself a small Parquet table) naming the new folders.  Readers take
the latest manifest row of every part.  A job that stops before its manifest
append changes nothing visible, and running it again writes new folders, so
retries are safe.  Old folders are left in place for their owner to expire.

Manifest columns: table_name, part ('' for a whole table, 'month=YYYY-MM-DD'
for a month, 'batch=<id>' for an appended batch), location (NULL removes the
part), version (increasing per commit) and tag (for example a stream batch).

Many small appends are merged as they come: ten parts of one level become one part of
the next, so a table that was appended to a thousand times has a few dozen parts, and a
row is rewritten only a few times. The manifest starts a new generation from its latest
rows when it has many files. Readers that began before a merge keep their old folders.

A store has one writing job at a time; readers may run alongside it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("tag", T.StringType()),
])

#: So many parts of one level are merged into one.
PARTS_MERGED = 10
#: So many files of a manifest generation start the next.
MANIFEST_FILES = 50

MONTH_DIR = "_month"

#: Spark's folder name for rows without a value in the partition column.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def month_part(month: dt.date | None) -> str:
    """Name of a month's part; rows without a month have one of their own."""
    return f"month={month.isoformat() if month else 'none'}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    # -- manifest -------------------------------------------------------------------

    def _generations(self) -> dict[int, list[str]]:
        """The files of each manifest generation: ``_manifest``, then ``_manifest-1`` and so on."""
        try:
            files = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.manifest_path}*").inputFiles()
        except AnalysisException:
            return {}
        found = defaultdict(list)
        for file in files:
            found[int(re.search(r"/_manifest(?:-(\d+))?/[^/]*$", file)[1] or 0)].append(file)
        return found

    def _generation_path(self, generation: int) -> str:
        return f"{self.manifest_path}-{generation}" if generation else self.manifest_path

    def manifest(self) -> DataFrame:
        """All entries of the latest generation, which holds the current state of every part."""
        generations = self._generations()
        if not generations:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._generation_path(max(generations)))

    def current(self) -> list:
        """Latest manifest row per (table, part); bounded by tables times months or batches."""
        latest = (self.manifest().groupBy("table_name", "part")
                  .agg(F.max_by(F.struct("location", "tag"), "version").alias("m"), F.max("version").alias("version")))
        return latest.select("table_name", "part", "m.location", "m.tag", "version").collect()

    def parts(self, table: str) -> dict[str, str]:
        return {r.part: r.location for r in self.current() if r.table_name == table and r.location}

    def last_tag(self, table: str):
        tags = [(r.version, r.tag) for r in self.current() if r.table_name == table and r.tag is not None]
        return max(tags)[1] if tags else None

    def commit(self, entries: list[tuple[str, str, str | None]], tag: str | None = None) -> None:
        """Make written folders visible in one manifest append."""
        if not entries:
            return
        generations = self._generations()
        latest = max(generations, default=0)
        row = self.manifest().agg(F.max("version")).first()
        version = (row[0] or 0) + 1
        rows = [(t, p, loc, version, tag) for t, p, loc in entries]
        self._write_manifest(rows, latest)
        if len(generations.get(latest, [])) + 1 >= MANIFEST_FILES:
            # One file becomes visible at once, and says the same as the generation before it.
            state = [(r.table_name, r.part, r.location, r.version, r.tag) for r in self.current() if r.location or r.tag]
            self._write_manifest(state, latest + 1)

    def _write_manifest(self, rows: list[tuple], generation: int) -> None:
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self._generation_path(generation))

    def merge_batches(self, table: str, schema: T.StructType | None = None) -> None:
        """Merge appended batches of a table, ten of a level at a time, into parts of the next level."""
        while True:
            levels = defaultdict(dict)
            for part, location in self.parts(table).items():
                if found := re.fullmatch(r"batch=(?:merged-(\d+)-)?[^/]*", part):
                    levels[int(found[1] or 0)][part] = location
            full = next((level for level, parts in sorted(levels.items()) if len(parts) >= PARTS_MERGED), None)
            if full is None:
                return
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            rows = reader.parquet(*sorted(levels[full].values()))
            # Spark reads small files together, so the merged part has fewer and larger ones.
            merged = self.stage_batch(table, rows, f"merged-{full + 1}-{uuid.uuid4().hex}")
            self.commit([merged, *((table, part, None) for part in levels[full])])

    # -- data -----------------------------------------------------------------------

    def new_location(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex}"

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        locations = sorted(self.parts(table).values())
        if not locations:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*locations)

    def read_months(self, table: str, months, schema: T.StructType | None = None) -> DataFrame | None:
        """Only the stored parts of ``table`` that hold one of ``months``.

        Month parts are named ``month=YYYY-MM-DD`` or ``month=YYYY-MM-DD/batch=<id>``.
        """
        wanted = {month_part(m) for m in months}
        locations = sorted(loc for part, loc in self.parts(table).items() if part.split("/")[0] in wanted)
        if not locations:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*locations)

    def stage_table(self, table: str, df: DataFrame) -> list[tuple[str, str, str | None]]:
        """Write a whole new version of ``table``; returns the entries that would publish it."""
        location = self.new_location(table)
        df.write.mode("errorifexists").parquet(location)
        entries = [(table, "", location)]
        entries += [(table, p, None) for p in self.parts(table) if p != ""]
        return entries

    def replace_table(self, table: str, df: DataFrame, tag: str | None = None) -> None:
        self.commit(self.stage_table(table, df), tag)

    def link_table(self, table: str, location: str) -> tuple[str, str, str]:
        """An entry that makes an existing Parquet location the table's current version."""
        return (table, "", location)

    def _written_months(self, location: str) -> list[tuple[dt.date | None, str]]:
        """The months a write left at ``location`` and their folders, read from the folder names."""
        try:
            files = self.spark.read.parquet(location).inputFiles()
        except AnalysisException:  # a write without rows leaves no file to take a schema from
            files = []
        names = {file.rsplit("/", 2)[1].removeprefix(f"{MONTH_DIR}=") for file in files}
        return [(None if name == NO_MONTH else dt.date.fromisoformat(name), f"{location}/{MONTH_DIR}={name}")
                for name in sorted(names)]

    def stage_months(self, table: str, df: DataFrame, month_col: str = "month_ref",
                     refresh_from: dt.date | None = None, months: list | None = None):
        """Write ``df`` as new versions of the months it holds.

        Months from ``refresh_from`` on (or listed in ``months``) that are
        stored but absent from ``df`` are removed, so stale keys disappear.
        """
        location = self.new_location(table)
        laid = df.withColumn(MONTH_DIR, F.col(month_col))
        # Range partitioning on (month, user) keeps each month in few, large files
        # without sending a whole month to one task.
        order = [MONTH_DIR] + (["user_account_id"] if "user_account_id" in df.columns else [])
        (laid.repartitionByRange(*order).write.mode("errorifexists")
         .partitionBy(MONTH_DIR).parquet(location))
        entries = [(table, month_part(m), folder) for m, folder in self._written_months(location)]
        keep = {e[1] for e in entries}
        for part in self.parts(table):
            if not part.startswith("month="):
                continue
            month = None if part == month_part(None) else dt.date.fromisoformat(part[len("month="):])
            stale = (refresh_from is not None and (month is None or month >= refresh_from)) or (months and month in months)
            if stale and part not in keep:
                entries.append((table, part, None))
        if "" in self.parts(table):
            entries.append((table, "", None))
        return entries

    def stage_batch_by_month(self, table: str, df: DataFrame, batch: str, month_col: str = "month_ref") -> list:
        """Write one appended batch split by month: one part per (month, batch).

        Readers that only need some months then read only those parts.
        """
        location = self.new_location(table)
        (df.withColumn(MONTH_DIR, F.col(month_col)).repartition(MONTH_DIR).write.mode("errorifexists")
         .partitionBy(MONTH_DIR).parquet(location))
        return [(table, f"{month_part(m)}/batch={batch}", folder) for m, folder in self._written_months(location)]

    def stage_batch(self, table: str, df: DataFrame, batch: str) -> tuple[str, str, str]:
        """Write one appended batch to a fresh folder.

        The batch is one part of the table: committing the same batch again
        replaces that part, so a retried batch is never counted twice.
        """
        location = self.new_location(table)
        df.write.mode("errorifexists").parquet(location)
        return (table, f"batch={batch}", location)
