"""Versioned Parquet tables for the fact, KPI and run tables.

A transform run writes what it changes under a new version and then drops a
``_PUBLISHED`` marker into the version's folder; readers use the newest version
with a marker. The tables of one run therefore appear together, and a run
that stopped half way through publishing is invisible and simply rewritten
when the run is repeated.

Tables by date are written only for the dates a run touches. Each version lists
the date folders it consists of, so versions share those that didn't change.

Layout::

    root/facts/version=1/flight_date=.../*.parquet
    root/kpi_route/version=1/...
    root/v000001/parts/*.parquet
    root/v000001/_PUBLISHED
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_PUBLISHED"

# Rows per output file when a table is written partitioned by date.
ROWS_PER_FILE = 2_000_000

PARTS_SCHEMA = "version int, folder string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def deal_by_date(df: DataFrame, key: list[str], rows_hint: int | None = None, dates_hint: int | None = None,
                 by: str = "flight_date") -> DataFrame:
    """``df`` shuffled by ``by`` and a new column ``bucket``, for :func:`write_dealt`.

    Rows are spread over the buckets of each date by a hash of ``key``. Their number
    is sized from the row estimate, so a large date is written by many tasks and a small one by one.
    """
    files_per_date = 1
    if rows_hint and dates_hint:
        files_per_date = max(1, math.ceil(rows_hint / max(dates_hint, 1) / ROWS_PER_FILE))
    return df.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(files_per_date))).repartition(by, "bucket")


def write_dealt(df: DataFrame, path: str, by: str = "flight_date") -> None:
    """Write rows dealt by :func:`deal_by_date` partitioned by ``by``, with a file for each bucket of a date.

    Whatever an earlier, stopped write left in ``path`` is replaced, also on dates that ``df`` doesn't have.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)


def write_by_date(df: DataFrame, path: str, key: list[str], rows_hint: int | None = None,
                  dates_hint: int | None = None, by: str = "flight_date") -> None:
    """Write ``df`` partitioned by ``by`` with a bounded number of files per date."""
    write_dealt(deal_by_date(df, key, rows_hint, dates_hint, by).drop("bucket"), path, by)


def date_folders(dates: DataFrame) -> set[str]:
    """Names of the folders :func:`write_by_date` uses for the ``flight_date`` values of ``dates``."""
    found = dates.select("flight_date").distinct().collect()
    return {f"flight_date={'__HIVE_DEFAULT_PARTITION__' if r[0] is None else r[0]}" for r in found}


class VersionedStore:
    """A folder of published table versions (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def published_versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                v = int(name[1:])
                if path_exists(self.spark, f"{self.version_path(v)}/{MARKER}"):
                    out.append(v)
        return sorted(out)

    def current(self) -> int | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def table_path(self, name: str, version: int | None = None) -> str:
        v = self.current() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return f"{self.version_path(v)}/{name}"

    def part_path(self, name: str, version: int) -> str:
        """Where a run writes its share of a table that versions have in common."""
        return f"{self.root}/{name}/version={version}"

    def written_parts(self, name: str, version: int) -> list[tuple[int, str]]:
        """The date folders a run wrote, as ``(version, folder)``."""
        return [(version, d) for d in list_dirs(self.spark, self.part_path(name, version)) if d.startswith("flight_date=")]

    def parts(self, version: int | None = None) -> list[tuple[int, str]]:
        """The date folders a version consists of: one per date, the same for every table by date."""
        return [tuple(r) for r in self.spark.read.schema(PARTS_SCHEMA).parquet(self.table_path("parts", version)).collect()]

    def save_parts(self, version: int, parts: list[tuple[int, str]]) -> None:
        path = f"{self.version_path(version)}/parts"
        self.spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    def read_parts(self, name: str, schema: T.StructType, parts: list[tuple[int, str]]) -> DataFrame:
        """Rows of the given date folders only, columns in schema order."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.part_path(name, version)}/{folder}" for version, folder in parts]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return rows.select(*schema.fieldNames())

    def publish(self, version: int) -> None:
        write_marker(self.spark, f"{self.version_path(version)}/{MARKER}")
