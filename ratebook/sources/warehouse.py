"""The warehouse: a folder of Parquet tables that jobs publish and re-read.

A table that is replaced as a whole has two slots. The new version is written,
once, to the slot that is not in use; only when it is complete does a mark make
it the current one. A job that stops on the way leaves the old version as it
was. Year-partitioned tables are refreshed with dynamic partition overwrite:
only the partitions present in the written DataFrame change.

The root is taken from the session (``ratebook.warehouse.dir``, else
``spark.sql.warehouse.dir``), which on a cluster names shared storage.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "ratebook.warehouse.dir"

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that a task writes side by side; only if it has rows of more, it sorts the rest.
OPEN_FILES = 8


def _book_tag(folder: str) -> str:
    name = posixpath.basename(folder.rstrip("/")) or "book"
    digest = hashlib.md5(folder.rstrip("/").encode("utf-8")).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{digest}"


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each partition, instead of sorting all their rows by partition, which large ones spill."""
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


class Warehouse:
    """Named Parquet tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_book(cls, spark: SparkSession, book_folder: str) -> "Warehouse":
        """The warehouse that holds the tables built from one raw book folder."""
        base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/ratebook/{_book_tag(book_folder)}")

    def path(self, name: str) -> str:
        """The folder with the current version of a table."""
        return self._slot(name, self._version(name))

    def _slot(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/slot_{version % 2}" if version else f"{self.root}/{name}"

    def _version(self, name: str) -> int:
        """Number of the latest complete replacement, 0 before the first; it stands in the names of the marks."""
        try:
            marks = self.spark.read.schema("name string, version long").parquet(f"{self.root}/_versions/{name}").inputFiles()
        except AnalysisException:
            return 0
        return max((int(x) for mark in marks for x in re.findall(r"/version=(\d+)/", unquote(mark))), default=0)

    def _make_current(self, name: str, version: int) -> None:
        mark = self.spark.createDataFrame([(name, version)], "name string, version long").coalesce(1)
        mark.write.mode("append").partitionBy("version").parquet(f"{self.root}/_versions/{name}")

    def progress_path(self, name: str) -> str:
        """Where a streaming query keeps its offsets and state."""
        base = self.spark.conf.get("spark.sql.streaming.checkpointLocation", None)
        if base:
            return f"{base.rstrip('/')}/ratebook/{posixpath.basename(self.root)}/{name}"
        return f"{self.root}/_progress/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def read_like(self, name: str, template: DataFrame) -> DataFrame:
        """Read a table back with the column order and types of ``template``; a table without rows has no files."""
        df = self.spark.read.schema(template.schema).parquet(self.path(name))
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in template.schema.fields]
        )

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace the whole table with ``df``, which may read the table itself."""
        version = self._version(name) + 1
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with files_side_by_side(self.spark):
            writer.parquet(self._slot(name, version))
        self._make_current(name, version)

    def note(self, step: str, value: str) -> None:
        """Record that ``step`` is complete, with a value for the runs that come later."""
        self.append(self.spark.createDataFrame([(value,)], "value string").coalesce(1), f"_notes/{step}")

    def noted(self, step: str) -> str | None:
        """The value recorded for a complete step."""
        return self.read(f"_notes/{step}").first()["value"] if self.exists(f"_notes/{step}") else None

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions that ``df`` has rows for; keep the others."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, and return it.

    The cluster's ``spark.checkpoint.dir`` (shared storage) is used as is; only
    when the session names none does the warehouse root provide one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{base.rstrip('/')}/ratebook/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, name: str, kind: str = "table", warehouse: Warehouse | None = None) -> DataFrame:
    """Publish ``df`` under ``name``: as a session view (``kind="view"``, nothing computed) or
    as a warehouse table that replaces any earlier one (``kind="table"``). Safe to re-run."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if warehouse is None:
            raise ValueError("a table needs a warehouse")
        warehouse.replace(df, name)
        return warehouse.read_like(name, df)
    raise ValueError(f"unknown kind {kind!r}")
