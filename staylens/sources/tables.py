"""Layered Parquet tables on any Hadoop-compatible path.

A table lies under ``ROOT/LAYER/NAME`` and keeps its earlier versions. The session's
checkpoint folder (``spark.checkpoint.dir``) is the default place for working
tables, because on a cluster it names storage that every executor shares.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schema of the session's catalog that describes bucketed data folders to Spark.
BUCKETED_SCHEMA = "bucketed_folders"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or directory exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly inside a folder, sorted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return d.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from its checkpoint files in the shared working folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_work_dir(df.sparkSession))
    return df.checkpoint()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared working folder for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_dir(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named Parquet source table from a folder of tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _buckets(path: str, column: str) -> int:
    """The number of buckets by ``column`` in a data folder, 0 if it has none."""
    found = re.search(rf"\.{re.escape(column)}\.(\d+)$", path)
    return int(found[1]) if found else 0


def _bucketed_name(path: str) -> str:
    return f"{BUCKETED_SCHEMA}.folder_{re.sub('[^0-9A-Za-z]', '_', path.rsplit('/', 1)[1])}"


class TableStore:
    """Tables of the bronze, silver and gold layers under one root path.

    A table is a folder of data folders, each written once, and a log of empty files whose names
    say which data folders make up each version. A write first completes its data folder and then
    adds its log entry, which is one atomic step on any file system: a write that stops before it
    leaves the table as it was, and readers never see part of a write. Earlier versions stay
    readable; nothing is deleted.

    A write with ``bucket_by`` files its rows by a hash of that column. The folder's name then ends
    in the column and the number of buckets, so that any later session can join the table on the
    column without shuffling it (:meth:`read_bucketed`). ``grouped`` says that equal values of the
    column already lie in one partition, as after a join or window on it; the write then shuffles nothing.
    """

    # Review texts take about a third less space with zstd than with Spark's default, snappy.
    COMPRESSION = "zstd"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _entries(self, layer: str, name: str) -> list[list[str]]:
        """The log in order: version, action, version it is based on, part, data folder."""
        log = f"{self.path(layer, name)}/_log"
        return [entry.split(",") for entry in folder_names(self.spark, log)] if path_exists(self.spark, log) else []

    def version(self, layer: str, name: str) -> int:
        """The number of the table's latest version, 0 if it was never written."""
        return max((int(entry[0]) for entry in self._entries(layer, name)), default=0)

    def exists(self, layer: str, name: str) -> bool:
        return self.version(layer, name) > 0

    def folders(self, layer: str, name: str, version: int | None = None) -> list[str]:
        """Paths of the data folders that make up a version of the table (the latest by default)."""
        states, current = {0: []}, []
        for number, action, base, part, folder in self._entries(layer, name):
            if version is not None and int(number) > version:
                break
            if action == "restore":
                current = states[int(base)]
            else:
                replaced = states[int(base)] if action == "replace" else []
                current = [f for f in current if f not in replaced or (part and f[0] != part)] + [(part, folder)]
            states[int(number)] = current
        data = f"{self.path(layer, name)}/data"
        return [f"{data}/{part}/{folder}" if part else f"{data}/{folder}" for part, folder in current]

    def _log(self, layer: str, name: str, action: str, base: int, part: str = "", folder: str = "") -> None:
        entry = f"{self.version(layer, name) + 1:012d},{action},{base:012d},{part},{folder}"
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/_log/{entry}")
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(target, False).close()

    def bucket_count(self, layer: str, name: str, column: str) -> int:
        """Buckets of the table's folders; for a table without any, the session's shuffle partitions."""
        for folder in reversed(self.folders(layer, name)):
            if found := _buckets(folder, column):
                return found
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, df: DataFrame, layer: str, name: str, action: str, base: int = 0, part: str = "",
               bucket_by: str | None = None, grouped: bool = False) -> DataFrame:
        folder = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        if bucket_by:
            count = self.bucket_count(layer, name, bucket_by)
            folder = f"{folder}.{bucket_by}.{count}"
        path = "/".join(filter(None, (self.path(layer, name), "data", part, folder)))
        if bucket_by:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {BUCKETED_SCHEMA}")
            # Partitions of another number would each write a file to every bucket.
            if not (grouped and count == int(self.spark.conf.get("spark.sql.shuffle.partitions"))):
                df = df.repartition(count, bucket_by)
            (df.write.bucketBy(count, bucket_by).format("parquet").option("compression", self.COMPRESSION)
             .option("path", path).saveAsTable(_bucketed_name(path)))
        else:
            df.write.parquet(path, compression=self.COMPRESSION)
        self._log(layer, name, action, base, part, folder)
        return self.spark.read.schema(df.schema).parquet(path)

    def _bucketed_folder(self, path: str, column: str) -> DataFrame:
        """A bucketed data folder through the catalog, the only place where Spark looks for buckets."""
        table = _bucketed_name(path)
        if not self.spark.catalog.tableExists(table):
            columns = self.spark.read.parquet(path).schema.toDDL()
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {BUCKETED_SCHEMA}")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY (`{column}`) "
                           f"INTO {_buckets(path, column)} BUCKETS LOCATION '{path}'")
        return self.spark.table(table)

    def read_bucketed(self, layer: str, name: str, column: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows, laid out by ``column`` so that joins on it do not shuffle them.

        That holds while all folders have equal buckets, as writes with ``bucket_by`` see to. Folders
        written otherwise are read too, and Spark then shuffles the table.
        """
        folders = self.folders(layer, name)
        plain = [path for path in folders if not _buckets(path, column)]
        parts = [self._bucketed_folder(path, column) for path in folders if path not in plain]
        if plain or not parts:
            return self.read(layer, name, schema)
        names = schema.fieldNames() if schema else parts[0].columns
        return reduce(DataFrame.unionAll, [part.select(*names) for part in parts])

    def read(self, layer: str, name: str, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame:
        """The table's rows, now or as of an earlier version; with ``schema``, exactly its columns."""
        reader = self.spark.read.option("basePath", f"{self.path(layer, name)}/data")
        folders = self.folders(layer, name, version)
        if not folders:
            raise FileNotFoundError(f"no such table or version: {layer}/{name}")
        if schema is None:
            return reader.parquet(*folders)
        return reader.schema(schema).parquet(*folders).select(*schema.fieldNames())

    def replace(self, df: DataFrame, layer: str, name: str, as_of: int | None = None,
                bucket_by: str | None = None, grouped: bool = False) -> DataFrame:
        """Make ``df`` the table's content and return it as stored; ``df`` may read the table.

        With ``as_of``, rows appended after that version stay beside ``df``.
        """
        base = self.version(layer, name) if as_of is None else as_of
        return self._write(df, layer, name, "replace", base, bucket_by=bucket_by, grouped=grouped)

    def replace_part(self, df: DataFrame, layer: str, name: str, **part: str) -> DataFrame:
        """Replace one partition (``column=value``) of the table, leaving the others alone.

        Returns the rows of that partition.
        """
        (column, value), = part.items()
        return self._write(df, layer, name, "replace", self.version(layer, name), f"{column}={value}")

    def append(self, df: DataFrame, layer: str, name: str, bucket_by: str | None = None,
               grouped: bool = False) -> DataFrame:
        """Add rows, creating the table on first use; returns the added rows as stored."""
        return self._write(df, layer, name, "append", bucket_by=bucket_by, grouped=grouped)

    def restore(self, layer: str, name: str, version: int) -> DataFrame:
        """Return the table to what it was at an earlier version; later versions stay readable too."""
        self.read(layer, name, version=version)
        self._log(layer, name, "restore", version)
        return self.read(layer, name)


class CatalogStore(TableStore):
    """A store whose tables can also be read by name in SQL, as ``schema.table``.

    Each layer is a schema of the session's catalog (bronze is named ``raw``), and each name a view
    of the table's latest version. The files stay under the store's root.
    """

    SCHEMAS = {"bronze": "raw", "silver": "silver", "gold": "gold"}

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.SCHEMAS[layer]}.{name}"

    def _log(self, layer: str, name: str, *entry, **named) -> None:
        super()._log(layer, name, *entry, **named)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.SCHEMAS[layer]}")
        data = f"{self.path(layer, name)}/data"
        folders = ",".join(path.removeprefix(f"{data}/") for path in self.folders(layer, name))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(layer, name)} AS "
                       f"SELECT * FROM parquet.`{data}/{{{folders}}}`")
