"""Keyed tables kept as Parquet folders: versions and per-batch parts.

A store (the impression store, the ad index, the pending-click table) is
never rewritten in place.  Each write goes to a new folder:

* ``version=<n>``: a complete copy of the table.  Readers take the highest
  version whose write has committed (Spark's ``_SUCCESS`` marker), so the
  prior version stays readable until the new one is complete, and a job
  never overwrites a path its own plan reads.
* ``batch_id=<n>``: the rows one streaming micro-batch produced.  Writing
  the same batch id again replaces that folder only, so replaying a batch
  after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream is to watch, unless it exists."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def _committed_children(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of committed sub-folders ``<prefix>=<n>`` of ``root``."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


class VersionedTable:
    """A table whose every write is a new, complete version."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        return _committed_children(self.spark, self.root, "version")

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path(version))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: one past the latest); returns it."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.path(version))
        return version


class BatchParts:
    """Rows written per streaming batch id, each batch in its own folder."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def batches(self) -> list[int]:
        return _committed_children(self.spark, self.root, "batch_id")

    def read(self, upto: int | None = None, only: int | None = None) -> DataFrame:
        """Rows of all committed batches (``<= upto`` if given, or just ``only``)."""
        ids = self.batches()
        if only is not None:
            ids = [b for b in ids if b == only]
        elif upto is not None:
            ids = [b for b in ids if b <= upto]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.path(b) for b in ids])
