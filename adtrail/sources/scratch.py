"""Intermediate tables of one run, in a folder of its own under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.session import run_dir


#: Whether Spark deletes the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes tables and reads them back, which cuts their lineage; each can be dropped when no plan needs it any more."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = run_dir(spark, name)
        self._written: set[str] = set()

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as the table ``name`` and return it as read from storage.

        The table takes the place of the shuffles behind it, so their files are freed at once.
        """
        path = f"{self._root}/{name}"
        before = self._spark.conf.get(FREE_SHUFFLES, "false")
        self._spark.conf.set(FREE_SHUFFLES, "true")
        try:
            frame.write.parquet(path)
        finally:
            self._spark.conf.set(FREE_SHUFFLES, before)
        self._written.add(name)
        return self._spark.read.parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object has written."""
        self._written.remove(name)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
