"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_run_root


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder as Parquet and read from there.

    They survive lost executors, take less room than a checkpoint, and later steps
    read only the columns they need."""
    return _written(rows, new_run_root(rows.sparkSession, "rows"))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Steps:
    """Tables that are needed only until the block's own results are stored.

    At its end the block deletes the tables it kept, and while it lasts every Spark
    action deletes its shuffle files when it ends: what it made is in a table by then.
    So the disk holds one step at a time.  Results that outlast the block must be
    :func:`stored`."""

    _FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Steps:
        self._before = self._spark.conf.get(self._FREE_SHUFFLES, "false")
        self._spark.conf.set(self._FREE_SHUFFLES, "true")
        return self

    def keep(self, rows: DataFrame) -> DataFrame:
        """The rows, stored until the block ends."""
        self._paths.append(new_run_root(self._spark, "step"))
        return _written(rows, self._paths[-1])

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(self._FREE_SHUFFLES, self._before)
        for made in self._paths:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
