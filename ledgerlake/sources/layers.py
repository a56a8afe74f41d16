"""Stored layers: scans, appends, replacements and the month-partitioned
Silver upsert, all as Parquet folders.

Silver is partitioned by month and each month is sorted by company and
profit center, so readers prune months and skip row groups.  An upsert
rewrites only the months its batch touches (dynamic partition overwrite);
the month is part of the key, so a row never changes partition.  One writer
per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.silver import latest_per_key
from ledgerlake.schema import EPOCH, KEY, SILVER_COLUMNS, SILVER_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system Spark itself
    reads from (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored layer; a folder that does not exist yet reads as empty
    when its schema is given."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if schema is None else df.select(*schema.fieldNames())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file-name filter it needs: the
    table's own folder when it is one, else the parent, filtered to the file."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, None) if fs.getFileStatus(hadoop_path).isDirectory() else (tables_dir, f"{name}.parquet")


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append the rows to a Parquet folder and return how many were written.

    Nothing is written when there is no row (checked by reading up to one
    row, not by a count); the count is observed while the write runs, so the
    input is read only once."""
    if df.isEmpty():
        return 0
    obs = Observation("appended")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def append_bronze(df: DataFrame, path: str) -> int:
    """Append a load to Bronze; nothing is written for an empty load."""
    return append_rows(df, path)


def append_rejects(df: DataFrame, path: str) -> int:
    """Append quarantined rows to the reject log; it has no key, so nothing
    is deduplicated."""
    return append_rows(df, path)


def replace_table(df: DataFrame, path: str) -> None:
    """Rebuild a table (Gold, or Silver and rejects on a full refresh)."""
    df.write.mode("overwrite").parquet(path)


def write_silver(df: DataFrame, path: str, only_present_months: bool = True) -> None:
    """Write Silver partitioned by month, each month clustered by company and
    profit center.  Only the months present in ``df`` are replaced (dynamic
    partition overwrite) unless ``only_present_months`` is false, as in a
    full refresh that replaces the whole table.

    Rows are rebalanced by month: adaptive execution joins small months in one
    task and splits a large one over several, by their measured sizes."""
    (
        df.select(*SILVER_COLUMNS)
        .hint("rebalance", "month")
        .sortWithinPartitions("month", "company", "profit_center")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_present_months else "static")
        .partitionBy("month")
        .parquet(path)
    )


def in_months(months: Iterable[dt.date]) -> Column:
    """Whether a row's month is one of these; prunes the other months' folders."""
    # As text, since Python cannot hand dates before the year 1000 to Spark.
    return F.col("month").isin([F.lit(m.isoformat()).cast("date") for m in months])


def rewrite_months(spark: SparkSession, path: str, months: list[dt.date], rows: DataFrame) -> None:
    """Replace the given months of the stored Silver by ``rows``, which may have been
    read from it.  A month without rows is left empty."""
    rows = rows.select(*SILVER_COLUMNS).checkpoint(eager=True)
    write_silver(rows, path)
    left = {r[0] for r in rows.select("month").distinct().collect()}
    for month in months:
        if month not in left:
            rows.limit(0).drop("month").write.mode("overwrite").parquet(f"{path}/month={month.isoformat()}")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, SILVER_SCHEMA)


def high_water_mark(df: DataFrame, column: str = "_ingested_at"):
    """Greatest load time of a layer in UTC (None when empty).  It travels as
    microseconds, so the driver's own time zone cannot shift it.

    Read once, before the source is scanned, so that the increment filter
    reaches the Parquet reader as a literal and old files are skipped by
    their statistics."""
    return from_micros(df.agg(F.unix_micros(F.max(column))).first()[0])


def from_micros(micros: int | None) -> dt.datetime | None:
    """The UTC time that is so many microseconds after the epoch."""
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def read_increment(source: DataFrame, target: DataFrame, column: str = "_ingested_at") -> DataFrame:
    """Rows of ``source`` strictly newer than the target's greatest ``column``
    (the epoch when the target is empty).  The mark is read first and applied
    as a literal, so the filter reaches the source's Parquet scan."""
    mark = high_water_mark(target, column)
    return source.where(F.col(column) > F.lit(EPOCH if mark is None else mark).cast("timestamp"))


def upsert_silver(spark: SparkSession, path: str, batch: DataFrame, newest_wins: bool = False) -> dict:
    """Merge a batch of Silver rows into the stored Silver at ``path``.

    Stored rows of the touched months whose key is absent from the batch are
    kept, batch rows replace or add the rest, and untouched months are not
    rewritten.  The batch is checkpointed once (it is read three times), and
    the merged months are checkpointed before the overwrite because they are
    read from the folder being replaced.  With ``newest_wins`` a stored row
    stays when it is a later version than the batch's, for batches that may
    arrive out of order.  Returns the latest load time of the
    batch per touched month (empty when the batch is empty).
    """
    batch = batch.select(*SILVER_COLUMNS).checkpoint(eager=True)
    latest = batch.groupBy("month").agg(F.unix_micros(F.max("_ingested_at")))
    touched = {r[0]: from_micros(r[1]) for r in latest.collect()}
    if not touched:
        return {}
    current = read_silver(spark, path).where(in_months(touched))
    if newest_wins:
        merged = latest_per_key(current.unionByName(batch)).select(*SILVER_COLUMNS).checkpoint(eager=True)
    else:
        kept = current.join(batch.select(*KEY), KEY, "left_anti")
        merged = kept.unionByName(batch).checkpoint(eager=True)
    write_silver(merged, path)
    return touched


def write_updates(updates: DataFrame, path: str, batch: int) -> None:
    """Store the rows that a micro-batch updated, in a folder of their own.  A batch
    that died and runs again replaces its own folder only, so no other row is lost.
    The table goes with the checkpoint that numbers its batches."""
    updates.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_updates(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The latest row of each key over all batches stored by :func:`write_updates`."""
    stored = read_layer(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    values = [c for c in schema.fieldNames() if c not in key]
    latest = stored.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*key, "_latest.*").select(*schema.fieldNames())
