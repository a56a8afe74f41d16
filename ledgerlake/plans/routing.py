"""The router's log: which upload was moved on which day.

The log is partitioned by day.  A run handles only days after the last one logged and
replaces whole days, so a run that died is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.intake import PENDING_PREFIX, daily_routes
from ledgerlake.plans.layout import layout_for
from ledgerlake.sources.layers import read_layer, read_table

LOG_SCHEMA = (
    "run_date date, bucket string, name string, destination string, notices bigint, "
    "first_publish timestamp, moved boolean"
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log: one row per day and admitted object; ``moved`` on its first day."""
    return read_layer(spark, path, spark.createDataFrame([], LOG_SCHEMA).schema)


def route_new_days(
    spark: SparkSession, notices: DataFrame, listing: DataFrame, path: str, before: dt.date | None = None
) -> None:
    """Run the router for each UTC day that the log at ``path`` does not hold yet, up to
    the day before ``before`` (default: all).  Notices of logged days are not read again.

    An object is moved by the run that meets it first; later notices of it are logged
    without a move."""
    log = read_log(spark, path)
    last = log.agg(F.max("run_date")).first()[0]
    midnight = dt.time(tzinfo=dt.timezone.utc)
    if last is not None:
        start = dt.datetime.combine(last + dt.timedelta(days=1), midnight)
        notices = notices.where(F.col("publish_time") >= F.lit(start).cast("timestamp"))
    if before is not None:
        notices = notices.where(F.col("publish_time") < F.lit(dt.datetime.combine(before, midnight)).cast("timestamp"))
    routes = daily_routes(notices, listing).checkpoint(eager=True)
    if routes.isEmpty():
        return
    first = routes.groupBy("bucket", "name").agg(F.min("run_date").alias("run_date"))
    first = first.join(log.select("bucket", "name"), ["bucket", "name"], "left_anti").withColumn("_first", F.lit(True))
    logged = routes.join(first, ["run_date", "bucket", "name"], "left").select(
        "run_date",
        "bucket",
        "name",
        F.concat(F.lit(PENDING_PREFIX), "name").alias("destination"),
        "notices",
        "first_publish",
        F.coalesce("_first", F.lit(False)).alias("moved"),
    )
    by_day = logged.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("run_date").parquet(path)


def replay_routing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The log that daily runs of the router over all notices would have left."""
    path = layout_for(spark, root, "routing").routes
    route_new_days(
        spark, read_table(spark, tables_dir, "file_notices"), read_table(spark, tables_dir, "landing_objects"), path
    )
    return read_log(spark, path).select("run_date", "bucket", "name", "destination", "notices", "moved")
