"""Streaming quality monitor of Bronze: per load, rows, invalid months,
incomplete keys, and missing or non-finite amounts.

A streaming aggregate keyed by load time keeps running counts in
checkpointed state; each micro-batch stores the loads it updated, and readers
take the latest row of each load, whatever the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_present, count_where, is_non_finite
from ledgerlake.operators.staging import stage
from ledgerlake.schema import BRONZE_SCHEMA, KEY
from ledgerlake.sources.layers import read_updates, write_updates

MONITOR_SCHEMA = (
    "_ingested_at timestamp, rows bigint, invalid_month bigint, incomplete_key bigint, "
    "null_amount bigint, non_finite_amount bigint"
)


def load_quality(bronze: DataFrame) -> DataFrame:
    """Per load time: the quality counts of its Bronze rows (batch or stream)."""
    return (
        stage(bronze)
        .groupBy("_ingested_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(F.col("month").isNull()).alias("invalid_month"),
            count_where(~all_present(KEY)).alias("incomplete_key"),
            count_where(F.col("amount").isNull()).alias("null_amount"),
            count_where(is_non_finite("amount")).alias("non_finite_amount"),
        )
    )


def _schema(spark: SparkSession):
    return spark.createDataFrame([], MONITOR_SCHEMA).schema


def read_monitor(spark: SparkSession, path: str) -> DataFrame:
    return read_updates(spark, path, ["_ingested_at"], _schema(spark))


def monitor_bronze_stream(
    spark: SparkSession,
    bronze_source: str,
    monitor_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> None:
    """Fold every Bronze file that arrived since the last run into the
    monitor table, then stop."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    counts = load_quality(reader.parquet(bronze_source))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_updates(batch, monitor_path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
