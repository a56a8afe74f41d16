"""Streaming router: storage notifications decoded and routed as they arrive.

Per object, a streaming aggregate keeps the number of notices and the first
publish time in checkpointed state; each micro-batch stores the objects it
updated, and readers take the latest row of each, however the notices are
split into batches and however late a redelivery arrives.  A batch that runs
again after a failure replaces its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import intake
from ledgerlake.schema import NOTICE_SCHEMA
from ledgerlake.sources.layers import read_updates, write_updates

ROUTE_SCHEMA = "bucket string, name string, destination string, notices bigint, first_publish timestamp"


def _route_schema(spark: SparkSession):
    return spark.createDataFrame([], ROUTE_SCHEMA).schema


def read_routes(spark: SparkSession, routes_path: str) -> DataFrame:
    """The routing table: each admitted object once."""
    return read_updates(spark, routes_path, ["bucket", "name"], _route_schema(spark))


def route_notice_stream(
    spark: SparkSession,
    notices_source: str,
    listing: DataFrame,
    routes_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> None:
    """Route every notice file that arrived in ``notices_source`` since the
    last run, then stop.  The listing is a static table joined to each
    micro-batch."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    notices = reader.parquet(notices_source)
    counts = intake.route_counts(intake.admitted_notices(notices, listing))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_updates(intake.with_destination(batch), routes_path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
