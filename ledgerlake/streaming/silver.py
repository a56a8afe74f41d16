"""Continuous Silver: Bronze read as a stream, each micro-batch cleaned,
deduplicated and upserted into Silver, its rejects appended.

Each micro-batch is one incremental run: the fences are computed over the
batch, and its clock is the latest load time in it.  A load that arrives late
never replaces a later version of a key.  The Silver upsert is
idempotent; the rejects of a batch go to a folder named after the batch
and are overwritten on a retry, so a failed batch that is run again does
not duplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quarantine import quarantine
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.schema import BRONZE_SCHEMA, REJECT_SCHEMA
from ledgerlake.sources.layers import high_water_mark, read_layer, upsert_silver


def read_streamed_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The reject log written by the stream (all batches)."""
    return read_layer(spark, rejects_path, REJECT_SCHEMA)


def _process_batch(spark: SparkSession, silver_path: str, rejects_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        if batch.isEmpty():
            return
        clock = high_water_mark(batch)
        staged = stage(batch)
        upsert_silver(spark, silver_path, build_silver(staged, clock), newest_wins=True)
        rejects = quarantine(staged, clock)
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")

    return run


def bronze_to_silver_stream(
    spark: SparkSession,
    bronze_source: str,
    silver_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
    after=None,
) -> None:
    """Fold every Bronze file that arrived since the last run into Silver and
    the reject log, then stop.  Rows loaded at or before ``after`` (the mark
    of a Silver the stream continues from) are skipped."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    rows = reader.parquet(bronze_source)
    if after is not None:
        rows = rows.where(F.col("_ingested_at") > F.lit(after))
    query = (
        rows.writeStream.foreachBatch(_process_batch(spark, silver_path, rejects_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
