"""Batch Bronze load of the export files in a landing folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import SparkSession

from ledgerlake.sources.extracts import add_lineage, read_extracts
from ledgerlake.sources.layers import append_bronze

log = logging.getLogger(__name__)


def ingest_extract_files(
    spark: SparkSession,
    folder: str,
    bronze_path: str,
    job: str = "bronze_ingest",
    load_time: dt.datetime | None = None,
) -> int:
    """Append every line of the ``.csv`` files under ``folder`` (any case,
    sub-folders included) to Bronze with lineage, and return the number of
    rows read.  Nothing is written when no row is read; a missing folder is
    an empty load.  All rows of the load share ``load_time`` (default: the
    time of the run)."""
    if load_time is None:
        load_time = dt.datetime.now(dt.timezone.utc)
    rows = add_lineage(read_extracts(spark, folder), job, load_time)
    count = append_bronze(rows, bronze_path)
    log.info("load %s at %s: %d rows read from %s", job, load_time, count, folder)
    return count
