"""Whole runs: the full rebuild and the scheduled daily run.

A run publishes Silver (partitioned by month), the reject log and the six
Gold tables under one layout, then runs the nineteen checks on what it
published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import checks
from ledgerlake.operators.quarantine import quarantine
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.plans.incremental import refresh_rejects, refresh_silver
from ledgerlake.plans.layout import GOLD_TABLES, Layout, layout_for
from ledgerlake.plans.reports import gold_tables
from ledgerlake.schema import REJECT_SCHEMA
from ledgerlake.sources.layers import (
    high_water_mark,
    read_layer,
    read_silver,
    read_table,
    replace_table,
    write_silver,
)
from ledgerlake.streaming.intake import ingest_extract_stream, read_bronze
from ledgerlake.streaming.notices import route_notice_stream


def publish_gold(spark: SparkSession, layout: Layout, bronze: DataFrame, clock) -> dict[str, DataFrame]:
    """Rebuild the six Gold tables from the published Silver and rejects, then
    return every published table, Silver included, for the checks."""
    silver = read_silver(spark, layout.silver)
    rejects = read_layer(spark, layout.rejects, REJECT_SCHEMA)
    for name, df in gold_tables(bronze, silver, rejects, clock).items():
        replace_table(df, layout.gold(name))
    published = {name: spark.read.parquet(layout.gold(name)) for name in GOLD_TABLES}
    published["silver"] = silver
    return published


def run_full_refresh(
    spark: SparkSession, bronze: DataFrame, layout: Layout, clock: dt.datetime | None = None
) -> DataFrame:
    """Replace Silver and the reject log from all of Bronze, rebuild Gold, and
    return the check report of the published tables.  The clock defaults to
    the latest load time, so a rerun on unchanged Bronze writes the same
    tables."""
    if clock is None:
        clock = high_water_mark(bronze)
    staged = stage(bronze)
    write_silver(build_silver(staged, clock), layout.silver, only_present_months=False)
    replace_table(quarantine(staged, clock), layout.rejects)
    return checks.quality_report(publish_gold(spark, layout, bronze, clock))


def refresh_full(
    spark: SparkSession, tables_dir: str, root: str | None = None, clock: dt.datetime | None = None
) -> DataFrame:
    """Full rebuild from the Bronze table; returns the nineteen checks."""
    bronze = read_table(spark, tables_dir, "ledger_bronze")
    return run_full_refresh(spark, bronze, layout_for(spark, root, "refresh"), clock)


def refresh_layers(
    spark: SparkSession, layout: Layout, full: bool = False, clock: dt.datetime | None = None
) -> DataFrame:
    """The data side of a run over a deployed layout: from its Bronze, either
    a full rebuild or an incremental refresh of Silver and the reject log
    (each from its own mark), then Gold and the check report."""
    bronze = read_bronze(spark, layout)
    if full:
        return run_full_refresh(spark, bronze, layout, clock)
    if clock is None:
        clock = high_water_mark(bronze)
    refresh_silver(spark, bronze, layout.silver, clock)
    refresh_rejects(spark, bronze, layout.rejects, clock)
    return checks.quality_report(publish_gold(spark, layout, bronze, clock))


def run_daily(
    spark: SparkSession,
    layout: Layout,
    notices: str,
    listing: DataFrame,
    job: str = "bronze_ingest",
    clock: dt.datetime | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """The scheduled run over a deployed layout.

    1. Route the notices that arrived in the folder ``notices`` since the last
       run (files matching ``path_glob``; checkpointed stream, each file once):
       admitted, still-listed ``.csv`` uploads go to the routing table.
    2. Ingest the export files that arrived in the landing folder since the
       last run (checkpointed stream, each file once).
    3. Refresh Silver and the reject log incrementally from Bronze, each from
       its own mark.
    4. Rebuild Gold and return the check report of the published tables.
    """
    route_notice_stream(spark, notices, listing, layout.routes, layout.checkpoint("routes"), path_glob=path_glob)
    ingest_extract_stream(spark, layout.landing, layout, job)
    return refresh_layers(spark, layout, full=False, clock=clock)
