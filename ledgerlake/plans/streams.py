"""Streaming jobs over a folder of tables: the tables are read as streams of
arriving files, and each job drains what is available, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.layout import layout_for
from ledgerlake.sources.layers import read_table, table_stream_source
from ledgerlake.streaming import monitor, notices


def stream_file_notices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Route the notification table as a stream; returns the routing table."""
    layout = layout_for(spark, root, "route-stream")
    source, path_glob = table_stream_source(spark, tables_dir, "file_notices")
    notices.route_notice_stream(
        spark,
        source,
        read_table(spark, tables_dir, "landing_objects"),
        layout.routes,
        layout.checkpoint("routes"),
        path_glob=path_glob,
    )
    return notices.read_routes(spark, layout.routes)


def stream_quality_monitor(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Monitor the Bronze table as a stream; returns the per-load quality counts."""
    layout = layout_for(spark, root, "monitor")
    path = layout.table("load_quality")
    source, path_glob = table_stream_source(spark, tables_dir, "ledger_bronze")
    monitor.monitor_bronze_stream(spark, source, path, layout.checkpoint("monitor"), path_glob=path_glob)
    return monitor.read_monitor(spark, path)
