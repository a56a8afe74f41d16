"""Streaming jobs: each file once across stops and restarts, and final
results that do not depend on how the input is split into batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlake.operators.intake import route_file_notices
from ledgerlake.streaming.monitor import load_quality, monitor_bronze_stream, read_monitor
from ledgerlake.streaming.notices import read_routes, route_notice_stream
from tests.files import local_path


def _split_table(tables_dir: str, name: str, folder_uri: str, parts: int) -> None:
    """Write a table as several files, as if it arrived in pieces."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    out = local_path(folder_uri)
    os.makedirs(out, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))


def test_routing_stream_equals_batch_routing(spark, scratch, sf001):
    source = f"{scratch}/notices"
    _split_table(sf001, "file_notices", source, 5)
    listing = spark.read.parquet(f"{sf001}/landing_objects.parquet")
    routes, checkpoint = f"{scratch}/routes", f"{scratch}/_checkpoints/routes"
    route_notice_stream(spark, source, listing, routes, checkpoint, max_files_per_trigger=2)
    route_notice_stream(spark, source, listing, routes, checkpoint)
    expected = route_file_notices(spark.read.parquet(f"{sf001}/file_notices.parquet"), listing)
    got = read_routes(spark, routes)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monitor_stream_equals_batch_counts(spark, scratch, sf001):
    source = f"{scratch}/bronze"
    _split_table(sf001, "ledger_bronze", source, 4)
    path, checkpoint = f"{scratch}/monitor", f"{scratch}/_checkpoints/monitor"
    monitor_bronze_stream(spark, source, path, checkpoint, max_files_per_trigger=1)
    expected = load_quality(spark.read.parquet(f"{sf001}/ledger_bronze.parquet"))
    got = read_monitor(spark, path)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_notice_files_update_routes_without_repeats(spark, scratch, sf001):
    table = pq.read_table(os.path.join(sf001, "file_notices.parquet"))
    source = local_path(f"{scratch}/notices")
    os.makedirs(source, exist_ok=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "part-000.parquet"))
    listing = spark.read.parquet(f"{sf001}/landing_objects.parquet")
    routes, checkpoint = f"{scratch}/routes", f"{scratch}/_checkpoints/routes"
    route_notice_stream(spark, f"{scratch}/notices", listing, routes, checkpoint)
    first = read_routes(spark, routes).count()
    # the second half, then the whole table again: every notice redelivered
    pq.write_table(table.slice(half), os.path.join(source, "part-001.parquet"))
    pq.write_table(table, os.path.join(source, "part-002.parquet"))
    route_notice_stream(spark, f"{scratch}/notices", listing, routes, checkpoint)
    got = read_routes(spark, routes)
    doubled = spark.read.parquet(f"{sf001}/file_notices.parquet")
    expected = route_file_notices(doubled.unionByName(doubled), listing)
    assert got.count() >= first
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_continuous_silver_keeps_keys_unique_across_runs(spark, scratch, sf001):
    from ledgerlake.operators.checks import key_violations
    from ledgerlake.sources.layers import read_silver
    from ledgerlake.streaming.silver import bronze_to_silver_stream, read_streamed_rejects

    source = f"{scratch}/bronze"
    _split_table(sf001, "ledger_bronze", source, 4)
    silver, rejects, checkpoint = f"{scratch}/silver", f"{scratch}/rejects", f"{scratch}/_checkpoints/silver"
    bronze_to_silver_stream(spark, source, silver, rejects, checkpoint, max_files_per_trigger=1)
    first = sorted(read_silver(spark, silver).collect())
    first_rejects = read_streamed_rejects(spark, rejects).count()
    bronze_to_silver_stream(spark, source, silver, rejects, checkpoint, max_files_per_trigger=1)
    assert sorted(read_silver(spark, silver).collect()) == first
    assert read_streamed_rejects(spark, rejects).count() == first_rejects > 0
    assert key_violations(read_silver(spark, silver)).count() == 0
    bronze = spark.read.parquet(f"{sf001}/ledger_bronze.parquet")
    assert read_silver(spark, silver).select("_ingested_at", "_source_file", "amount").exceptAll(
        bronze.select("_ingested_at", "_source_file", F.col("raw_value").alias("amount"))
    ).count() == 0
