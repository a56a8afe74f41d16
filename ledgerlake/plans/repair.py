"""Repairs of stored layers: taking back a bad load, dropping repeated files, and
bringing Silver the entries it missed or holds wrongly.

Bronze is the only copy of what was loaded, so a repair never overwrites it.  The
repaired Bronze is written to a folder of its own, which takes the old one's place
once it is complete.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import corrections
from ledgerlake.operators.silver import build_silver, complete_keys, drop_outliers, fence_of, latest_per_key
from ledgerlake.operators.staging import stage
from ledgerlake.plans.layout import layout_for
from ledgerlake.schema import BRONZE_COLUMNS, KEY, RAW_COLUMNS, REJECT_COLUMNS, SILVER_COLUMNS
from ledgerlake.sources.layers import (
    high_water_mark,
    in_months,
    read_silver,
    read_table,
    replace_table,
    rewrite_months,
    upsert_silver,
    write_silver,
)

log = logging.getLogger(__name__)


def retract_load(
    spark: SparkSession,
    bronze: DataFrame,
    silver_path: str,
    new_bronze_path: str,
    load: dt.datetime | None = None,
    clock: dt.datetime | None = None,
) -> list[dt.date]:
    """Undo the load ``load`` (default: Silver's latest) in the stored Silver.

    Rows of that load give way to what a full build from the earlier loads holds for
    their keys, stamped with ``clock`` (default: Bronze's latest load time); keys without
    an earlier version leave.  Only months that hold such rows are rewritten.  Bronze
    without the load is written to ``new_bronze_path``, so that the next run doesn't
    bring the rows back.  Returns the months rewritten."""
    silver = read_silver(spark, silver_path)
    load = load or high_water_mark(silver)
    clock = clock or high_water_mark(bronze)
    at = F.lit(load).cast("timestamp")
    other_loads = bronze if load is None else bronze.where(F.col("_ingested_at") != at)
    other_loads.select(*BRONZE_COLUMNS).write.parquet(new_bronze_path)
    bad = silver.where(F.col("_ingested_at") == at)
    months = [r[0] for r in bad.select("month").distinct().collect()]
    if months:
        candidates = complete_keys(stage(bronze.where(F.col("_ingested_at") < at)))
        # The fence is that of all earlier rows; only keys that lost their value are built.
        sound = drop_outliers(candidates, fence_of(candidates)).join(bad.select(*KEY), KEY, "left_semi")
        restored = latest_per_key(sound).withColumn("_silver_processed_at", F.lit(clock).cast("timestamp"))
        kept = silver.where(in_months(months) & (F.col("_ingested_at") != at))
        rewrite_months(spark, silver_path, months, kept.unionByName(restored.select(*SILVER_COLUMNS)))
    return months


@dataclass(frozen=True)
class Compaction:
    """What a compaction removed: loads of files, the files they belong to, and rows."""

    files: int
    loads: int
    rows: int


def repeated_loads(bronze: DataFrame) -> DataFrame:
    """Loads of a file (``_source_file``, ``_ingested_at``) that hold the same set of
    lines as the file's load just before; how often and in which order lines occur
    doesn't count.

    ``rows`` counts the rows of such a load.

    Loads are compared by the number and the sum of their lines' distinct hashes.  Only
    where both agree are the lines themselves read and compared."""
    load = ["_source_file", "_ingested_at"]
    mark = F.col("_mark")
    marks = bronze.select(*load, F.xxhash64(*RAW_COLUMNS).alias("_mark"))
    marks = marks.repartition(*load, "_mark").groupBy(*load, "_mark").agg(F.count(F.lit(1)).alias("_rows"))
    # Halves of the hash are added up apart, which no number of lines overflows.
    prints = marks.groupBy(*load).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(mark.bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftright(mark, 32)).alias("high"),
        F.sum("_rows").alias("rows"),
    )
    same = F.struct("lines", "low", "high")
    by_time = Window.partitionBy("_source_file").orderBy("_ingested_at")
    alike = prints.select(*load, "rows", F.lag("_ingested_at").over(by_time).alias("_before"), same.alias("_same"),
                          F.lag(same).over(by_time).alias("_same_before"))
    alike = alike.where(F.col("_same") == F.col("_same_before")).select(*load, "rows", "_before")
    # One row for each load of a file, however many lines it has.
    alike = alike.checkpoint(eager=True)
    pairs = F.broadcast(alike.select(*load, "_before"))
    later = bronze.join(pairs, load).select("_source_file", "_before", *RAW_COLUMNS, F.col("_ingested_at").alias("_at"))
    earlier = bronze.join(F.broadcast(alike.select("_source_file", F.col("_before").alias("_ingested_at"))), load)
    earlier = earlier.select("_source_file", F.col("_ingested_at").alias("_before"), *RAW_COLUMNS, F.lit(None).cast("timestamp").alias("_at"))
    # A line that only one of the two loads has tells them apart.
    line = ["_source_file", "_before", *RAW_COLUMNS]
    both = later.unionByName(earlier).repartition(*line).groupBy(*line)
    both = both.agg(F.max("_at").alias("_at"), F.count_if(F.col("_at").isNull()).alias("_old"))
    changed = both.where(F.col("_at").isNull() | (F.col("_old") == 0)).select("_source_file", "_before").distinct()
    return alike.join(changed, ["_source_file", "_before"], "left_anti").select(*load, "rows")


def compact(spark: SparkSession, bronze: DataFrame, new_bronze_path: str) -> Compaction:
    """Write Bronze without repeated loads to ``new_bronze_path``; all other rows stay as
    they are.  A second run removes nothing."""
    load = ["_source_file", "_ingested_at"]
    repeats = repeated_loads(bronze).checkpoint(eager=True)
    bronze.join(F.broadcast(repeats.select(*load)), load, "left_anti").select(*BRONZE_COLUMNS).write.parquet(new_bronze_path)
    counts = F.count_distinct("_source_file"), F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))
    files, loads, rows = repeats.agg(*counts).first()
    log.info("removed %d rows of %d repeated loads of %d files", rows, loads, files)
    return Compaction(files, loads, rows)


def compact_bronze(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store Bronze without the files that later runs appended again unchanged."""
    path = f"{layout_for(spark, root, 'compaction').bronze}/loaded"
    compact(spark, read_table(spark, tables_dir, "ledger_bronze"), path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Repair:
    """What a repair brought into Silver: months rewritten, entries added and replaced."""

    months: list[dt.date]
    added: int
    replaced: int


def _bring_in(spark: SparkSession, silver_path: str, rows: DataFrame) -> Repair:
    """Store the rows whose key Silver lacks or holds from an earlier load."""
    missed = corrections.missing_from(read_silver(spark, silver_path), rows).checkpoint(eager=True)
    added, replaced = missed.agg(F.count_if(~F.col("_replaces")), F.count_if("_replaces")).first()
    repair = Repair(sorted(upsert_silver(spark, silver_path, missed)), added, replaced)
    log.info("added %d and replaced %d entries in %d months", added, replaced, len(repair.months))
    return repair


def catch_up(spark: SparkSession, bronze: DataFrame, silver_path: str, clock: dt.datetime | None = None) -> Repair:
    """Bring entries into the stored Silver that a crashed or skipped run left out.

    Incremental runs never again read loads up to Silver's mark.  What a full build from
    those loads holds enters Silver where it lacks the key or has it from an earlier load,
    stamped with ``clock`` (default: Bronze's latest load time).  Other entries stay, and
    so does the mark; a second run changes nothing, nor does a run on an empty Silver."""
    mark = high_water_mark(read_silver(spark, silver_path))
    if mark is None:
        return Repair([], 0, 0)
    seen = bronze.where(F.col("_ingested_at") <= F.lit(mark).cast("timestamp"))
    return _bring_in(spark, silver_path, build_silver(stage(seen), clock or high_water_mark(bronze)))


def repair_rejects(
    spark: SparkSession, rejects: DataFrame, silver_path: str, new_rejects_path: str, clock: dt.datetime | None = None
) -> Repair:
    """Bring quarantined entries into the stored Silver whose only fault is a budget month
    written in another readable form, stamped with ``clock`` (default: the latest
    ``_rejected_at``).

    Rejects newer than Silver's mark wait, so that the next incremental run reads the same
    rows as without the repair.  The other rejects are written to ``new_rejects_path``.  If a
    whole latest load was repaired, that log's own mark is lower than before: pass the old
    one to the next ``refresh_rejects``."""
    mark, clock = high_water_mark(read_silver(spark, silver_path)), clock or high_water_mark(rejects, "_rejected_at")
    marked = corrections.repairable(rejects)
    ready = F.col("_month").isNotNull() & (F.col("_ingested_at") <= F.lit(mark).cast("timestamp"))
    ready = F.coalesce(ready, F.lit(False))
    entries = latest_per_key(marked.where(ready).withColumn("month", F.col("_month")))
    entries = entries.withColumn("_silver_processed_at", F.lit(clock).cast("timestamp")).select(*SILVER_COLUMNS)
    # Silver first: a run that dies in between is repeated without harm.
    repair = _bring_in(spark, silver_path, entries)
    # Judged by the mark read before, which the repair doesn't move.
    replace_table(marked.where(~ready).select(*REJECT_COLUMNS), new_rejects_path)
    return repair


def correct_late_exports(
    spark: SparkSession, tables_dir: str, root: str | None = None, clock: dt.datetime | None = None
) -> DataFrame:
    """Store Silver with the newest export's value wherever an older export, loaded late
    or again, took its place; returns these entries."""
    layout, bronze = layout_for(spark, root, "late-exports"), read_table(spark, tables_dir, "ledger_bronze")
    # Parquet takes a small part of a checkpoint's room.
    replace_table(corrections.by_export(stage(bronze)), layout.table("export_keys"))
    keys = spark.read.parquet(layout.table("export_keys"))
    silver = corrections.with_newest_exports(keys, F.lit(clock or high_water_mark(bronze)).cast("timestamp"))
    write_silver(silver, layout.silver, only_present_months=False)
    return corrections.late_exports(keys)


def merge_code_spellings(
    spark: SparkSession, tables_dir: str, root: str | None = None, clock: dt.datetime | None = None
) -> DataFrame:
    """Store Silver with one row for each entry whose codes were spelled in several ways,
    by case or by spaces around them; returns these entries.  The row that stays keeps its
    own spelling, so that the next load of it replaces it."""
    layout = layout_for(spark, root, "spellings")
    silver = build_silver(stage(read_table(spark, tables_dir, "ledger_bronze")), clock)
    replace_table(corrections.by_spelling(silver), layout.table("spellings"))
    spelled = spark.read.parquet(layout.table("spellings"))
    write_silver(spelled.where("_place = 1"), layout.silver, only_present_months=False)
    return corrections.repeated_spellings(spelled)
