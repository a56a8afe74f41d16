"""Read-only jobs over the ledger tables: staging, full-refresh builds,
diagnostics, checks, intake reports and incremental previews.

Each takes the folder holding the ``<name>.parquet`` tables and returns a
DataFrame; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import audit, checks, incremental, intake, marts
from ledgerlake.operators.quarantine import follow_up, quarantine
from ledgerlake.operators.silver import build_silver as build_silver_rows
from ledgerlake.operators.staging import stage
from ledgerlake.sources import extracts
from ledgerlake.sources.layers import high_water_mark, read_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_bronze")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_snapshot")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(_bronze(spark, tables_dir))


# Staging and full-refresh builds


def stage_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze through the staging view: typed month, NCC recoding, renames."""
    return _staged(spark, tables_dir)


def build_silver(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Full-refresh Silver over all of Bronze."""
    return build_silver_rows(_staged(spark, tables_dir), clock)


def quarantine_rows(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Full-refresh rejects over all of Bronze, with reason codes."""
    return quarantine(_staged(spark, tables_dir), clock)


def strict_quarantine(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Full-refresh rejects with missing amounts as a fault too, so that every
    Bronze row without an amount is accounted for."""
    return quarantine(_staged(spark, tables_dir), clock, missing_amounts=True)


def phase_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the budget phases side by side, per company and month."""
    return marts.phase_comparison(_silver(spark, tables_dir))


def silver_as_of(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Silver as it stood from the loads up to ``cutoff`` (default: the latest
    load, which gives the full refresh)."""
    bronze = _bronze(spark, tables_dir)
    if cutoff is None:
        cutoff = high_water_mark(bronze)
    if cutoff is None:
        return build_silver_rows(stage(bronze), clock)
    return incremental.silver_as_of(bronze, cutoff, clock)


# Diagnostics


def outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three fences of a run: Silver candidates, all staged rows, stored Silver."""
    return audit.outlier_fences(_staged(spark, tables_dir), _silver(spark, tables_dir))


def row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fate of every Bronze row in a full refresh, and whether it is rejected."""
    return audit.row_outcomes(_staged(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows and amounts per fate and rejection; adds up to Bronze."""
    return audit.outcome_counts(audit.row_outcomes(_staged(spark, tables_dir)))


def uniqueness_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplication of complete keys before deduplication."""
    return audit.uniqueness_violations(_staged(spark, tables_dir))


def load_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, complete keys and bad amounts per load and source file."""
    return audit.load_inventory(_staged(spark, tables_dir))


def repeated_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files appended by more than one load."""
    return audit.repeated_file_loads(_bronze(spark, tables_dir))


def restatement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys new, revised or restated per load."""
    return audit.restatement_summary(_staged(spark, tables_dir))


def month_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget month: loads, last change, and new, revised and restated keys."""
    return audit.month_settlement(_staged(spark, tables_dir))


def revision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, loads and amounts of every key seen more than once."""
    return audit.revision_profile(_staged(spark, tables_dir))


def period_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carrying more than one period type."""
    return audit.period_type_conflicts(_staged(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-refresh rejects per reason code."""
    return audit.reject_reason_counts(quarantine(_staged(spark, tables_dir)))


def reject_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries rejected in more than one load, with their loads and reasons."""
    return audit.reject_recurrence(quarantine(_staged(spark, tables_dir)))


def company_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines and total, rejects and anomalies per company and month."""
    silver = _silver(spark, tables_dir)
    rejects = quarantine(_staged(spark, tables_dir))
    return audit.company_month_scorecard(silver, rejects, marts.silver_anomalies(silver))


def approx_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per company, to size the Silver build."""
    return audit.approx_key_cardinality(_staged(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail percentiles of Silver amounts per company."""
    return audit.approx_amount_quantiles(_silver(spark, tables_dir))


# Checks


def check_silver_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL key columns and repeated keys of the stored Silver."""
    return checks.key_violations(_silver(spark, tables_dir))


def gold_tables(bronze: DataFrame, silver: DataFrame, rejects: DataFrame, clock=None) -> dict[str, DataFrame]:
    """The six Gold tables computed from the given layers."""
    return {
        "budget_summary": marts.budget_summary(silver),
        "month_over_month": marts.month_over_month(silver),
        "top_accounts": marts.top_accounts(silver),
        "profit_center_breakdown": marts.profit_center_breakdown(silver),
        "silver_anomalies": marts.silver_anomalies(silver),
        "quality_kpi": marts.quality_kpi(bronze, silver, rejects, clock),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen checks on the stored Silver and the Gold tables built from it."""
    silver = _silver(spark, tables_dir)
    tables = gold_tables(_bronze(spark, tables_dir), silver, read_table(spark, tables_dir, "reject_log"))
    tables["silver"] = silver
    return checks.quality_report(tables)


# Incremental previews


def _silver_batch(spark: SparkSession, tables_dir: str, clock=None) -> tuple[DataFrame, DataFrame]:
    silver = _silver(spark, tables_dir)
    mark = high_water_mark(silver)
    return incremental.silver_batch(_bronze(spark, tables_dir), mark, clock), silver


def bronze_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows loaded strictly after Silver's high-water mark."""
    mark = high_water_mark(_silver(spark, tables_dir))
    return incremental.increment(_bronze(spark, tables_dir), mark)


def touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months an incremental run rewrites, with keys inserted, replaced and kept."""
    batch, silver = _silver_batch(spark, tables_dir)
    return incremental.touched_months(batch, silver)


def upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key of the next incremental batch: inserted, revised or restated."""
    batch, silver = _silver_batch(spark, tables_dir)
    return incremental.upsert_changes(batch, silver)


def preview_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the waiting export lines would change in Silver; stores nothing."""
    lines = extracts.parse_extract_lines(read_table(spark, tables_dir, "extract_lines"))
    # All lines are one load, so its time decides nothing.
    now = F.lit(None).cast("timestamp")
    load = stage(lines.withColumns({"_ingested_at": now, "_source_file": F.col("source_file")}))
    return incremental.preview_load(build_silver_rows(load, now), _silver(spark, tables_dir))


# Intake


def classify_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ignored, rejected or accepted, for every listed landing object."""
    return intake.classify_objects(read_table(spark, tables_dir, "landing_objects"))


def landing_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and loadable files per bucket and top-level folder."""
    return intake.landing_state_counts(read_table(spark, tables_dir, "landing_objects"))


def decode_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and object name of every storage notification that decodes."""
    return intake.decode_notifications(read_table(spark, tables_dir, "file_notices"))


def route_file_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted, still-listed .csv uploads with their pending destination."""
    return intake.route_file_notices(
        read_table(spark, tables_dir, "file_notices"), read_table(spark, tables_dir, "landing_objects")
    )


def parse_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored export lines parsed into the ten raw columns as the reader would."""
    return extracts.parse_extract_lines(read_table(spark, tables_dir, "extract_lines"))


def extract_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines the reader would accept only in damaged form."""
    return extracts.extract_line_issues(read_table(spark, tables_dir, "extract_lines"))




def reconcile_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every export file stands between the landing zone and Bronze."""
    listing, notices = (read_table(spark, tables_dir, t) for t in ("landing_objects", "file_notices"))
    return intake.reconcile_landing(listing, notices, _bronze(spark, tables_dir))


def reject_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which entries of the reject log a later load has corrected."""
    return follow_up(read_table(spark, tables_dir, "reject_log"), build_silver(spark, tables_dir))
