"""Staging view over Bronze: typed month, recoded cost center, readable names.

It filters nothing, so Silver and the reject log can both be derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import parse_month, recode_cost_center


def stage(bronze: DataFrame) -> DataFrame:
    """One staged row per Bronze row; repeated rows stay repeated.

    ``month`` is the first day of ``raw_month`` (NULL when it is not exactly
    ``yyyyMM``), the raw text is kept as ``_raw_month``, entries booked on
    their own profit center get cost center ``NCC``, codes are kept exactly,
    NaN and infinite amounts are kept, and ``_ingestion_job`` is dropped.
    """
    return bronze.select(
        parse_month("raw_month").alias("month"),
        F.col("raw_month").alias("_raw_month"),
        recode_cost_center("raw_entity_org", "raw_profit_center").alias("cost_center"),
        F.col("raw_profit_center").alias("profit_center"),
        F.col("raw_business_area").alias("business_area"),
        F.col("raw_company").alias("company"),
        F.col("raw_account").alias("account"),
        F.col("raw_period_type").alias("period_type"),
        F.col("raw_phase").alias("phase"),
        F.col("raw_audit_tracking").alias("audit_code"),
        F.col("raw_value").alias("amount"),
        F.col("_ingested_at"),
        F.col("_source_file"),
    )
