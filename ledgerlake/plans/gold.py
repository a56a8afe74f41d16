"""Gold jobs: rebuild each mart from the stored Silver and publish it.

Each job takes the folder holding the input tables and an output root
(default: a fresh folder under the session's shared folder), replaces its
Gold table there and returns the published table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import marts
from ledgerlake.operators.ordering import store_in_order, with_position
from ledgerlake.plans.layout import Layout, layout_for
from ledgerlake.sources.layers import read_table, replace_table


def publish(spark: SparkSession, df: DataFrame, layout: Layout, name: str) -> DataFrame:
    """Replace the Gold table ``name`` and return it as published."""
    path = layout.gold(name)
    replace_table(df, path)
    return spark.read.parquet(path)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_snapshot")


def budget_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Budget lines, total and mean by month, company, business area and phase."""
    out = marts.budget_summary(_silver(spark, tables_dir))
    return publish(spark, out, layout_for(spark, root, "gold"), "budget_summary")


def month_over_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Monthly totals per company and business area against the previous month present."""
    out = marts.month_over_month(_silver(spark, tables_dir))
    return publish(spark, out, layout_for(spark, root, "gold"), "month_over_month")


def top_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Account and company pairs by total magnitude, top 20 with ties."""
    out = marts.top_accounts(_silver(spark, tables_dir))
    return publish(spark, out, layout_for(spark, root, "gold"), "top_accounts")


def profit_center_breakdown(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Lines, total and NCC share per month, company and profit center."""
    out = marts.profit_center_breakdown(_silver(spark, tables_dir))
    return publish(spark, out, layout_for(spark, root, "gold"), "profit_center_breakdown")


def silver_anomalies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver entries beyond a ten-sigma fence recomputed on Silver, largest first."""
    out = marts.silver_anomalies(_silver(spark, tables_dir))
    published = publish(spark, out, layout_for(spark, root, "gold"), "silver_anomalies")
    return marts.ordered_mart(published, "silver_anomalies")


def quality_kpi(
    spark: SparkSession, tables_dir: str, root: str | None = None, clock: dt.datetime | None = None
) -> DataFrame:
    """Bronze, Silver and reject counts with the reject rate and the reduction."""
    bronze = read_table(spark, tables_dir, "ledger_bronze")
    rejects = read_table(spark, tables_dir, "reject_log")
    out = marts.quality_kpi(bronze, _silver(spark, tables_dir), rejects, clock)
    return publish(spark, out, layout_for(spark, root, "gold"), "quality_kpi")


def budget_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard grand total and number of entries."""
    return marts.budget_total(_silver(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard total and entry count per month."""
    return marts.monthly_trend(_silver(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard top 15 companies by signed total."""
    return marts.top_companies(_silver(spark, tables_dir))


def budget_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, year-to-date and full-year budget with subtotals down to profit centers."""
    return marts.budget_report(_silver(spark, tables_dir))


def serve_gold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The dashboard feed: five Gold tables, each stored in its serving order, with the
    position of every row in its table."""
    layout = layout_for(spark, root, "serving")
    silver = _silver(spark, tables_dir)
    tables = {
        "budget_summary": marts.budget_summary(silver),
        "month_over_month": marts.month_over_month(silver),
        "profit_center_breakdown": marts.profit_center_breakdown(silver),
        "top_accounts": marts.top_accounts(silver),
        "silver_anomalies": marts.silver_anomalies(silver),
    }
    feed = None
    for name, table in tables.items():
        by = marts.serving_order(name)
        rows = marts.feed_rows(with_position(store_in_order(table, by, layout.gold(name)), by), name)
        feed = rows if feed is None else feed.unionByName(rows)
    return feed
