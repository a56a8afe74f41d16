"""Jobs that store or return the history of ledger keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import history
from ledgerlake.operators.staging import stage
from ledgerlake.plans.layout import layout_for
from ledgerlake.sources.layers import read_table


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(read_table(spark, tables_dir, "ledger_bronze"))


def build_silver_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the history of all ledger keys, by month, and return it."""
    rows = history.silver_history(_staged(spark, tables_dir))
    path = layout_for(spark, root, "history").table("silver_history")
    by_month = rows.hint("rebalance", "month").sortWithinPartitions("month", "company", "profit_center")
    by_month.write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def key_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every Bronze version of every ledger key, with its fate.  Filter the result on
    the key columns to ask for one key."""
    return history.key_history(_staged(spark, tables_dir), layout_for(spark, root, "history").table("key_versions"))


def withdrawn_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver entries that the latest export no longer carries."""
    return history.withdrawn_entries(_staged(spark, tables_dir))


def budget_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's budget before and after every load, and what moved it."""
    return history.budget_bridge(_staged(spark, tables_dir))
