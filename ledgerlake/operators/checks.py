"""Data checks on the published tables.

Each check returns a failure count; zero is a pass.  A table's not-null
checks are all counted in one pass over it, and uniqueness is a grouped
count, so the whole report costs one scan per table plus one shuffle per
uniqueness check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_present, count_where
from ledgerlake.schema import KEY

# The checks run after every build: table name, not-null columns, and
# uniqueness checks as (label, columns).
CHECKS: list[tuple[str, list[str], list[tuple[str, list[str]]]]] = [
    ("silver", KEY, [("key", KEY)]),
    ("budget_summary", ["month", "total"], []),
    ("month_over_month", ["month", "total"], []),
    ("top_accounts", ["account", "rank"], [("rank", ["rank"])]),
    ("profit_center_breakdown", ["month", "profit_center"], []),
    ("quality_kpi", ["bronze_rows"], []),
]


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``not_null(<column>)`` and its NULL count, from a
    single aggregate over the table."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f"not_null({c})").alias("check"), F.col(c).alias("failures")) for c in columns])
    )
    return counts.select(stacked.alias("s")).select("s.check", "s.failures")


def check_unique(df: DataFrame, columns: Sequence[str], label: str | None = None) -> DataFrame:
    """One row: ``unique(<label>)`` and the number of distinct non-null values
    (or complete combinations) that occur more than once."""
    label = label or ",".join(columns)
    dupes = (
        df.where(all_present(columns))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(count_where(F.col("n") > 1).alias("failures"))
    )
    return dupes.select(F.lit(f"unique({label})").alias("check"), "failures")


def quality_report(tables: dict[str, DataFrame], checks=CHECKS) -> DataFrame:
    """Run every check on the named tables: one row per check with
    ``check_name`` (``table.check``), ``table_name``, ``failures`` and
    ``passed``."""
    parts = []
    for table, not_null, unique in checks:
        df = tables[table]
        results = [check_not_null(df, not_null)]
        results += [check_unique(df, cols, label) for label, cols in unique]
        for r in results:
            parts.append(r.select(F.lit(table).alias("table_name"), "check", "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        F.concat_ws(".", "table_name", "check").alias("check_name"),
        "table_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def key_violations(silver: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rows of a stored Silver that break its rules: one row per NULL key
    column of a row (``not_null(<column>)``, occurrences 1), and one per
    complete key stored more than once (``unique(key)``, its row count)."""
    nulls = (
        silver.where(~all_present(key))
        .select(
            *key,
            F.explode(
                F.filter(
                    F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null({c})")) for c in key]),
                    lambda x: x.isNotNull(),
                )
            ).alias("rule"),
        )
        .withColumn("occurrences", F.lit(1).cast("long"))
    )
    dupes = (
        silver.where(all_present(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .withColumn("rule", F.lit("unique(key)"))
    )
    return nulls.unionByName(dupes).select("rule", *key, "occurrences")
