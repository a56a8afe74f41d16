"""Gold marts and dashboard figures over Silver.

Each is an aggregate first (partial aggregation in every task, so a company
holding a large share of rows is reduced before the shuffle) and, where a
window is needed, a window over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import count_where, rounded_percent
from ledgerlake.operators.silver import Clock, clock_column, fence_of
from ledgerlake.schema import FENCE_SIGMAS, NO_COST_CENTER


def budget_summary(silver: DataFrame) -> DataFrame:
    """Line count, total and mean amount by month, company, business area and phase."""
    return silver.groupBy("month", "company", "business_area", "phase").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"),
    )


def monthly_totals(silver: DataFrame) -> DataFrame:
    """Total amount by month, company and business area."""
    return silver.groupBy("month", "company", "business_area").agg(F.sum("amount").alias("total"))


def month_over_month(silver: DataFrame) -> DataFrame:
    """Monthly totals with the total of the previous month present for the
    same company and business area (not necessarily the calendar month
    before), the change, and the change relative to the previous magnitude
    (NULL when there is no previous month or it is zero)."""
    totals = monthly_totals(silver)
    w = Window.partitionBy("company", "business_area").orderBy("month")
    prev = F.lag("total").over(w)
    return (
        totals.withColumn("previous_total", prev)
        .withColumn("variance", F.col("total") - F.col("previous_total"))
        .withColumn(
            "variance_ratio",
            F.when(
                F.col("previous_total") != 0,
                F.try_divide(F.col("variance"), F.abs(F.col("previous_total"))),
            ),
        )
        .select("month", "company", "business_area", "total", "previous_total", "variance", "variance_ratio")
    )


def _ranked_top(pairs: DataFrame, by: str, n: int) -> DataFrame:
    """Rows of ``pairs`` whose rank by ``by`` (descending; 1 + number of rows
    strictly greater) is at most ``n``, ties included, with that rank.

    The n-th greatest value comes from a distributed top-n (each task keeps
    n rows), and only the fewer-than-n rows strictly above it are ranked by
    a window, so no single task ever sees all pairs, however many tie.
    """
    threshold = pairs.orderBy(F.col(by).desc()).limit(n).agg(F.min(by)).scalar()
    above = pairs.where(F.col(by) > threshold)
    above_count = above.agg(F.count(F.lit(1))).scalar()
    ranked_above = above.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col(by).desc())).cast("long")
    )
    tied = pairs.where(F.col(by) == threshold).withColumn("rank", (above_count + 1).cast("long"))
    return ranked_above.unionByName(tied)


def top_accounts(silver: DataFrame, n: int = 20) -> DataFrame:
    """Account and company pairs ranked by the sum of their |amount|; pairs
    ranked ``n`` or better are kept, ties at the boundary included.

    The pairs are aggregated once and checkpointed to the shared folder, so
    Silver is scanned once although the ranking reads the pairs three times
    (threshold, rows above it, rows tied with it)."""
    pairs = (
        silver.groupBy("account", "company")
        .agg(
            F.sum("amount").alias("total"),
            F.sum(F.abs("amount")).alias("total_abs"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .checkpoint(eager=True)
    )
    return _ranked_top(pairs, "total_abs", n).select(
        "account", "company", "total", "total_abs", "row_count", "rank"
    )


def profit_center_breakdown(silver: DataFrame) -> DataFrame:
    """Per month, company and profit center: line count, total, and the count
    and percentage (one decimal, half away from zero) of ``NCC`` lines."""
    return (
        silver.groupBy("month", "company", "profit_center")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("amount").alias("total"),
            count_where(F.col("cost_center") == NO_COST_CENTER).alias("ncc_count"),
        )
        .withColumn("ncc_pct", rounded_percent("ncc_count", "row_count", 1))
    )


def silver_anomalies(silver: DataFrame, sigmas: int = FENCE_SIGMAS) -> DataFrame:
    """Silver rows whose |amount| exceeds a fence recomputed on Silver itself.
    A second pass over already trimmed data, not the outliers removed before
    Silver.  Served largest magnitude first (see ``ordered_mart``)."""
    fence = fence_of(silver, sigmas=sigmas)
    return silver.where(F.abs("amount") > fence).select(
        "month", "company", "cost_center", "profit_center", "account", "amount", "_source_file"
    )


def quality_kpi(bronze: DataFrame, silver: DataFrame, rejects: DataFrame, clock: Clock = None) -> DataFrame:
    """One row: Bronze, Silver and reject counts, the reject percentage and the
    reduction from Bronze to Silver (which also counts rejected and dropped
    rows), both to two decimals and NULL on an empty Bronze."""
    spark = bronze.sparkSession
    counts = spark.range(1).select(
        bronze.agg(F.count(F.lit(1))).scalar().alias("bronze_rows"),
        silver.agg(F.count(F.lit(1))).scalar().alias("silver_rows"),
        rejects.agg(F.count(F.lit(1))).scalar().alias("reject_rows"),
    )

    return counts.select(
        "bronze_rows",
        "silver_rows",
        "reject_rows",
        rounded_percent("reject_rows", "bronze_rows", 2).alias("reject_pct"),
        rounded_percent(F.col("bronze_rows") - F.col("silver_rows"), "bronze_rows", 2).alias("reduction_pct"),
        clock_column(clock, bronze).alias("_computed_at"),
    )


def budget_total(silver: DataFrame) -> DataFrame:
    """Grand total (NULL on an empty Silver) and number of entries."""
    return silver.agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("row_count"))


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Total and entry count per month over all companies."""
    return silver.groupBy("month").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("row_count"))


def phase_comparison(silver: DataFrame) -> DataFrame:
    """Per company and month, the total of each budget phase (NULL without
    entries) and the change from one phase to the next."""
    known = ["B1", "B2", "F1"]

    def total(rows: Column, name: str) -> Column:
        return F.sum(F.when(rows, F.col("amount"))).alias(name)

    totals = silver.groupBy("company", "month").agg(
        *[total(F.col("phase") == p, f"{p.lower()}_total") for p in known],
        total(~F.coalesce(F.col("phase").isin(known), F.lit(False)), "other_total"),
    )
    return totals.select(
        "*",
        (F.col("b2_total") - F.col("b1_total")).alias("b1_to_b2"),
        (F.col("f1_total") - F.col("b2_total")).alias("b2_to_f1"),
    )


def top_companies(silver: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` companies with the largest signed total, ties broken by
    company code; ranks 1 to n never repeat.  A distributed top-n, then a
    window over at most n rows."""
    per_company = silver.groupBy("company").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("row_count")
    )
    order = [F.col("total").desc_nulls_last(), F.col("company").asc_nulls_last()]
    top = per_company.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


# Levels of the budget report, from the whole group down.
REPORT_LEVELS = ["company", "business_area", "profit_center"]


def budget_report(silver: DataFrame) -> DataFrame:
    """Budget of the group (level 0), each company (1), its business areas (2) and
    their profit centers (3), per month with rows: row count, total, the total since
    January and that of the whole calendar year.  Codes below a level are NULL.

    Entries are added up once, by all codes; the running totals are windows over the
    few months of each node."""
    levels = [["month", *REPORT_LEVELS[:n]] for n in range(len(REPORT_LEVELS) + 1)]
    sets = [[F.col(c) for c in level] for level in levels]
    # One bit for each code that is rolled up, so real NULL codes are no subtotals.
    rolled = F.bit_count(F.grouping_id("month", *REPORT_LEVELS))
    nodes = silver.groupingSets(sets, "month", *REPORT_LEVELS).agg(
        (F.lit(len(REPORT_LEVELS)) - rolled).cast("int").alias("level"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total"),
    )
    year = Window.partitionBy("level", *REPORT_LEVELS, F.year("month"))
    return nodes.select(
        "level",
        *REPORT_LEVELS,
        "month",
        "row_count",
        "total",
        F.sum("total").over(year.orderBy("month")).alias("year_to_date"),
        F.sum("total").over(year).alias("year_total"),
    )


# Columns by which each Gold table is served.
SERVING_ORDER = {
    "budget_summary": ["month", "company"],
    "month_over_month": ["month", "company"],
    "profit_center_breakdown": ["month", "company", "profit_center"],
    "top_accounts": ["rank"],
}
SERVED_CODES = ["company", "business_area", "phase", "profit_center", "cost_center", "account"]


def serving_order(name: str) -> list[Column]:
    """The order, ascending, in which a Gold table is served: anomalies by magnitude,
    largest first, the others by the columns of ``SERVING_ORDER``."""
    if name == "silver_anomalies":
        return [-F.abs("amount")]
    return [F.col(c) for c in SERVING_ORDER.get(name, [])]


def ordered_mart(df: DataFrame, name: str) -> DataFrame:
    """A Gold table in its presentation order."""
    return df.orderBy(*serving_order(name))


def feed_rows(placed: DataFrame, name: str) -> DataFrame:
    """Rows of a Gold table with their ``position``, in the columns that all tables of
    the dashboard feed share; a column that the table lacks is NULL."""
    total = "amount" if name == "silver_anomalies" else "total"
    codes = [F.col(c) if c in placed.columns else F.lit(None).cast("string").alias(c) for c in SERVED_CODES]
    month = F.col("month") if "month" in placed.columns else F.lit(None).cast("date").alias("month")
    return placed.select(F.lit(name).alias("table_name"), "position", month, *codes, F.col(total).alias("total"))
