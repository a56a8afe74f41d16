"""Reject log: staged rows that cannot enter Silver, with their reasons.

Its fence is computed over all staged rows with a finite amount, incomplete
keys included, so it differs from Silver's: a row can be both kept in Silver
and rejected, or neither (a complete key with a NULL amount).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import reject_reason
from ledgerlake.operators.silver import Clock, clock_column, fence_of
from ledgerlake.schema import FENCE_SIGMAS, KEY, NO_COST_CENTER, REJECT_COLUMNS


def with_reject_reason(
    staged: DataFrame, sigmas: int = FENCE_SIGMAS, missing_amounts: bool = False
) -> DataFrame:
    """Staged rows with ``rejection_reason`` (empty string when none applies)."""
    return staged.withColumn("rejection_reason", reject_reason(fence_of(staged, sigmas=sigmas), missing_amounts))


def quarantine(
    staged: DataFrame, clock: Clock = None, sigmas: int = FENCE_SIGMAS, missing_amounts: bool = False
) -> DataFrame:
    """Rows with an invalid month, a missing key column, a non-finite amount or
    a finite amount beyond the fence, each with its reason codes and
    ``_rejected_at``.  Repeated rows stay repeated.

    Rows with a complete key and no amount are in neither Silver nor the rejects
    unless ``missing_amounts`` is set."""
    flagged = with_reject_reason(staged, sigmas, missing_amounts).where(F.col("rejection_reason") != "")
    return flagged.withColumn("_rejected_at", clock_column(clock, staged)).select(*REJECT_COLUMNS)


def _known_by(silver: DataFrame) -> DataFrame:
    """Silver entries as each reject would know them: by the whole key, and by the key
    without one column (``_gap``).  An entry booked on its own profit center is also
    known by that as its cost center, which is how it looks while the profit center is
    missing."""
    whole = {c: F.col(c) for c in KEY}
    views = [(None, whole), *[(gap, {**whole, gap: F.lit(None)}) for gap in KEY]]
    own = {**whole, "cost_center": F.col("profit_center"), "profit_center": F.lit(None)}
    views.append(("profit_center", own))
    kinds = {f.name: f.dataType for f in silver.schema.fields}
    shown = [
        F.struct(F.lit(gap).cast("string").alias("_gap"), *[v.cast(kinds[c]).alias(f"_{c}") for c, v in view.items()])
        for gap, view in views
    ]
    booked_on_own = (F.col("cost_center") == NO_COST_CENTER) & (F.col("profit_center") != NO_COST_CENTER)
    shown = F.when(booked_on_own, F.array(*shown)).otherwise(F.array(*shown[:-1]))
    return silver.select(F.inline(shown), F.col("amount").alias("_amount"), F.col("_ingested_at").alias("_at"))


def follow_up(rejects: DataFrame, silver: DataFrame) -> DataFrame:
    """What became of each reject: ``unidentifiable`` with two key columns missing or
    more, else ``open``, ``corrected`` or ``ambiguous`` with none, one or several Silver
    entries of later loads that agree in all key columns it has.  A corrected reject
    also gets the amount and load time of its correction.

    One equality join serves all patterns of missing columns.  Rejects that ask for the
    same are looked up once."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY]))
    marked = rejects.withColumn("_missing", missing)
    asked = marked.where(F.size("_missing") < 2).select(*KEY, "_ingested_at", F.get("_missing", F.lit(0)).alias("_gap"))
    asked = asked.distinct().withColumnRenamed("_gap", "_asked")
    same = [F.col("_asked").eqNullSafe(F.col("_gap"))]
    same += [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    found = asked.join(_known_by(silver), [*same, F.col("_at") > F.col("_ingested_at")])
    answers = found.groupBy(*KEY, "_ingested_at").agg(
        F.count(F.lit(1)).alias("_found"), F.first("_amount").alias("_amount"), F.first("_at").alias("_at")
    )
    answers = answers.withColumnsRenamed({c: f"_{c}" for c in KEY} | {"_ingested_at": "_since"})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    status = (
        F.when(F.size("_missing") > 1, F.lit("unidentifiable"))
        .when(F.col("_found").isNull(), F.lit("open"))
        .when(F.col("_found") == 1, F.lit("corrected"))
        .otherwise(F.lit("ambiguous"))
    )
    return marked.join(answers, [*same, F.col("_ingested_at").eqNullSafe(F.col("_since"))], "left").select(
        *REJECT_COLUMNS,
        status.alias("status"),
        F.when(F.col("_found") == 1, F.col("_amount")).alias("corrected_amount"),
        F.when(F.col("_found") == 1, F.col("_at")).alias("corrected_at"),
    )
