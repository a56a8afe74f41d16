"""Diagnostics of the loads and of a full refresh.

They answer the questions a data team asks of the ledger: what each load
brought, how much of Bronze is restatement, where every Bronze row ended up,
and which fences a run applied.  All are grouped aggregates with partial
aggregation before the shuffle; the few windows run over rows already
reduced to one per key and load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    all_present,
    count_where,
    fence_stats,
    finite_sum,
    is_finite,
    is_non_finite,
    key_window,
    same_amount,
    version_order,
)
from ledgerlake.operators.quarantine import with_reject_reason
from ledgerlake.operators.silver import complete_keys, fence_of, spread
from ledgerlake.schema import KEY, STAGED_COLUMNS


def load_inventory(staged: DataFrame) -> DataFrame:
    """Per load and source file: rows, complete-key rows, NULL and non-finite
    amounts, and the sum of the finite amounts."""
    return staged.groupBy("_ingested_at", "_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(all_present(KEY)).alias("complete_key_rows"),
        count_where(F.col("amount").isNull()).alias("null_amounts"),
        count_where(is_non_finite("amount")).alias("non_finite_amounts"),
        finite_sum("amount").alias("amount_sum"),
    )


def repeated_file_loads(bronze: DataFrame) -> DataFrame:
    """Source files appended by more than one load: number of loads, first and
    last load, all rows, and the rows of the first load."""
    per_load = bronze.groupBy("_source_file", "_ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_load.groupBy("_source_file")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("_ingested_at").alias("first_load"),
            F.max("_ingested_at").alias("last_load"),
            F.sum("n").alias("rows"),
            F.min_by("n", "_ingested_at").alias("first_load_rows"),
        )
        .where(F.col("loads") > 1)
        .select("_source_file", "loads", "first_load", "last_load", "rows", "first_load_rows")
    )


def uniqueness_violations(staged: DataFrame) -> DataFrame:
    """One row measuring duplication before deduplication: complete-key rows,
    distinct keys, surplus rows, keys seen more than once and the most
    versions of one key."""
    per_key = complete_keys(staged).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("complete_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
        count_where(F.col("n") > 1).alias("repeated_keys"),
        F.max("n").cast("long").alias("max_versions"),
    )


def revision_profile(staged: DataFrame) -> DataFrame:
    """Keys seen more than once: versions, loads, distinct non-null amounts
    (NaN counted once, -0.0 equal to 0.0), all non-null amounts ascending
    with NaN last, and whether the value was revised rather than only
    restated.

    One aggregate per key collects its amounts and load times (a key's
    versions are bounded by the loads that restate it); the distinct counts
    come from those collections instead of distinct aggregates, which would
    each need a row expansion and a second shuffle."""
    return (
        complete_keys(staged)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.size(F.collect_set("_ingested_at")).cast("long").alias("loads"),
            F.sort_array(F.collect_list("amount")).alias("amounts"),
        )
        .where(F.col("versions") > 1)
        .withColumn(
            "distinct_amounts",
            F.size(F.array_distinct(F.transform("amounts", lambda a: a + F.lit(0.0)))).cast("long"),
        )
        .withColumn("revised", F.col("distinct_amounts") > 1)
        .select(*KEY, "versions", "loads", "distinct_amounts", "amounts", "revised")
    )


def period_type_conflicts(staged: DataFrame) -> DataFrame:
    """Keys whose rows carry two or more distinct non-null period types, which
    Silver collapses into one row; the types sorted, and the key's rows.

    Rows are first counted per key and period type (a hash aggregate), so
    the list of types is built from at most a few rows per key.  They are spread
    before, so that no task counts the keys of a whole file split."""
    per_type = spread(complete_keys(staged)).groupBy(*KEY, "period_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_type.groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list("period_type")).alias("period_types"),
            F.sum("n").cast("long").alias("rows"),
        )
        .where(F.size("period_types") >= 2)
    )


def key_versions(staged: DataFrame) -> DataFrame:
    """One version per complete key and load (greatest source file, amount
    and period type, NULLs last), compared with the key's version at its
    previous load: ``_seen`` (an earlier version exists) and ``_previous``
    (its amount).  A group limit before the shuffle keeps one row per key,
    load and task."""
    per_load = Window.partitionBy(*key_window(KEY, "_ingested_at")).orderBy(*version_order()[1:])
    versions = (
        spread(complete_keys(staged))
        .withColumn("_pick", F.row_number().over(per_load))
        .where("_pick = 1")
        .select(*KEY, "_ingested_at", "amount")
    )
    history = Window.partitionBy(*key_window(KEY)).orderBy("_ingested_at")
    return versions.select(
        *KEY,
        "_ingested_at",
        "amount",
        F.lag("amount").over(history).alias("_previous"),
        F.lag("_ingested_at").over(history).isNotNull().alias("_seen"),
    )


def restatement_summary(staged: DataFrame) -> DataFrame:
    """Per load: keys that arrived new, revised (amount differs from the key's
    version at its previous load) or restated unchanged."""
    compared = key_versions(staged)
    return compared.groupBy("_ingested_at").agg(
        count_where(~F.col("_seen")).alias("new_keys"),
        count_where(F.col("_seen") & ~same_amount("amount", "_previous")).alias("revised_keys"),
        count_where(F.col("_seen") & same_amount("amount", "_previous")).alias("restated_keys"),
    )


def month_settlement(staged: DataFrame) -> DataFrame:
    """How late each budget month settles: per month, the loads that carried
    it, its first and last load, the last load that changed it (a new key or
    a revised amount), and how many key versions were new, revised or
    restated unchanged over all loads."""
    changed = ~F.col("_seen") | ~same_amount("amount", "_previous")
    return (
        key_versions(staged)
        .groupBy("month")
        .agg(
            F.count_distinct("_ingested_at").alias("loads"),
            F.min("_ingested_at").alias("first_load"),
            F.max("_ingested_at").alias("last_load"),
            F.max(F.when(changed, F.col("_ingested_at"))).alias("last_change"),
            count_where(~F.col("_seen")).alias("new_keys"),
            count_where(F.col("_seen") & ~same_amount("amount", "_previous")).alias("revised_keys"),
            count_where(F.col("_seen") & same_amount("amount", "_previous")).alias("restated_keys"),
        )
    )


def row_outcomes(staged: DataFrame) -> DataFrame:
    """Every staged row with its fate in a full refresh and whether the reject
    log takes it.

    The winner of each key is found with an aggregate (reduced in every task
    before the shuffle, so a hot key costs one row per task), then matched
    back to its row by a row id; among identical winning rows the one with
    the smallest id is ``kept``.
    """
    rows = with_reject_reason(staged).withColumn("_row_id", F.monotonically_increasing_id())
    complete = all_present(KEY)
    candidates = complete_keys(rows)
    fence = fence_of(candidates)
    eligible = F.coalesce(is_finite("amount") & (F.abs(F.col("amount")) <= fence), F.lit(False))
    winners = (
        spread(candidates.where(eligible))
        .groupBy(*KEY)
        .agg(
            F.max(
                F.struct(
                    F.col("_ingested_at"),
                    F.col("_source_file"),
                    F.col("amount"),
                    F.col("period_type"),
                    (-F.col("_row_id")).alias("_neg_id"),
                )
            ).alias("_win")
        )
        .select((-F.col("_win._neg_id")).alias("_row_id"), F.lit(True).alias("_winner"))
    )
    # Told before the join, which then carries the key columns only where they are asked for.
    lost = (
        F.when(~complete, F.lit("incomplete_key"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(is_non_finite("amount"), F.lit("non_finite"))
        .when(~eligible, F.lit("outlier"))
    )
    told = rows.select("_row_id", *STAGED_COLUMNS, lost.alias("_lost"), (F.col("rejection_reason") != "").alias("rejected"))
    won = F.when(F.col("_winner"), F.lit("kept")).otherwise(F.lit("superseded"))
    return told.join(winners, "_row_id", "left").select(
        *STAGED_COLUMNS, F.coalesce("_lost", won).alias("outcome"), "rejected"
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Rows and finite amount sum per (outcome, rejected); adds up to Bronze."""
    return outcomes.groupBy("outcome", "rejected").agg(
        F.count(F.lit(1)).alias("rows"), finite_sum("amount").alias("amount_sum")
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows and their finite amount sum per reason code; a row with
    several reasons counts once under each."""
    return (
        rejects.select(F.explode(F.split("rejection_reason", ", ")).alias("reason"), "amount")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), finite_sum("amount").alias("amount_sum"))
    )


RECURRENCE_KEY = ["_raw_month", *KEY[1:]]


def reject_recurrence(rejects: DataFrame) -> DataFrame:
    """Rejected entries that come back load after load: per raw month and
    code columns (NULLs grouped together), the loads that sent a rejected
    row, the first and last of them, the rows, and the distinct reason codes
    sorted.  Only entries rejected in more than one load are listed, which
    points at sources that keep sending the same bad lines.

    Load times and codes are collected as sets, bounded by the number of
    loads and codes, and merged before the shuffle."""
    reasons = F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.split("rejection_reason", ", ")))))
    return (
        rejects.groupBy(*RECURRENCE_KEY)
        .agg(
            F.size(F.collect_set("_ingested_at")).cast("long").alias("loads"),
            F.min("_ingested_at").alias("first_load"),
            F.max("_ingested_at").alias("last_load"),
            F.count(F.lit(1)).alias("rows"),
            reasons.alias("reasons"),
        )
        .where(F.col("loads") > 1)
    )


def company_month_scorecard(silver: DataFrame, rejects: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per company and month: Silver lines and total, rejects and anomalies.

    The three sides are aggregated separately and stacked, then summed in one
    more aggregate, instead of two full outer joins."""
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("double")
    s = silver.groupBy("company", "month").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum("amount").alias("silver_total"),
        zero.alias("reject_rows"),
        zero.alias("anomaly_rows"),
    )
    r = (
        rejects.where(F.col("company").isNotNull() & F.col("month").isNotNull())
        .groupBy("company", "month")
        .agg(zero.alias("silver_rows"), none.alias("silver_total"), F.count(F.lit(1)).alias("reject_rows"), zero.alias("anomaly_rows"))
    )
    a = anomalies.groupBy("company", "month").agg(
        zero.alias("silver_rows"), none.alias("silver_total"), zero.alias("reject_rows"), F.count(F.lit(1)).alias("anomaly_rows")
    )
    return (
        s.unionByName(r)
        .unionByName(a)
        .groupBy("company", "month")
        .agg(
            F.sum("silver_rows").cast("long").alias("silver_rows"),
            F.sum("silver_total").alias("silver_total"),
            F.sum("reject_rows").cast("long").alias("reject_rows"),
            F.sum("anomaly_rows").cast("long").alias("anomaly_rows"),
        )
    )


def outlier_fences(staged: DataFrame, silver: DataFrame) -> DataFrame:
    """The three ten-sigma fences of a run: over Silver candidates (complete
    keys), over all staged rows, and over stored Silver."""

    def scope(df: DataFrame, name: str) -> DataFrame:
        return df.agg(*fence_stats("amount")).select(F.lit(name).alias("scope"), "*")

    return (
        scope(complete_keys(staged), "silver_candidates")
        .unionByName(scope(staged, "all_staged"))
        .unionByName(scope(silver, "silver"))
    )


def approx_key_cardinality(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per company: complete-key rows and a HyperLogLog++ estimate of its
    distinct keys (relative standard deviation ``rsd``), to size the Silver
    build without a shuffle of every key."""
    key_hash = F.xxhash64(*[F.col(c) for c in KEY])
    return (
        complete_keys(staged)
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key_hash, rsd).cast("double").alias("approx_keys"),
        )
        .withColumn("approx_ratio", F.col("rows") / F.col("approx_keys"))
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company: row count and the 0.5, 0.9 and 0.99 quantiles of its
    amounts from a mergeable sketch; each is one of the company's amounts,
    with rank error at most n / accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("company")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("company", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
