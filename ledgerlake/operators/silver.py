"""Silver: the current state of the ledger, one row per key.

Build order matters and is kept: complete keys first, then the outlier fence
(computed on those rows), then the latest version per key.  An outlying
revision therefore leaves the older value of its key in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_present, fence_stats, is_finite, key_window, version_order
from ledgerlake.schema import FENCE_SIGMAS, KEY, SILVER_COLUMNS

Clock = dt.datetime | Column | None


def clock_column(clock: Clock, bronze: DataFrame | None = None) -> Column:
    """The run's clock as a column.

    A datetime is used as given.  Without one, the run is stamped with the
    latest load time it read, so a rerun over the same input is repeatable.
    """
    if isinstance(clock, Column):
        return clock
    if clock is not None:
        return F.lit(clock).cast("timestamp")
    if bronze is None:
        raise ValueError("a clock or the Bronze rows it derives from is needed")
    return bronze.agg(F.max("_ingested_at")).scalar()


def complete_keys(staged: DataFrame) -> DataFrame:
    """Rows whose eight key columns are all non-null."""
    return staged.where(all_present(KEY))


def magnitude_stats(df: DataFrame, amount: str = "amount", sigmas: int = FENCE_SIGMAS) -> DataFrame:
    """One row: count, mean and sample deviation of |amount| over the finite
    amounts, and the fence.  A plain global aggregate: partial aggregation in
    every task, then a single tiny merge."""
    return df.agg(*fence_stats(amount, sigmas))


def fence_of(df: DataFrame, amount: str = "amount", sigmas: int = FENCE_SIGMAS) -> Column:
    """The fence of ``df`` as an uncorrelated scalar subquery, evaluated once
    before the main query runs; no join and no global window."""
    return magnitude_stats(df, amount, sigmas).select("fence").scalar()


def drop_outliers(df: DataFrame, fence: Column, amount: str = "amount") -> DataFrame:
    """Keep finite amounts whose magnitude is at most the fence.  NULL, NaN
    and infinite amounts go; a NULL fence (fewer than two values) keeps none."""
    a = F.col(amount)
    return df.where(is_finite(a) & (F.abs(a) <= fence))


def eligible_rows(staged: DataFrame) -> DataFrame:
    """Rows that Silver may hold: complete keys, and amounts within the fence of those rows."""
    candidates = complete_keys(staged)
    return drop_outliers(candidates, fence_of(candidates))


def spread(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """The rows dealt out anew by key, load and file.

    Stored ledgers are packed so well that one split of a file unpacks to gigabytes.
    What sorts or groups rows before its own shuffle does so on tasks of measured size
    then, and a key that holds much of the ledger still lies in many of them."""
    return df.repartition(*dict.fromkeys([*key, "_ingested_at", "_source_file"]))


def latest_per_key(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Keep the winning version of each key (see ``version_order``).

    ``row_number() == 1`` is planned with a group limit on both sides of the
    window's shuffle, so even a key holding a large share of the rows sends at
    most one row per task to the one that picks its winner.  The window is partitioned
    on a hash of the key ahead of the key, which makes its sorts cheap.
    """
    w = Window.partitionBy(*key_window(key)).orderBy(*version_order())
    return spread(df, key).withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def build_silver(staged: DataFrame, clock: Clock = None, sigmas: int = FENCE_SIGMAS) -> DataFrame:
    """Full-refresh Silver from staged rows: complete keys, outliers removed
    with a fence over those rows, latest version per key, stamped with the
    clock as ``_silver_processed_at``."""
    candidates = complete_keys(staged)
    kept = drop_outliers(candidates, fence_of(candidates, sigmas=sigmas))
    latest = latest_per_key(kept)
    stamp = clock_column(clock, staged)
    return latest.withColumn("_silver_processed_at", stamp).select(*SILVER_COLUMNS)
