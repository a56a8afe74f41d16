"""Entries that Silver holds wrongly or not at all, and the rows that put them right.

These are the pure DataFrame parts; the jobs that store the result are in
:mod:`ledgerlake.plans.repair`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_present, is_finite, parse_month, same_amount
from ledgerlake.operators.history import export_of
from ledgerlake.operators.silver import Clock, clock_column, eligible_rows, latest_per_key
from ledgerlake.schema import CODE_KEY, KEY, SILVER_COLUMNS


def by_export(staged: DataFrame) -> DataFrame:
    """Each ledger key with two of its rows: ``loaded``, which a full build of Silver
    keeps, and ``newest``, the one from the newest export.  ``stale`` tells whether the
    first comes from an older export than the second and has another amount.

    Rows are reduced to one for each key and export first, so a key that holds much of
    the ledger is no single task's."""
    rows = eligible_rows(staged).withColumn("export", export_of("_source_file"))
    versions = latest_per_key(rows, [*KEY, "export"])
    # Structs compare field by field with NULL least, as the order of versions has it.
    version = F.struct("_ingested_at", "_source_file", "amount", "period_type")
    row = F.struct("amount", "export", "_ingested_at", "_source_file", "period_type")
    keys = versions.groupBy(*KEY).agg(
        F.max_by(row, version).alias("loaded"), F.max_by(row, F.struct("export")).alias("newest")
    )
    older = F.col("loaded.export") < F.col("newest.export")
    stale = older & ~same_amount("loaded.amount", "newest.amount")
    return keys.withColumn("stale", F.coalesce(stale, F.lit(False)))


def late_exports(keys: DataFrame) -> DataFrame:
    """The stale entries of :func:`by_export`, with the amount, export and load time that
    Silver has and those it should have."""
    return keys.where("stale").select(
        *KEY,
        F.col("loaded.amount").alias("stale_amount"),
        F.col("loaded.export").alias("stale_export"),
        F.col("loaded._ingested_at").alias("stale_ingested_at"),
        "newest.amount",
        "newest.export",
        "newest._ingested_at",
    )


def with_newest_exports(keys: DataFrame, clock: Clock) -> DataFrame:
    """Silver from the keys of :func:`by_export`, stale entries set right."""
    right = F.when(F.col("stale"), F.col("newest")).otherwise(F.col("loaded"))
    rows = keys.select(*KEY, right.alias("_row")).select(*KEY, "_row.*")
    return rows.withColumn("_silver_processed_at", clock_column(clock)).select(*SILVER_COLUMNS)


def by_spelling(silver: DataFrame) -> DataFrame:
    """Silver rows with the codes of their entry, ``_<code>``: without spaces around them
    and in upper case.  ``_place`` numbers the rows of an entry, the latest first."""
    codes = {f"_{c}": F.upper(F.trim(c)) for c in CODE_KEY}
    newest = [F.desc_nulls_last(c) for c in ("_ingested_at", "_source_file", "amount")]
    entry = Window.partitionBy("month", *codes).orderBy(*newest, *CODE_KEY)
    return silver.withColumns(codes).withColumn("_place", F.row_number().over(entry))


def repeated_spellings(spelled: DataFrame) -> DataFrame:
    """Entries of :func:`by_spelling` that Silver holds more than once: the amount and
    load time of the latest row, and the ``surplus`` that the others add to the total."""
    first = F.col("_place") == 1
    entries = spelled.groupBy("month", *[f"_{c}" for c in CODE_KEY]).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.max(F.when(first, F.col("amount"))).alias("amount"),
        F.max(F.when(first, F.col("_ingested_at"))).alias("_ingested_at"),
        F.sum(F.when(~first, F.col("amount"))).alias("surplus"),
    )
    codes = [F.col(f"_{c}").alias(c) for c in CODE_KEY]
    return entries.where("spellings > 1").select("month", *codes, "spellings", "amount", "_ingested_at", "surplus")


def repairable(rejects: DataFrame) -> DataFrame:
    """The reject log with ``_month``: the budget month of rows whose only fault is how
    it was written (``2026-01``, ``2026M01``, or spaces around it), NULL for all others."""
    plain = F.regexp_replace(F.trim("_raw_month"), r"\A([0-9]{4})[-M]([0-9]{2})\z", "$1$2")
    sound = (F.col("rejection_reason") == "invalid_month") & all_present(CODE_KEY) & is_finite("amount")
    return rejects.withColumn("_month", F.when(sound, parse_month(plain)))


def missing_from(silver: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose key Silver lacks or holds from an earlier load; ``_replaces`` tells
    the second case."""
    held = silver.groupBy(*KEY).agg(F.max("_ingested_at").alias("_held"))
    absent = F.col("_held").isNull() | (F.col("_held") < F.col("_ingested_at"))
    return rows.join(held, KEY, "left").where(absent).withColumn("_replaces", F.col("_held").isNotNull()).drop("_held")
