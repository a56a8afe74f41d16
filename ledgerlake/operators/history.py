"""The past of ledger keys: which amount was valid when, why Silver holds the value
it holds, and which entries the source no longer carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_finite, is_non_finite, key_window, version_order
from ledgerlake.operators.ordering import store_in_order, with_position
from ledgerlake.operators.silver import (
    build_silver,
    complete_keys,
    drop_outliers,
    eligible_rows,
    fence_of,
    latest_per_key,
)
from ledgerlake.schema import KEY

# The year and month of an export, within its file name.
EXPORT = r"(?s).*([0-9]{4}M[0-9]{2})"


def latest_per_load(df: DataFrame) -> DataFrame:
    """The winning version of each key in each load, with all loads of a key in one task.

    Each file's winner is picked first, where the rows already lie together.  So the rows
    move once more only, and windows over the loads of a key find them in place."""
    files = latest_per_key(df, [*KEY, "_ingested_at", "_source_file"]).repartition(*KEY)
    versions = Window.partitionBy(*key_window(), "_ingested_at").orderBy(*version_order())
    return files.withColumn("_version", F.row_number().over(versions)).where("_version = 1").drop("_version")


def silver_history(staged: DataFrame) -> DataFrame:
    """Periods of validity of each key's amounts.

    The rows that Silver may hold are reduced to one for each key and load.
    Successive loads with equal amounts form a period, from the first of them
    (``valid_from``) to the next period of the key (``valid_to``, NULL for the last);
    ``loads`` counts them.  A load that omits a key does not end its period.  The open
    periods are the keys and amounts of a full build of Silver."""
    candidates = complete_keys(staged)
    versions = latest_per_load(drop_outliers(candidates, fence_of(candidates)))
    # One row for each load at most, so that no window grows with the entries of a key.
    loads = Window.partitionBy(*key_window()).orderBy("_ingested_at")
    numbered = versions.select(
        *KEY,
        "amount",
        "_ingested_at",
        F.row_number().over(loads).alias("_load"),
        F.lag("amount").over(loads).alias("_before"),
        F.count(F.lit(1)).over(Window.partitionBy(*key_window())).alias("_last"),
    )
    starts = numbered.where(F.col("_before").isNull() | (F.col("_before") != F.col("amount")))
    ends = F.coalesce(F.lead("_load").over(loads), F.col("_last") + 1)
    return starts.select(
        *KEY,
        "amount",
        F.col("_ingested_at").alias("valid_from"),
        F.lead("_ingested_at").over(loads).alias("valid_to"),
        (ends - F.col("_load")).cast("long").alias("loads"),
    )


def key_history(staged: DataFrame, path: str) -> DataFrame:
    """Every version of every complete key, numbered in load order, with its fate in a
    full build of Silver and the value that Silver holds.

    Versions are numbered by a sort of all rows, kept at ``path``: a key that holds
    much of the ledger spreads over many tasks, and equal rows do too."""
    candidates = complete_keys(staged)
    eligible = is_finite("amount") & (F.abs("amount") <= fence_of(candidates))
    rows = candidates.select(
        *KEY,
        "_ingested_at",
        "_source_file",
        "period_type",
        "amount",
        F.coalesce(eligible, F.lit(False)).alias("_eligible"),
        F.xxhash64(*KEY).alias("_key_hash"),
        F.monotonically_increasing_id().alias("_id"),
    )
    order = ["_key_hash", *KEY, "_ingested_at", "_source_file", "amount", "period_type", "_id"]
    numbered = with_position(store_in_order(rows, [F.col(c) for c in order], path), [], "_row")
    last = F.when(F.col("_eligible"), F.struct("_row", "amount", "_ingested_at"))
    keys = numbered.groupBy("_key_hash", *KEY).agg(F.min("_row").alias("_first"), F.max(last).alias("_kept"))
    outcome = (
        F.when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(is_non_finite("amount"), F.lit("non_finite"))
        .when(~F.col("_eligible"), F.lit("outlier"))
        .when(F.col("_row") == F.col("_kept._row"), F.lit("kept"))
        .otherwise(F.lit("superseded"))
    )
    return numbered.join(keys, ["_key_hash", *KEY]).select(
        *KEY,
        (F.col("_row") - F.col("_first") + 1).alias("version"),
        "_ingested_at",
        "_source_file",
        "period_type",
        "amount",
        outcome.alias("outcome"),
        F.col("_kept.amount").alias("silver_amount"),
        F.col("_kept._ingested_at").alias("silver_ingested_at"),
    )


def export_of(source_file: str | Column) -> Column:
    """The export a file belongs to, such as ``2026M05``: the last such part of its
    path.  NULL when there is none."""
    return F.nullif(F.regexp_extract(source_file, EXPORT, 1), F.lit(""))


def withdrawn_entries(staged: DataFrame) -> DataFrame:
    """Silver entries whose key the latest export no longer carries, with the last
    export that did.  Exports are told by their files' names, not by load time, so a
    late load of an old file does not count as news."""
    exports = staged.select(*KEY, export_of("_source_file").alias("_export"))
    latest = exports.agg(F.max("_export")).scalar()
    seen = complete_keys(exports).groupBy(*KEY).agg(F.max("_export").alias("last_export"))
    gone = seen.where(latest.isNotNull() & ~F.coalesce(F.col("last_export") == latest, F.lit(False)))
    return build_silver(staged).select(*KEY, "amount").join(gone, KEY)


def budget_bridge(staged: DataFrame) -> DataFrame:
    """How each load moved each company's budget: ``opening`` total, amounts ``added`` by
    new keys, ``increased`` and ``decreased`` by changed ones, and ``closing`` total.

    A key keeps its amount until a later load brings another.  A company's last closing
    total is the one it has in a full build of Silver.  Running totals are taken over
    one row for each company and load."""
    versions = latest_per_load(eligible_rows(staged))
    before = F.lag("amount").over(Window.partitionBy(*key_window()).orderBy("_ingested_at"))
    moves = versions.select("company", "_ingested_at", "amount", before.alias("_before"))
    change = F.col("amount") - F.col("_before")

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))

    loads = moves.groupBy("company", "_ingested_at").agg(
        total(F.col("_before").isNull(), F.col("amount")).alias("added"),
        total(change > 0, change).alias("increased"),
        total(change < 0, change).alias("decreased"),
    )
    by_load = Window.partitionBy("company").orderBy("_ingested_at")
    net = F.col("added") + F.col("increased") + F.col("decreased")
    closed = loads.withColumn("closing", F.sum(net).over(by_load))
    opening = F.coalesce(F.lag("closing").over(by_load), F.lit(0.0))
    return closed.select("company", "_ingested_at", opening.alias("opening"), "added", "increased", "decreased", "closing")
