"""A ledger derived from the lineitem table with fixed arithmetic (made-up
budget rows with known damage), and the full-refresh figures it must give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_present, is_finite
from ledgerlake.operators import audit, marts
from ledgerlake.operators.quarantine import quarantine
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.schema import BRONZE_COLUMNS, KEY

START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def derived_bronze(lineitem):
    h = 31 * F.col("l_orderkey") + 17 * F.col("l_partkey") + 7 * F.col("l_suppkey") + F.col("l_linenumber")
    e = h % 401
    p = F.concat(F.lit("P"), (F.col("l_orderkey") % 4).cast("string"))
    a0 = F.floor(4 * F.col("l_extendedprice")).cast("double") / 4
    a = F.when(F.col("l_returnflag") == "R", -a0).otherwise(a0)

    def unless(value, *codes):
        return F.when(~e.isin(*codes), value)

    month = F.when(e == 0, F.lit("202613")).otherwise(
        F.concat(F.lit("2026"), F.lpad(F.month("l_shipdate").cast("string"), 2, "0"))
    )
    value = (
        F.when(h % 2999 == 7, F.signum(a) * F.lit(1.879e15))
        .when(h % 997 == 11, a * 1000)
        .otherwise(a)
    )
    return lineitem.select(
        unless(month, 1).alias("raw_month"),
        unless(F.when(F.col("l_linenumber") <= 2, p).otherwise(F.concat(F.lit("C"), (F.col("l_linenumber") % 2).cast("string"))), 2).alias("raw_entity_org"),
        unless(p, 3).alias("raw_profit_center"),
        unless(F.concat(F.lit("063"), (F.col("l_partkey") % 3).cast("string")), 4).alias("raw_business_area"),
        unless(F.concat(F.lit("138"), (F.col("l_suppkey") % 5).cast("string")), 5, 10).alias("raw_company"),
        unless(F.lpad(F.floor(F.col("l_partkey") / 250).cast("string"), 10, "0"), 6).alias("raw_account"),
        F.lit("M").alias("raw_period_type"),
        unless(F.col("l_linestatus"), 7, 10).alias("raw_phase"),
        unless(F.lit("A0"), 8).alias("raw_audit_tracking"),
        unless(value, 9).alias("raw_value"),
        (F.lit(START).cast("timestamp") + F.make_interval(days=(h % 4).cast("int"))).alias("_ingested_at"),
        F.concat(F.lit("extract_"), (h % 4).cast("string"), F.lit(".csv")).alias("_source_file"),
        F.lit("fixture").alias("_ingestion_job"),
    ).select(*BRONZE_COLUMNS)


# Full-refresh figures of the derived ledger: Bronze rows, incomplete keys,
# complete-key outliers, complete keys with a NULL amount, Silver rows,
# reject rows, Silver anomalies, NCC rows in Silver, ranked account and
# company pairs, and the sum of Silver amounts.
EXPECTED = {
    "sf0.001": (6000, 164, 1, 20, 3155, 165, 4, 991, 5, 383803776.75),
    "sf0.01": (60000, 1518, 21, 173, 27806, 1539, 26, 8837, 40, 1705063590.75),
}


# Rows replaced by a later version of their key.
SUPERSEDED = {"sf0.001": 2660, "sf0.01": 30482}


@pytest.mark.parametrize("sf", sorted(EXPECTED))
def test_derived_ledger_figures(spark, data_dir, sf):
    lineitem = spark.read.parquet(f"{data_dir}/{sf}/lineitem.parquet")
    staged = stage(derived_bronze(lineitem)).cache()
    silver = build_silver(staged).cache()
    complete = staged.where(all_present(KEY))
    fence = complete.agg(F.avg(F.when(is_finite("amount"), F.abs("amount"))) + 10 * F.stddev_samp(F.when(is_finite("amount"), F.abs("amount")))).first()[0]
    got = (
        staged.count(),
        staged.where(~all_present(KEY)).count(),
        complete.where(F.abs("amount") > fence).count(),
        complete.where(F.col("amount").isNull()).count(),
        silver.count(),
        quarantine(staged).count(),
        marts.silver_anomalies(silver).count(),
        silver.where(F.col("cost_center") == "NCC").count(),
        silver.select("account", "company").distinct().count(),
        silver.agg(F.sum("amount")).first()[0],
    )
    assert got[:9] == EXPECTED[sf][:9]
    assert got[9] == pytest.approx(EXPECTED[sf][9], rel=1e-12)
    outcomes = {r["outcome"]: r["n"] for r in audit.row_outcomes(staged).groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert outcomes["kept"] == EXPECTED[sf][4]
    assert outcomes["incomplete_key"] == EXPECTED[sf][1]
    assert outcomes["no_amount"] == EXPECTED[sf][3]
    assert outcomes["outlier"] == EXPECTED[sf][2]
    assert outcomes["superseded"] == SUPERSEDED[sf]
