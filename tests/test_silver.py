"""Staging, Silver, rejects and Gold on a hand-computed mini ledger, and the
outlier fence on its boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.operators.quarantine import quarantine
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from tests.ledger_rows import LOAD1, LOAD2, bronze, mini_ledger, row

CLOCK = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _by_month(df, *cols):
    return {r["month"].strftime("%Y%m"): tuple(r[c] for c in cols) for r in df.collect()}


def test_stage_parses_months_and_recodes(spark):
    rows = [
        row("202601", "P1"), row("202613"), row("2026-03"), row("20263"), row(" 202603"),
        row("202500"), row("202512"), row("202601", None), row("202601", "P1", profit=None),
    ]
    staged = stage(bronze(spark, rows)).collect()
    months = [r["month"] for r in staged]
    assert months[0] == dt.date(2026, 1, 1)
    assert months[1:6] == [None] * 5
    assert months[6] == dt.date(2025, 12, 1)
    assert staged[0]["cost_center"] == "NCC"
    assert staged[7]["cost_center"] is None
    assert staged[8]["cost_center"] == "P1"
    assert staged[2]["_raw_month"] == "2026-03"
    assert "_ingestion_job" not in stage(bronze(spark, rows)).columns


def test_mini_ledger_silver_and_rejects(spark):
    staged = stage(mini_ledger(spark))
    silver = build_silver(staged, CLOCK)
    got = sorted((r["month"].strftime("%Y%m"), r["cost_center"], r["amount"]) for r in silver.collect())
    assert got == [("202601", "C1", 120.0), ("202601", "NCC", -20.0), ("202602", "C1", 0.0), ("202604", "C1", 50.0)]
    assert {r["_silver_processed_at"] for r in silver.collect()} == {CLOCK.replace(tzinfo=None)}
    rejects = quarantine(staged, CLOCK).collect()
    assert sorted(r["rejection_reason"] for r in rejects) == [
        "invalid_month",
        "missing_cost_center, missing_company",
    ]


def test_mini_ledger_gold(spark):
    silver = build_silver(stage(mini_ledger(spark)), CLOCK).cache()
    summary = _by_month(marts.budget_summary(silver), "row_count", "total", "mean")
    assert summary == {"202601": (2, 100.0, 50.0), "202602": (1, 0.0, 0.0), "202604": (1, 50.0, 50.0)}
    mom = _by_month(marts.month_over_month(silver), "previous_total", "variance", "variance_ratio")
    assert mom == {"202601": (None, None, None), "202602": (100.0, -100.0, -1.0), "202604": (0.0, 50.0, None)}
    breakdown = _by_month(marts.profit_center_breakdown(silver), "ncc_count", "row_count", "ncc_pct")
    assert breakdown["202601"] == (1, 2, 50.0)
    top = marts.top_accounts(silver).collect()
    assert [(r["total"], r["total_abs"], r["row_count"], r["rank"]) for r in top] == [(150.0, 190.0, 4, 1)]
    assert marts.silver_anomalies(silver).count() == 0


def test_mini_ledger_kpi(spark):
    b = mini_ledger(spark)
    staged = stage(b)
    kpi = marts.quality_kpi(b, build_silver(staged, CLOCK), quarantine(staged, CLOCK), CLOCK).first()
    assert (kpi["bronze_rows"], kpi["silver_rows"], kpi["reject_rows"]) == (8, 4, 2)
    assert (kpi["reject_pct"], kpi["reduction_pct"]) == (25.0, 50.0)


def test_kpi_empty_bronze(spark):
    empty = bronze(spark, [])
    kpi = marts.quality_kpi(empty, build_silver(stage(empty), CLOCK), quarantine(stage(empty), CLOCK), CLOCK).first()
    assert kpi["bronze_rows"] == 0 and kpi["reject_pct"] is None and kpi["reduction_pct"] is None


@pytest.mark.parametrize(
    "ones, extremes, expected_outliers",
    [(100, [1e6], 0), (101, [1e6], 1), (201, [1e6, -1e6], 2), (2, [], 0)],
)
def test_fence_boundaries(spark, ones, extremes, expected_outliers):
    rows = [row(account=f"{i:010d}", value=1.0) for i in range(ones)]
    rows += [row(account=f"x{i:09d}", value=v) for i, v in enumerate(extremes)]
    staged = stage(bronze(spark, rows))
    assert build_silver(staged, CLOCK).count() == len(rows) - expected_outliers
    assert quarantine(staged, CLOCK).count() == expected_outliers


def test_single_row_is_in_neither_table(spark):
    staged = stage(bronze(spark, [row(value=3.0)]))
    assert build_silver(staged, CLOCK).count() == 0
    assert quarantine(staged, CLOCK).count() == 0


def test_non_finite_amounts_are_rejected_not_kept(spark):
    rows = [row(account=f"{i:010d}", value=1.0) for i in range(5)]
    rows += [row(account="nan", value=float("nan")), row(account="inf", value=float("inf"))]
    staged = stage(bronze(spark, rows))
    silver = build_silver(staged, CLOCK)
    assert silver.count() == 5
    reasons = {r["account"]: r["rejection_reason"] for r in quarantine(staged, CLOCK).collect()}
    assert reasons == {"nan": "non_finite", "inf": "non_finite"}


def test_latest_version_wins_with_tie_break(spark):
    rows = [
        row(value=1.0, at=LOAD1, file="f9.csv"),
        row(value=2.0, at=LOAD2, file="f1.csv"),
        row(value=3.0, at=LOAD2, file="f2.csv"),
        row(value=4.0, at=LOAD2, file="f2.csv", period="Q"),
        row(value=4.0, at=LOAD2, file="f2.csv", period=None),
        row(account="other", value=9.0),
    ]
    silver = build_silver(stage(bronze(spark, rows)), CLOCK)
    winner = silver.where(F.col("account") == "0000600000").collect()
    assert len(winner) == 1
    assert (winner[0]["amount"], winner[0]["_source_file"], winner[0]["period_type"]) == (4.0, "f2.csv", "Q")


def test_outlier_revision_keeps_older_value(spark):
    rows = [row(account=f"{i:010d}", value=1.0) for i in range(150)]
    rows += [row(account="k", value=2.0, at=LOAD1), row(account="k", value=1e9, at=LOAD2)]
    silver = build_silver(stage(bronze(spark, rows)), CLOCK)
    assert silver.where(F.col("account") == "k").first()["amount"] == 2.0


def test_input_order_and_partitions_do_not_matter(spark):
    b = mini_ledger(spark)
    one = build_silver(stage(b.coalesce(1)), CLOCK).orderBy("month", "cost_center").collect()
    many = build_silver(stage(b.repartition(7).orderBy(F.rand(3))), CLOCK).orderBy("month", "cost_center").collect()
    assert one == many


def test_hot_key_is_reduced_before_the_shuffle(spark):
    hot = [row(value=float(i % 7), at=LOAD1 if i % 2 else LOAD2, file=f"f{i % 5}.csv") for i in range(600)]
    rest = [row(account=f"{i:010d}", value=float(i % 11)) for i in range(1200)]
    b = bronze(spark, hot + rest).repartition(12)
    silver = build_silver(stage(b), CLOCK)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    winner = silver.where(F.col("account") == "0000600000").collect()
    assert len(winner) == 1
    assert (winner[0]["_ingested_at"], winner[0]["_source_file"], winner[0]["amount"]) == (
        LOAD2.replace(tzinfo=None), "f4.csv", 6.0
    )
    assert silver.count() == 1201
