"""The nineteen checks pass on built layers and fail on bad rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import checks
from ledgerlake.operators.quarantine import quarantine
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.plans.reports import gold_tables
from tests.ledger_rows import bronze, mini_ledger, row

CLOCK = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _report(spark, silver, b):
    tables = gold_tables(b, silver, quarantine(stage(b), CLOCK), CLOCK)
    tables["silver"] = silver
    return {r["check_name"]: (r["table_name"], r["failures"], r["passed"]) for r in checks.quality_report(tables).collect()}


def test_checks_pass_on_built_silver(spark):
    b = mini_ledger(spark)
    report = _report(spark, build_silver(stage(b), CLOCK), b)
    assert len(report) == 19
    assert all(passed for _, _, passed in report.values())
    assert report["silver.unique(key)"] == ("silver", 0, True)
    assert report["top_accounts.unique(rank)"][0] == "top_accounts"


def test_checks_fail_on_staged_rows(spark):
    b = mini_ledger(spark)
    staged = stage(b).drop("_raw_month").withColumn("_silver_processed_at", F.lit(CLOCK))
    report = _report(spark, staged, b)
    assert report["silver.not_null(month)"][1] == 1
    assert report["silver.not_null(cost_center)"][1] == 1
    assert report["silver.unique(key)"][1] == 1
    assert not report["budget_summary.not_null(month)"][2]


def test_key_violations(spark):
    rows = [row(value=1.0), row(value=2.0), row(month="202613", value=3.0), row(month="202613", value=3.0), row(entity=None, company=None)]
    silver = stage(bronze(spark, rows))
    got = sorted((r["rule"], r["occurrences"]) for r in checks.key_violations(silver).collect())
    assert got == [
        ("not_null(company)", 1),
        ("not_null(cost_center)", 1),
        ("not_null(month)", 1),
        ("not_null(month)", 1),
        ("unique(key)", 2),
    ]
