"""Rows are spread before they are sorted or grouped, so that no task holds a whole file split."""

from __future__ import annotations

import pytest

from ledgerlake.operators.audit import key_versions, outcome_counts, period_type_conflicts, row_outcomes
from ledgerlake.operators.history import budget_bridge, silver_history
from ledgerlake.operators.silver import latest_per_key
from ledgerlake.operators.staging import stage
from tests.ledger_rows import bronze, row


@pytest.mark.parametrize("job", [latest_per_key, key_versions, period_type_conflicts])
def test_no_sort_or_group_before_the_first_shuffle(spark, scratch, job):
    bronze(spark, [row(account=a) for a in "aab"]).write.parquet(f"{scratch}/ledger")
    plan = job(stage(spark.read.parquet(f"{scratch}/ledger")))._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.rindex("Exchange") :]
    assert "FileScan" in scan
    assert not any(step in scan for step in ("Sort", "Aggregate", "WindowGroupLimit"))


@pytest.mark.parametrize("job, least", [(silver_history, 2), (budget_bridge, 4)])
def test_loads_of_a_key_move_together_once(spark, scratch, job, least):
    bronze(spark, [row(account=a) for a in "aab"]).write.parquet(f"{scratch}/ledger")
    plan = job(stage(spark.read.parquet(f"{scratch}/ledger")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == least


def test_counts_of_outcomes_move_no_keys(spark):
    counts = outcome_counts(row_outcomes(stage(bronze(spark, [row(account=a) for a in "aab"]))))
    node = counts._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    assert "account" not in node.children().apply(0).output().mkString(" ")
