"""Histories of ledger keys on hand-made rows: periods, versions, withdrawn entries."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.history import key_history, silver_history, withdrawn_entries
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.schema import KEY
from tests.ledger_rows import LOAD1, LOAD2, LOAD3, UTC, bronze, row


def _utc(at):
    return at and at.astimezone(UTC)


def _padding(at=LOAD1):
    """Entries near the others, so that the fence takes none of them for an outlier."""
    return [row(account=f"pad{i}", value=float(i), at=at) for i in range(3)]


def test_periods_of_validity(spark):
    late = LOAD3.replace(month=6)
    rows = [
        row(account="a", value=0.0, at=LOAD1),
        row(account="a", value=-0.0, at=LOAD2),  # the same amount
        row(account="a", value=2.0, at=LOAD3),
        row(account="a", value=1.0, at=LOAD3),  # within a load the greater amount counts
        row(account="a", value=0.0, at=late),  # back to an earlier amount: a new period
        row(account="b", value=5.0, at=LOAD1),
        row(account="b", value=None, at=LOAD2),  # no amount, so no version
        row(account="b", value=5.0, at=late),
        row(account=None, value=5.0, at=LOAD1),
    ]
    staged = stage(bronze(spark, rows + _padding()))
    got = silver_history(staged).where(F.col("account").isin("a", "b")).collect()
    periods = sorted((r["account"], _utc(r["valid_from"]), r["amount"], _utc(r["valid_to"]), r["loads"]) for r in got)
    assert periods == [
        ("a", LOAD1, 0.0, LOAD3, 2), ("a", LOAD3, 2.0, late, 1), ("a", late, 0.0, None, 1), ("b", LOAD1, 5.0, None, 2)
    ]


def test_open_periods_are_silver(spark, odd):
    staged = stage(spark.read.parquet(f"{odd}/ledger_bronze.parquet"))
    current = silver_history(staged).where("valid_to IS NULL").select(*KEY, "amount")
    silver = build_silver(staged).select(*KEY, "amount")
    assert current.count() == silver.count() > 0
    assert current.exceptAll(silver).count() == 0


def test_versions_of_a_key_that_fills_the_ledger(spark, scratch):
    same = [row(account="hot", value=7.0, at=LOAD2, file="b.csv")] * 300
    other = [row(account="hot", value=float(i % 50), at=LOAD1, file="a.csv") for i in range(600)]
    odd = [row(account="hot", value=v, at=LOAD3) for v in (None, float("nan"), 1e12)]
    staged = stage(bronze(spark, same + other + odd + _padding())).repartition(6)
    got = key_history(staged, f"{scratch}/versions").where("account = 'hot'").orderBy("version").collect()
    assert [r["version"] for r in got] == list(range(1, 904))
    order = [(r["_ingested_at"], r["_source_file"], r["amount"] or 0.0) for r in got[:900]]
    assert order == sorted(order)
    assert [r["outcome"] for r in got[-4:]] == ["kept", "no_amount", "outlier", "non_finite"]
    assert {r["outcome"] for r in got[:899]} == {"superseded"}
    assert {(r["silver_amount"], _utc(r["silver_ingested_at"])) for r in got} == {(7.0, LOAD2)}


def test_a_late_load_of_an_old_export_is_no_news(spark):
    rows = [
        row(account="both", value=1.0, at=LOAD1, file="x/2025M12/export_2026M01_a.csv"),
        row(account="both", value=None, at=LOAD2, file="x/export_2026M02_a.csv"),  # carried, without an amount
        row(account="gone", value=2.0, at=LOAD3, file="x/export_2026M01_a.csv"),
        row(account="unnamed", value=3.0, at=LOAD3, file="x/export.csv"),
    ]
    got = withdrawn_entries(stage(bronze(spark, rows))).collect()
    assert sorted((r["account"], r["amount"], r["last_export"]) for r in got) == [
        ("gone", 2.0, "2026M01"), ("unnamed", 3.0, None)
    ]
    unnamed = bronze(spark, [row(account=str(i), value=1.0, file="x.csv") for i in range(3)])
    assert withdrawn_entries(stage(unnamed)).count() == 0
