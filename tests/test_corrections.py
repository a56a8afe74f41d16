"""Entries that Silver missed or holds wrongly, budget bridges and load previews, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators.corrections import (
    by_export,
    by_spelling,
    late_exports,
    repeated_spellings,
    with_newest_exports,
)
from ledgerlake.operators.history import budget_bridge
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.plans import reports
from ledgerlake.plans.repair import catch_up, repair_rejects
from ledgerlake.schema import KEY
from tests.ledger_rows import LOAD1, LOAD2, LOAD3, bronze, row


def _amounts(silver):
    return {(r["month"].month, r["account"]): r["amount"] for r in silver.collect()}


def test_an_older_export_loaded_late_is_corrected(spark):
    may, june = "in/budget_2026M05_a.csv", "in/budget_2026M06_a.csv"
    rows = [
        row(account="late", value=6.0, at=LOAD1, file=june),
        row(account="late", value=7.0, at=LOAD2, file=june),  # the newest export's own latest row
        row(account="late", value=5.0, at=LOAD3, file=may),
        row(account="same", value=0.0, at=LOAD1, file=june),
        row(account="same", value=-0.0, at=LOAD2, file=may),
        row(account="unnamed", value=1.0, at=LOAD1, file=june),
        row(account="unnamed", value=2.0, at=LOAD2, file="in/budget.csv"),
        row(account="order", value=1.0, at=LOAD1, file=may),
        row(account="order", value=2.0, at=LOAD2, file=june),
        row(account="outlier", value=3.0, at=LOAD1, file=may),
        row(account="outlier", value=None, at=LOAD2, file=june),  # no value to put back
    ]
    keys = by_export(stage(bronze(spark, rows)))
    found = late_exports(keys).select("account", "stale_amount", "stale_export", "amount", "export").collect()
    assert [tuple(r) for r in found] == [("late", 5.0, "2026M05", 7.0, "2026M06")]
    silver = _amounts(with_newest_exports(keys, LOAD3))
    assert silver == {(1, "late"): 7.0, (1, "same"): 0.0, (1, "unnamed"): 2.0, (1, "order"): 2.0, (1, "outlier"): 3.0}


def test_spellings_of_an_entry_are_merged(spark):
    rows = [
        row(account="ab1", phase="b1", value=1.0, at=LOAD1),
        row(account=" AB1", phase="B1", value=2.0, at=LOAD3),
        row(account="Ab1 ", phase="B1", value=4.0, at=LOAD2),
        row(account="a b1", value=8.0),  # inner spaces count
        row(account="\tab1", value=8.0),  # so do tabs
        row(account="0ab1", value=8.0),
        row(account="ab1", month="202602", value=8.0),
    ]
    silver = build_silver(stage(bronze(spark, rows)))
    spelled = by_spelling(silver)
    (entry,) = repeated_spellings(spelled).collect()
    assert (entry["account"], entry["phase"], entry["spellings"]) == ("AB1", "B1", 3)
    assert (entry["amount"], entry["surplus"]) == (2.0, 5.0)
    merged = spelled.where("_place = 1")
    assert sorted(r["account"] for r in merged.collect()) == ["\tab1", " AB1", "0ab1", "a b1", "ab1"]
    total = F.sum("amount")
    assert merged.agg(total).first()[0] == silver.agg(total).first()[0] - entry["surplus"]


def test_loads_bridge_the_budget(spark):
    rows = [
        row(account="a", value=10.0, at=LOAD1),
        row(account="b", value=-4.0, at=LOAD1),
        row(account="a", value=7.0, at=LOAD2),
        row(account="b", value=-1.0, at=LOAD2),
        row(account="c", value=2.0, at=LOAD2),
        row(account="c", value=1.0, at=LOAD2),  # within a load the greater amount counts
        row(account="a", value=7.0, at=LOAD3),
        row(account="x", company="other", value=5.0, at=LOAD3),
    ]
    got = budget_bridge(stage(bronze(spark, rows))).orderBy("company", "_ingested_at").collect()
    assert [(r["company"], *tuple(r)[2:]) for r in got] == [
        ("1380", 0.0, 6.0, 0.0, 0.0, 6.0),
        ("1380", 6.0, 2.0, 3.0, -3.0, 8.0),
        ("1380", 8.0, 0.0, 0.0, 0.0, 8.0),
        ("other", 0.0, 5.0, 0.0, 0.0, 5.0),
    ]


def test_last_closing_totals_are_silver(spark, odd):
    staged = stage(spark.read.parquet(f"{odd}/ledger_bronze.parquet"))
    last = budget_bridge(staged).groupBy("company").agg(F.max_by("closing", "_ingested_at").alias("closing"))
    silver = build_silver(staged).groupBy("company").agg(F.sum("amount").alias("total"))
    both = last.join(silver, "company", "full").collect()
    assert both and all(abs(r["closing"] - r["total"]) < 1e-6 * max(1.0, abs(r["total"])) for r in both)


def test_a_preview_covers_all_waiting_lines(spark, sf01, odd):
    for tables in (sf01, odd):
        got = reports.preview_load(spark, tables)
        lines = reports.parse_extract_lines(spark, tables).withColumnRenamed("source_file", "_source_file")
        batch = build_silver(stage(lines.withColumn("_ingested_at", F.lit(LOAD1))))
        changes = got.agg(F.sum(F.col("inserted") + F.col("revised") + F.col("restated"))).first()[0]
        assert changes == batch.count() > 0
        silver = spark.read.parquet(f"{tables}/silver_snapshot.parquet")
        stays = silver.join(batch.select(*KEY), KEY, "left_anti").select("company", "month", "amount")
        after = stays.unionByName(batch.select("company", "month", "amount")).groupBy("company", "month")
        want = after.agg(F.sum("amount").alias("want"))
        compared = got.join(want, ["company", "month"]).where("abs(total_after - want) <= 1e-9 * greatest(1, abs(want))")
        assert compared.count() == got.count()
