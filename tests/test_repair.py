"""Taking back loads, dropping repeated files and following up rejects, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators.quarantine import follow_up, quarantine
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.staging import stage
from ledgerlake.plans.repair import Compaction, compact
from tests.ledger_rows import LOAD1, LOAD2, LOAD3, bronze, row


def _amounts(silver):
    return {(r["month"].month, r["account"]): r["amount"] for r in silver.collect()}


def test_repeated_files_are_dropped(spark, scratch):
    fourth = LOAD3.replace(month=5)
    a = [row(account="x", value=0.0), row(account="x", value=0.0), row(account=None, value=float("nan"))]
    b = [row(account="x", value=1.0)]

    def load(rows, at, file):
        return [(*r[:10], at, file, at.isoformat()) for r in rows]

    same = [row(account="x", value=-0.0), row(account=None, value=float("nan"))]  # the same set of lines
    kept = load(a, LOAD1, "f") + load(b, LOAD3, "f") + load(a, fourth, "f") + load(a, LOAD2, "g")
    ledger = bronze(spark, kept + load(same, LOAD2, "f") + load(a[:1], LOAD1, "g") + load(b, fourth, "g")
                    + load(b, fourth.replace(month=6), "g") + load(b, fourth.replace(month=7), "g"))
    assert compact(spark, ledger, f"{scratch}/once") == Compaction(files=2, loads=3, rows=4)
    once = spark.read.parquet(f"{scratch}/once")
    assert once.count() == ledger.count() - 4
    assert once.where("_source_file = 'f'").count() == 7
    assert compact(spark, once, f"{scratch}/twice") == Compaction(0, 0, 0)
    assert spark.read.parquet(f"{scratch}/twice").exceptAll(once).count() == 0


def test_rejects_are_followed_up(spark):
    bad = [
        row(month="2026-1", account="fixed", value=1.0),
        row(month="2026-1", account="fixed", value=1.0),  # repeats are answered alike
        row(month="2026-1", account="twice", value=1.0),
        row(month="202601", account="open", company=None, value=1.0),
        row(month="202601", account="own", entity="P7", profit=None, value=1.0),
        row(month="202601", account=None, company=None, value=1.0),
        row(month="202613", account="old", value=1.0, at=LOAD2),
    ]
    good = [
        row(month="202601", account="fixed", value=5.0, at=LOAD2),
        row(month="202601", account="twice", value=5.0, at=LOAD2),
        row(month="202602", account="twice", value=6.0, at=LOAD2),
        row(month="202601", account="own", entity="P7", profit="P7", value=7.0, at=LOAD3),
        row(month="202601", account="old", value=4.0, at=LOAD2),  # not later than its reject
    ]
    staged = stage(bronze(spark, bad + good))
    got = follow_up(quarantine(staged), build_silver(staged)).collect()
    found = sorted((r["account"] or "", r["status"], r["corrected_amount"]) for r in got)
    assert found == [
        ("", "unidentifiable", None), ("fixed", "corrected", 5.0), ("fixed", "corrected", 5.0), ("old", "open", None),
        ("open", "open", None), ("own", "corrected", 7.0), ("twice", "ambiguous", None),
    ]


def test_repeated_loads_are_told_from_their_neighbours(spark, scratch):
    """Files of one run don't mix, and a third equal load counts against the second."""
    rows = [(*row(account=x, value=1.0)[:10], at, file, "job") for file in "fg" for at in (LOAD1, LOAD2, LOAD3) for x in "ab"]
    rows += [(*row(account="c", value=1.0)[:10], LOAD3, "g", "job")]
    assert compact(spark, bronze(spark, rows), f"{scratch}/once") == Compaction(files=2, loads=3, rows=6)
    assert spark.read.parquet(f"{scratch}/once").count() == 7
