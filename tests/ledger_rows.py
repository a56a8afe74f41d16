"""Small Bronze tables built by the tests (made-up ledger rows)."""

from __future__ import annotations

import datetime as dt

from ledgerlake.schema import BRONZE_SCHEMA

UTC = dt.timezone.utc
LOAD1 = dt.datetime(2026, 2, 3, 7, 0, tzinfo=UTC)
LOAD2 = dt.datetime(2026, 3, 3, 7, 0, tzinfo=UTC)
LOAD3 = dt.datetime(2026, 4, 3, 7, 0, tzinfo=UTC)


def row(month="202601", entity="C1", profit="P1", area="0635", company="1380", account="0000600000",
        period="M", phase="B1", audit="A0", value=0.0, at=LOAD1, file="pending/a.csv", job="test"):
    return (month, entity, profit, area, company, account, period, phase, audit, value, at, file, job)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def mini_ledger(spark):
    """Eight rows whose outcomes are known by hand."""
    return bronze(
        spark,
        [
            row("202601", "C1", value=100.0, at=LOAD1),  # superseded by the next row
            row("202601", "C1", value=120.0, at=LOAD2),  # Silver
            row("202601", "P1", value=-20.0, at=LOAD1),  # Silver, cost center NCC
            row("202602", "C1", value=0.0, at=LOAD1),  # Silver
            row("202604", "C1", value=50.0, at=LOAD1),  # Silver
            row("202613", "C1", value=5.0, at=LOAD1),  # rejected: invalid month
            row("202601", None, company=None, value=7.0, at=LOAD1),  # rejected: two missing codes
            row("202603", "C1", value=None, at=LOAD1),  # in neither table
        ],
    )
