"""Whole runs over a deployed layout: full rebuild, incremental refresh and
the daily run with notices and arriving files (all rows made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerlake.sources.layers import read_increment
from ledgerlake.streaming.notices import read_routes
from tests.ledger_rows import LOAD1, LOAD2, bronze, mini_ledger, row

GOOD = b"202605\tC9\tP9\t0635\t1380\t0000600000\tM\tB1\tA0\t"


def _report(df):
    return {r["check_name"]: r["failures"] for r in df.collect()}


def test_read_increment(spark):
    b = mini_ledger(spark)
    silver = bronze(spark, [row(at=LOAD1)]).select("_ingested_at")
    assert read_increment(b, silver).count() == 1
    assert read_increment(b, silver.where(F.lit(False))).count() == 8
    assert read_increment(b, bronze(spark, [row(at=LOAD2)]).select("_ingested_at")).count() == 0
