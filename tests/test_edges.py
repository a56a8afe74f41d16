"""Tables stored as folders, odd export lines, late loads, odd months, strict
notice bodies."""

from __future__ import annotations

import base64
import datetime as dt
import os

from ledgerlake.operators.intake import decode_notifications
from ledgerlake.plans import reports, streams
from ledgerlake.schema import BRONZE_SCHEMA, NOTICE_SCHEMA
from ledgerlake.sources.layers import high_water_mark, read_silver
from ledgerlake.streaming.silver import bronze_to_silver_stream

UTC = dt.timezone.utc


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    for name in ("file_notices", "landing_objects", "ledger_bronze"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_file_notices, streams.stream_quality_monitor):
        want, got = job(spark, sf001), job(spark, scratch)
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


# Invented lines: stray, unclosed, doubled and very many quotes, and odd bytes.
LINES = [
    b'202601\tC1"X\t5" pipe\tb\tc\td\te\tf\tg\t1.5',
    b'202601\t"a\tb"\tp\tb\tc\td\te\tf\tg\t2',
    b'202601\t"open\tp\tb\tc\td\te\tf\tg\t3',
    b'202601\t"say ""x"""\tp\tb\tc\td\te\tf\tg\t4',
    b'202601\t"x\x85y"\tp\tb\tc\td\te\tf\tg\t5',
    b"\t\t\t",
    b"   ",
    b"2026\r01\tp",
    b"202601\t" + b'"a"' * 5000 + b"\tp\tb\tc\td\te\tf\tg\t6",
]


def _lines(spark, lines):
    schema = "source_file string, line_number long, line binary"
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], schema)


def ledger(spark, rows):
    """Bronze rows of account a from (month, amount, load time), and of two more
    accounts near it, since a fence needs several amounts."""
    made = [
        (m, "e", "p", "b", "c", account, "M", "f", "t", v + more, at, f"{at}.csv", "job")
        for m, v, at in rows
        for account, more in (("a", 0.0), ("a1", 1.0), ("a2", 2.0))
    ]
    return spark.createDataFrame(made, BRONZE_SCHEMA)


def test_a_late_load_keeps_newer_values(spark, scratch):
    for number, (value, month) in enumerate([(200.0, 3), (100.0, 2)]):
        batch = ledger(spark, [("202601", value, dt.datetime(2026, month, 1, tzinfo=UTC))])
        batch.write.mode("append").parquet(f"{scratch}/bronze")
        bronze_to_silver_stream(
            spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/rejects", f"{scratch}/checkpoint"
        )
        silver = read_silver(spark, f"{scratch}/silver").where("account = 'a'")
        assert [r["amount"] for r in silver.collect()] == [200.0], number


def test_marks_are_utc(spark):
    at = dt.datetime(2026, 10, 25, 0, 30, tzinfo=UTC)
    assert high_water_mark(ledger(spark, [("202601", 1.0, at)])) == at


def test_notice_bodies_are_read_strictly(spark):
    good = '{"bucket": "b", "name": "n.csv", "size": 3}'
    repeated = '{"bucket": 1, "x": 1, "x": {"y": 1, "y": 2}, "name": "old.csv", "name": "n.csv", "bucket": "b"}'
    bad = [
        '{"bucket": "b", "name": "n.csv", "name": 3}',
        '{"bucket": 7, "name": "n.csv"}',
        '{"bucket": {"x": 1}, "name": "n.csv"}',
        "{'bucket': 'b', 'name': 'n.csv'}",
        good + " tail",
        good + "}",
        good + "]",
        good + "," + good,
        "[" + good + "]",
        '{"bucket": null, "name": "n.csv"}',
    ]
    rows = [
        (str(i), dt.datetime(2026, 1, 1, tzinfo=UTC), None, None, base64.b64encode(b.encode()).decode())
        for i, b in enumerate([good, f" {good}\n", repeated, *bad])
    ]
    got = decode_notifications(spark.createDataFrame(rows, NOTICE_SCHEMA)).select("message_id", "bucket", "name")
    assert sorted(map(tuple, got.collect())) == [(i, "b", "n.csv") for i in "012"]


def test_every_missing_amount_is_rejected_on_request(spark, sf001):
    rejects = reports.strict_quarantine(spark, sf001)
    missing = spark.read.parquet(f"{sf001}/ledger_bronze.parquet").where("raw_value IS NULL").count()
    assert rejects.where("amount IS NULL AND rejection_reason LIKE '%missing_amount'").count() == missing > 0
    plain = reports.quarantine_rows(spark, sf001).where("amount IS NOT NULL")
    assert rejects.where("amount IS NOT NULL").exceptAll(plain).count() == 0
