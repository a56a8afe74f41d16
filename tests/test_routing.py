"""The router's log over several runs, and streamed tables after a batch that died."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from ledgerlake.operators.intake import route_file_notices
from ledgerlake.plans.routing import read_log, route_new_days
from ledgerlake.sources.layers import read_updates, write_updates
from tests.ledger_rows import bronze


def test_runs_handle_only_new_days(spark, sf001, scratch):
    notices = spark.read.parquet(f"{sf001}/file_notices.parquet")
    listing = spark.read.parquet(f"{sf001}/landing_objects.parquet")
    days = [r[0] for r in notices.select(F.to_date("publish_time")).distinct().orderBy(F.to_date("publish_time")).collect()]
    stepwise, whole = f"{scratch}/stepwise", f"{scratch}/whole"
    for before in (days[len(days) // 3], days[len(days) // 2], None):
        route_new_days(spark, notices, listing, stepwise, before)
    route_new_days(spark, notices, listing, whole)
    log = read_log(spark, stepwise)
    assert log.count() > 0 and log.exceptAll(read_log(spark, whole)).count() == 0
    assert read_log(spark, whole).exceptAll(log).count() == 0
    routes = log.groupBy("bucket", "name").agg(F.sum("notices"), F.min("first_publish"), F.count_if("moved").alias("m"))
    assert routes.where("m <> 1").count() == 0
    want = route_file_notices(notices, listing).select("bucket", "name", "notices", "first_publish")
    assert routes.drop("m").exceptAll(want).count() == 0 and routes.count() == want.count()
    # Days that are logged are not handled again, even if the objects have left since.
    route_new_days(spark, notices, listing.limit(0), stepwise)
    assert read_log(spark, stepwise).count() == log.count()


def test_a_batch_that_died_loses_no_row(spark, scratch):
    schema = spark.createDataFrame([], "key string, n long").schema

    def batch(*rows):
        return spark.createDataFrame(rows, schema)

    path = f"{scratch}/table"
    write_updates(batch(("a", 1), ("b", 1)), path, 0)
    write_updates(batch(("b", 2)), path, 10)
    write_updates(batch(("c", 9)), path, 11)  # died halfway, then runs again
    write_updates(batch(("c", 3), ("b", 4)), path, 11)
    got = read_updates(spark, path, ["key"], schema)
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("b", 4), ("c", 3)]
