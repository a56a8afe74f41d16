"""Positions in a global order, with ties, against sorted lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.ordering import store_in_order, with_position


def test_positions_count_the_rows_before(spark, scratch):
    values = [(i, i * i % 17, ["b", "a", "é", "Z", None][i % 5]) for i in range(400)]
    rows = spark.createDataFrame(values, "id int, number int, name string").repartition(5)
    by = [-F.col("number"), F.col("name")]
    stored = store_in_order(rows, by, f"{scratch}/ordered")

    def key(value):
        return (-value[1], (value[2] or "").encode())

    keys = sorted(map(key, values))
    got = with_position(stored, by, "place").collect()
    assert {r["id"]: r["place"] for r in got} == {v[0]: keys.index(key(v)) + 1 for v in values}
    kept = [(r["number"], r["name"]) for r in stored.orderBy("_place").collect()]
    assert [(-n, (s or "").encode()) for n, s in kept] == keys


def test_positions_of_no_rows(spark, scratch):
    none = spark.createDataFrame([], "name string")
    assert with_position(store_in_order(none, [F.col("name")], f"{scratch}/none"), [F.col("name")]).count() == 0
