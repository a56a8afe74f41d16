"""Places in a global order, without a window over the whole table.

Rows are dealt into ranges of the order and each task sorts its own range.  A
row's place is its place in the range plus the rows of the ranges before it, of
which there is one count for each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Task and row number within the task, in the high and low bits of one number.
PLACE = "_place"
_ROW_BITS = 33


def store_in_order(df: DataFrame, by: list[Column], path: str) -> DataFrame:
    """Write the rows sorted by ``by`` (ascending): each file is sorted, and files
    follow each other.  Returns the stored table, which also holds ``PLACE``."""
    ranges = df.repartitionByRange(*by).sortWithinPartitions(*by)
    ranges.select("*", F.monotonically_increasing_id().alias(PLACE)).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_position(ordered: DataFrame, by: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a table stored by :func:`store_in_order`: 1 + the number of
    rows that ``by`` puts strictly before.  Rows it cannot tell apart share a number;
    with an empty ``by`` every row gets its own."""
    task = F.shiftright(PLACE, _ROW_BITS)
    counts = ordered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, however many rows it wrote.
    before = counts.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    # Equal rows lie in one range, and the first of them gives the number of all.
    first = F.min(PLACE).over(Window.partitionBy(*by)) if by else F.col(PLACE)
    first = ordered.withColumn(PLACE, first).withColumn("_task", task)
    row = F.col(PLACE).bitwiseAND((1 << _ROW_BITS) - 1)
    placed = first.join(F.broadcast(before), "_task")
    return placed.withColumn(name, F.col("_before") + row + 1).drop("_task", "_before", PLACE)
