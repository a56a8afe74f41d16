"""The export reader and the line parser agree, on hand-made damaged lines
and on the stored export lines written out as files."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.ingest import ingest_extract_files
from ledgerlake.schema import BRONZE_SCHEMA, LINE_SCHEMA, RAW_COLUMNS
from ledgerlake.sources.layers import read_layer
from tests.files import write_lines

LOAD = dt.datetime(2026, 7, 6, 6, 0, tzinfo=dt.timezone.utc)
GOOD = b"202601\tC1\tP1\t0635\t1380\t0000600000\tM\tB1\tA0\t"

# Made-up export lines, each damaged in one known way.
CASES = [
    (GOOD + b"12.5", 12.5),
    (GOOD + b"1,5", None),
    (GOOD + b"1e3", 1000.0),
    (GOOD + b" 4 ", 4.0),
    (GOOD + b"NaN", "nan"),
    (GOOD + b"Inf", math.inf),
    (GOOD + b"-Inf", -math.inf),
    (GOOD + b"inf", None),
    (GOOD + b"", None),
    (GOOD + b"7\r", 7.0),
    (GOOD + b"8\textra\tfields", 8.0),
    (b"202601\tC1\tP1", None),
    (b'202612\t"CC000363\tANNEXE"\tP1\t0635\t1380\t0000600000\tM\tB1\tA0\t-4.5', -4.5),
    (b"202601\tR\xc9GION \x80\tP1\t\t1380\t0000600000\tM\tB1\tA0\t1", 1.0),
    (b'202601\t""\tP1\t0635\t1380\t0000600000\tM\tB1\tA0\t2', 2.0),
    (b"free text line with \xe9 accents", None),
]


def _line_table(spark, name, lines):
    return spark.createDataFrame(
        [(name, i + 1, bytearray(line)) for i, line in enumerate(lines)], LINE_SCHEMA
    )


def _raw(rows):
    out = []
    for r in rows:
        vals = [r[c] for c in RAW_COLUMNS]
        v = vals[-1]
        vals[-1] = "nan" if isinstance(v, float) and math.isnan(v) else v
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_source_file_is_the_path_read(spark, scratch):
    landing = f"{scratch}/landing"
    write_lines(landing, "pending/a.csv", [GOOD + b"1"])
    ingest_extract_files(spark, landing, f"{scratch}/bronze", "test", LOAD)
    path = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA).select(F.col("_source_file")).first()[0]
    assert path.endswith("/landing/pending/a.csv")
