"""Column names, keys and fixed schemas of the ledger layers.

Every code column is a string so that leading zeros (``"0635"``) survive; the
only measure is a signed double.  Schemas are fixed: nothing is inferred.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Raw export columns, in file order (ten tab-separated fields per line).
RAW_COLUMNS = [
    "raw_month",
    "raw_entity_org",
    "raw_profit_center",
    "raw_business_area",
    "raw_company",
    "raw_account",
    "raw_period_type",
    "raw_phase",
    "raw_audit_tracking",
    "raw_value",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[:-1]]
    + [T.StructField("raw_value", T.DoubleType(), True)]
)

LINEAGE_COLUMNS = ["_ingested_at", "_source_file", "_ingestion_job"]

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("_ingested_at", T.TimestampType(), True),
        T.StructField("_source_file", T.StringType(), True),
        T.StructField("_ingestion_job", T.StringType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# The ledger key: one Silver row per combination.  period_type is not part of it.
KEY = [
    "month",
    "cost_center",
    "profit_center",
    "business_area",
    "company",
    "account",
    "phase",
    "audit_code",
]
# Key columns other than the month, in the order their reject codes are listed.
CODE_KEY = KEY[1:]

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType(), True),
        T.StructField("_raw_month", T.StringType(), True),
        T.StructField("cost_center", T.StringType(), True),
        T.StructField("profit_center", T.StringType(), True),
        T.StructField("business_area", T.StringType(), True),
        T.StructField("company", T.StringType(), True),
        T.StructField("account", T.StringType(), True),
        T.StructField("period_type", T.StringType(), True),
        T.StructField("phase", T.StringType(), True),
        T.StructField("audit_code", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("_ingested_at", T.TimestampType(), True),
        T.StructField("_source_file", T.StringType(), True),
    ]
)
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    [f for f in STAGED_SCHEMA.fields if f.name != "_raw_month"]
    + [T.StructField("_silver_processed_at", T.TimestampType(), True)]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

REJECT_SCHEMA = T.StructType(
    STAGED_SCHEMA.fields
    + [
        T.StructField("rejection_reason", T.StringType(), True),
        T.StructField("_rejected_at", T.TimestampType(), True),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]

# Cost center given to entries booked directly on their profit center.
NO_COST_CENTER = "NCC"

# Width of the outlier fence, in sample standard deviations of |amount|.
FENCE_SIGMAS = 10

# High-water mark of an empty layer.
EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("delivery_attempt", T.IntegerType(), True),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("data", T.StringType(), True),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("generation", T.LongType(), True),
    ]
)
