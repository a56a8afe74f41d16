"""File intake: storage notifications and the landing-zone listing.

A notification names an uploaded object either in its attributes or in its
base64 JSON body.  Only ``.csv`` uploads (any case, any folder) that still
exist are routed to the ``pending/`` folder; folder placeholders are ignored
and other files rejected.  All of it is column expressions plus one
semi-join against the listing, so millions of notices cost one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import count_where

PENDING_PREFIX = "pending/"
LOADABLE_EXTENSION = ".csv"


def _non_empty(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


# JSON proper: no quotes but double ones.
_JSON = {"allowSingleQuotes": "false"}


def _string_field(body: Column, field: str) -> Column:
    """A field of the parsed body if it is a string, else null."""
    value = body[field]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_notifications(notices: DataFrame) -> DataFrame:
    """Bucket and object name of every notice that decodes.

    Both come from the attributes (``bucketId``, ``objectId``) when both are
    non-empty, otherwise both from the body: base64, then UTF-8 text holding
    a JSON object with string fields ``bucket`` and ``name``.  A notice whose
    body is missing, not base64, not UTF-8, not a JSON object, or lacks either
    field is dropped; of a repeated field the last value counts.  Redelivered
    messages stay separate rows.
    """
    attr_bucket = F.try_element_at("attributes", F.lit("bucketId"))
    attr_name = F.try_element_at("attributes", F.lit("objectId"))
    from_attributes = _non_empty(attr_bucket) & _non_empty(attr_name)
    raw = F.try_to_binary(F.col("data"), F.lit("base64"))
    text = F.try_validate_utf8(raw.cast("string"))
    # The parser ignores what follows a value.  Text that is one value inside an
    # object and inside an array has nothing behind it.
    wrapped = F.concat(F.lit('{"body":'), text, F.lit("}"))
    inside = F.from_json(wrapped, "body struct<bucket: variant, name: variant>", _JSON)["body"]
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON).isNotNull()
    body = {field: F.when(alone, _string_field(inside, field)) for field in ("bucket", "name")}
    decoded = notices.select(
        "message_id",
        "publish_time",
        "delivery_attempt",
        F.when(from_attributes, attr_bucket).otherwise(body["bucket"]).alias("bucket"),
        F.when(from_attributes, attr_name).otherwise(body["name"]).alias("name"),
        F.when(from_attributes, F.lit("attributes")).otherwise(F.lit("body")).alias("source"),
    )
    return decoded.where(_non_empty(F.col("bucket")) & _non_empty(F.col("name")))


def object_decision(name: str | Column) -> Column:
    """``ignored`` for folder placeholders (``/`` or ``.keep`` at the end),
    ``rejected`` when the lower-cased name does not end in ``.csv``, else
    ``accepted``."""
    n = F.col(name) if isinstance(name, str) else name
    return (
        F.when(n.endswith("/") | n.endswith(".keep"), F.lit("ignored"))
        .when(~F.lower(n).endswith(LOADABLE_EXTENSION), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )


def classify_objects(listing: DataFrame) -> DataFrame:
    """Decision and ``pending/`` destination for every listed object."""
    decision = object_decision("object_name")
    return listing.select(
        "object_name",
        "bucket",
        decision.alias("decision"),
        F.when(decision == "accepted", F.concat(F.lit(PENDING_PREFIX), F.col("object_name"))).alias(
            "destination"
        ),
    )


def landing_state_counts(listing: DataFrame) -> DataFrame:
    """Per bucket and top-level folder (``''`` for names without ``/``):
    objects, bytes, loadable files, and the oldest and newest update."""
    state = F.when(F.instr("object_name", "/") > 0, F.substring_index("object_name", "/", 1)).otherwise(
        F.lit("")
    )
    return listing.groupBy("bucket", state.alias("state")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        count_where(object_decision("object_name") == "accepted").alias("accepted"),
        F.min("updated_at").alias("oldest_update"),
        F.max("updated_at").alias("newest_update"),
    )


def drop_vanished(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep events whose (bucket, name) is still in the listing, compared
    exactly; a notice for an object already moved or deleted is skipped,
    which also absorbs redelivery after a move."""
    present = listing.select("bucket", F.col("object_name").alias("name"))
    return events.join(present, ["bucket", "name"], "left_semi")


def admitted_notices(notices: DataFrame, listing: DataFrame) -> DataFrame:
    """Decoded notices of ``.csv`` uploads whose object is still listed."""
    return drop_vanished(decode_notifications(notices).where(object_decision("name") == "accepted"), listing)


def route_counts(admitted: DataFrame) -> DataFrame:
    """One row per admitted object: destination, notices received (redeliveries
    included) and the first publish time."""
    return admitted.groupBy("bucket", "name").agg(
        F.count(F.lit(1)).alias("notices"), F.min("publish_time").alias("first_publish")
    )


def with_destination(routes: DataFrame) -> DataFrame:
    return routes.select(
        "bucket",
        "name",
        F.concat(F.lit(PENDING_PREFIX), F.col("name")).alias("destination"),
        "notices",
        "first_publish",
    )


def route_file_notices(notices: DataFrame, listing: DataFrame) -> DataFrame:
    """Routing table of the notices: each admitted object once, with its
    ``pending/`` destination, notice count and first publish time.

    Notices are counted per object before the listing is consulted, so an
    object redelivered many times reaches the join as one row."""
    decoded = decode_notifications(notices).where(object_decision("name") == "accepted")
    return with_destination(drop_vanished(route_counts(decoded), listing))


def daily_routes(notices: DataFrame, listing: DataFrame) -> DataFrame:
    """What the router moves each day: one row per UTC day of publishing and admitted
    object, with that day's notices and their first publish time."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("publish_time") / 86400).cast("int"))
    decoded = decode_notifications(notices).where(object_decision("name") == "accepted")
    counts = decoded.groupBy(day.alias("run_date"), "bucket", "name").agg(
        F.count(F.lit(1)).alias("notices"), F.min("publish_time").alias("first_publish")
    )
    return drop_vanished(counts, listing)


def reconcile_landing(
    listing: DataFrame, notices: DataFrame, bronze: DataFrame, landing_root: str = "file:/landing/"
) -> DataFrame:
    """One row for each loadable object of the listing and each file of Bronze: its
    notices, its loads and rows in Bronze, and a status.

    ``gone`` files are in Bronze but no longer listed; ``loaded`` ones are in both.  The
    others are ``waiting``, ``stuck`` in processing, ``missing`` (processed, yet not in
    Bronze) or ``unrouted``, by their top-level folder.  Bronze and notices are counted
    per file before they are joined."""
    # Only at the start, and as text: paths may hold any character.
    inside = F.startswith("_source_file", F.lit(landing_root))
    path = F.when(inside, F.substr("_source_file", F.lit(len(landing_root) + 1))).otherwise(F.col("_source_file"))
    files = bronze.groupBy(path.alias("object_name")).agg(
        F.count_distinct("_ingested_at").alias("loads"),
        F.count(F.lit(1)).alias("bronze_rows"),
        F.max("_ingested_at").alias("last_load"),
    )
    told = decode_notifications(notices).groupBy("bucket", F.col("name").alias("object_name"))
    told = told.agg(F.count(F.lit(1)).alias("notices"))
    listed = listing.select("object_name", "bucket", (object_decision("object_name") == "accepted").alias("_accepted"))
    objects = listed.join(told, ["object_name", "bucket"], "left").join(files, "object_name", "full")
    folder = F.when(F.instr("object_name", "/") > 0, F.substring_index("object_name", "/", 1))
    status = (
        F.when(F.col("bucket").isNull(), F.lit("gone"))
        .when(F.col("loads") > 0, F.lit("loaded"))
        .when(folder == "pending", F.lit("waiting"))
        .when(folder == "processing", F.lit("stuck"))
        .when(folder == "processed", F.lit("missing"))
        .otherwise(F.lit("unrouted"))
    )
    return objects.where(F.col("_accepted") | F.col("loads").isNotNull()).select(
        "object_name",
        "bucket",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("notices", "loads", "bronze_rows")],
        "last_load",
        status.alias("status"),
    )
