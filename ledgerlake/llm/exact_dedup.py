"""Exact deduplication by sorting content.

Sampled splitters deal the texts out into ranges of content, each range is
sorted externally, and neighbours are compared in full.  The splitters are a
short prefix, a digest and the identifier, so that their size does not follow
the texts' and a text that makes up much of the corpus spreads over many
ranges; runs that reach the edge of a range are joined by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.tables import stored
from ledgerlake.session import shared_folder

PREFIX = 32


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
    keep: str = "smallest",
) -> DataFrame:
    """One row per document: ``keep_id`` (the document of its group that stays,
    the ``smallest`` or ``largest`` identifier), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    A null text counts as empty, and empty texts are equal.  Other columns are
    not read.  Of rows that repeat both identifier and text, one is kept; an empty
    table gives no rows.
    """
    body = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn(
        "sha", F.sha2(F.col("body"), 256)
    )
    shared_folder(docs.sparkSession)
    order = F.desc("id") if keep == "largest" else F.asc("id")
    prefix = F.substring("body", 1, PREFIX)
    kind = rows.schema["id"].dataType
    local = stored(
        rows.repartitionByRange(prefix, F.col("sha"), order)
        .sortWithinPartitions(prefix, F.col("sha"), order)
        .mapInArrow(_runs, _run_schema(kind))
    )
    best = F.max if keep == "largest" else F.min
    edges = local.where(F.col("edge_body").isNotNull())
    whole = edges.groupBy("edge_body").agg(
        best("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size")
    )
    # Two rows for each range at most, whatever the corpus holds.
    edges = edges.select("part", "edge", "edge_body").join(whole, "edge_body").drop("edge_body")
    joined = local.join(F.broadcast(edges), ["part", "edge"], "left")
    keep_id = F.coalesce("all_keep", "keep_id")
    return joined.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        # Rows of one identifier and text are in one range, next to each other.
        (F.col("first") & (F.col("id") == keep_id)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _run_schema(kind: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("id", kind),
            T.StructField("first", T.BooleanType()),
            T.StructField("keep_id", kind),
            T.StructField("group_size", T.LongType()),
            T.StructField("sha", T.StringType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("edge", T.IntegerType()),
            T.StructField("edge_body", T.StringType()),
        ]
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each run of equal neighbours.  Only the identifiers of the run
    still open are held; the first and the last run are marked with their text."""
    part = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    sha, body, number = None, None, 0

    def close(edge: int | None) -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        n = len(run)
        texts = [body if edge is not None else None, *[None] * (n - 1)]
        return pa.record_batch(
            [
                run,
                pa.array(np.arange(n) == 0),
                pa.repeat(run[0], n),
                pa.repeat(pa.scalar(n, pa.int64()), n),
                pa.repeat(pa.scalar(sha, pa.string()), n),
                pa.repeat(pa.scalar(part, pa.int32()), n),
                pa.repeat(pa.scalar(edge, pa.int32()), n),
                pa.array(texts, pa.string()),
            ],
            names=["id", "first", "keep_id", "group_size", "sha", "part", "edge", "edge_body"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        now, texts, digests = batch.column("id"), batch.column("body"), batch.column("sha")
        same = pc.and_(pc.equal(texts[1:], texts[:-1]), pc.equal(digests[1:], digests[:-1]))
        cuts = np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1
        cuts = np.concatenate([[0], cuts, [batch.num_rows]])
        at = 0
        if not ids or texts[0].as_py() == body:  # the first run may go on from the last batch
            if not ids:
                sha, body = digests[0].as_py(), texts[0].as_py()
            ids.append(now[: cuts[1]])
            at = 1
        if at == len(cuts) - 1:
            continue
        yield close(0 if number == 0 else None)
        number += 1
        if inner := len(cuts) - 2 - at:
            number += inner
            sizes = np.diff(cuts[at:-1])
            span = slice(cuts[at], cuts[-2])
            n = int(sizes.sum())
            yield pa.record_batch(
                [
                    now[span],
                    pa.array(np.isin(np.arange(cuts[at], cuts[-2]), cuts)),
                    now.take(pa.array(np.repeat(cuts[at:-2], sizes))),
                    pa.array(np.repeat(sizes, sizes).astype(np.int64)),
                    digests[span],
                    pa.repeat(pa.scalar(part, pa.int32()), n),
                    pa.nulls(n, pa.int32()),
                    pa.nulls(n, pa.string()),
                ],
                names=["id", "first", "keep_id", "group_size", "sha", "part", "edge", "edge_body"],
            )
        last = int(cuts[-2])
        sha, body, ids = digests[last].as_py(), texts[last].as_py(), [now[last:]]
    if ids:
        yield close(0 if number == 0 else 1)


def deduplicated(
    docs: DataFrame,
    groups: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """The documents that stay, with all their columns: one row for each that
    ``groups``, made with the same ``normalise``, has as kept."""
    sha = F.sha2(F.coalesce(normalise(F.col(text_col)), F.lit("")), 256)
    kept = groups.where("kept").select(id_col, F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_sha", sha).join(kept, [id_col, "_sha"], "left_semi")
    return rows.dropDuplicates([id_col, "_sha"]).select(*docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the largest identifier among its exact copies."""
    return exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")
