"""Whitening of embeddings with exact covariances.

Vectors are turned into whole numbers.  The variance of a sum of two dimensions
is the sum of their variances and twice their covariance, so squares alone,
summed as integers for every dimension and every pair of dimensions, give the
whole covariance matrix without a rounding error.  Its eigenvectors are found on
the driver: the matrix grows with the dimensions, never with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.tables import stored

# Rows handled together in a task.
ROWS = 4096
# Entries beyond this magnitude count as not finite, so that all sums stay exact.
LARGEST = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: ``n`` vectors fitted, their sums, and for each component
    its direction, eigenvalue and share of the variance."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64, offset: int = 0) -> DataFrame:
    """(``id``, ``x``): each vector as whole numbers, ``floor(scale * entry) + offset``.

    Left out are null vectors, empty ones, those with a null or non-finite entry or one
    beyond ``LARGEST``, and those whose number of dimensions isn't the most common one.
    Repeated rows stay; other columns are not read."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    usable = F.forall("v", lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    rows = rows.where(F.col("v").isNotNull() & (F.size("v") > 0)).where(usable)
    common = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    whole = F.transform("v", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return rows.where(F.size("v") == (common["dims"] if common else 0)).select("id", whole.alias("x"))


def fit(points: DataFrame, components: int = 16) -> tuple[Whitening | None, float]:
    """Fit on each distinct vector of ``points`` (column ``x``) once: the components
    of greatest variance, and the largest entry by which the covariance of the
    whitened vectors differs from the identity.

    Directions without variance are left out.  None without any vector."""
    distinct = stored(points.select("x").distinct())
    first = distinct.mapInArrow(_summed(_totals), "i int, j int, total decimal(38,0)")
    sums = _collected(first)
    if not sums:
        return None, 0.0
    n = sums.pop((-1, -1))
    totals = [sums[i, i] for i in range(len(sums))]
    centre = np.array([(2 * s + n) // (2 * n) for s in totals], np.int64)
    squares = _collected(distinct.mapInArrow(_summed(_squares(centre)), "i int, j int, total decimal(38,0)"))
    covariance = _covariance(n, [s - n * int(c) for s, c in zip(totals, centre, strict=True)], squares)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    least = max(values[0], 0.0) * len(values) * np.finfo(float).eps
    kept = np.flatnonzero(values > least)[:components]
    model = Whitening(
        n, tuple(totals), np.ascontiguousarray(vectors[:, kept]), values[kept], values[kept] / np.trace(covariance)
    )
    return model, _identity_error(distinct, model)


def _covariance(n: int, rests: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances from sums of squares around whole numbers near the means.  ``rests``
    are the sums that remain; each entry is rounded once, at its division."""
    dims = len(rests)
    spread = [n * squares[i, i] - rests[i] ** 2 for i in range(dims)]
    out = np.empty((dims, dims))
    for i in range(dims):
        out[i, i] = spread[i] / n**2
        for j in range(i + 1, dims):
            both = n * squares[i, j] - (rests[i] + rests[j]) ** 2
            out[i, j] = out[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
    return out


def _collected(rows: DataFrame) -> dict[tuple[int, int], int]:
    """One whole number for each pair of dimensions."""
    return {(r["i"], r["j"]): int(r["total"]) for r in rows.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def _matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            flat = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The same numbers, as Python's if sums of that many squares exceed 64 bits."""
    most = int(np.abs(values).max(initial=0))
    return values if 4 * most**2 * terms < 1 << 63 else values.astype(object)


Sums = dict[tuple[int, int], int]


def _summed(measure: Callable[[np.ndarray], Sums]) -> Callable:
    """A task that adds up what ``measure`` gives for its blocks of rows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Sums = {}
        for _, x in _matrices(batches):
            for key, value in measure(x).items():
                total[key] = total.get(key, 0) + value
        if total:
            i, j = zip(*total, strict=True)
            totals = pa.array([str(v) for v in total.values()]).cast(pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), totals], names=["i", "j", "total"])

    return task


def _totals(x: np.ndarray) -> Sums:
    """The number of rows, and the sum of each dimension."""
    sums = _exact(x, 1).sum(axis=0)
    return {(-1, -1): len(x)} | {(i, i): int(s) for i, s in enumerate(sums)}


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], Sums]:
    """Sums of squares around ``centre``, of each dimension and each sum of two."""

    def measure(x: np.ndarray) -> Sums:
        rows = np.ascontiguousarray(_exact(x - centre, len(x)).T)
        out = {}
        for i, row in enumerate(rows):
            pairs = rows[i:] + row
            pairs[0] = row
            out |= {(i, i + k): int(s) for k, s in enumerate((pairs * pairs).sum(axis=1))}
        return out

    return measure


def _projected(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """``n * x - sums``, exact, and the whitened rows."""
    largest = int(np.abs(x).max(initial=0)) * model.n + max(abs(s) for s in model.sums)
    whole = x if largest < 1 << 62 else x.astype(object)
    apart = whole * model.n - np.array(model.sums, whole.dtype)
    return apart, (apart / model.n).astype(float) @ model.directions / np.sqrt(model.values)


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        products = np.zeros((k + 1, k + 1))
        for _, x in _matrices(batches):
            white = np.column_stack([_projected(x, model)[1], np.ones(len(x))])
            products += white.T @ white
        at = np.indices(products.shape).reshape(2, -1).astype(np.int32)
        yield pa.record_batch([pa.array(at[0]), pa.array(at[1]), pa.array(products.ravel())], names=["i", "j", "total"])

    if not len(model.values):
        return 0.0
    sums = distinct.mapInArrow(task, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    products = np.zeros((len(model.values) + 1,) * 2)
    for r in sums.collect():
        products[r["i"], r["j"]] = r["total"] / model.n
    means = products[-1, :-1]
    covariance = products[:-1, :-1] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened(points: DataFrame, model: Whitening, identity_error: float = 0.0) -> DataFrame:
    """One row for each row of ``points`` (``id``, ``x``) and component, numbered from
    1: ``deviation``, the exact sum of ``(n * x - sums) ** 2`` over all dimensions (null
    from 2 ** 63 on), and ``whitened``, the coordinate in units of its deviation."""
    kind = points.schema["id"].dataType
    schema = T.StructType(
        [T.StructField("id", kind), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType())]
        + [T.StructField("deviation", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for part, x in _matrices(batches):
            apart, white = _projected(x, model)
            squares = _exact(apart, apart.shape[1])
            deviation = [v if v < 1 << 63 else None for v in map(int, (squares * squares).sum(axis=1))]
            rows = len(x)
            row = pa.array(np.repeat(np.arange(rows), k))
            yield pa.record_batch(
                [
                    part.column("id").take(row),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.repeat(pa.scalar(model.n, pa.int64()), rows * k),
                    pa.array(deviation, pa.int64()).take(row),
                    pa.array(white.ravel()),
                    pa.array(np.tile(model.explained, rows)),
                    pa.repeat(pa.scalar(identity_error, pa.float64()), rows * k),
                ],
                names=schema.fieldNames(),
            )

    return points.mapInArrow(task, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in their 16 components of greatest variance, whitened.  The offset
    keeps the stored whole numbers positive."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    points = stored(fixed_point(vectors, "vec_id", "embedding", offset=1_000_000))
    model, identity_error = fit(points)
    if model is None:
        model = Whitening(0, (0,), np.zeros((1, 0)), np.zeros(0), np.zeros(0))
    return whitened(points, model, identity_error).withColumnRenamed("id", "vec_id")
