"""Distributed union-find, and the search for links among rows that share keys.

Neither ever lists all pairs of a large group.  Members of a shared key are compared
with its leader first; members that end up in one component need no further test.
What is left apart is compared pair by pair where few share the key, and in blocks,
within tasks that return no more than the links that connect, where many do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.session import shared_folder

#: Members at most of a shared key whose pairs are listed one by one.
LISTED = 16
#: Elements that the sets of one block of a larger key's members have, on average.
BLOCK_ELEMENTS = 1 << 20


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every end of the links a, b.

    Alternates two steps until nothing changes: each id's larger neighbours,
    then its smaller ones, are linked to the smallest id around it.  Work is
    spread over links, so one huge component is no single task's."""
    shared_folder(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    edges, before = edges.distinct(), None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = up.where("u != v").distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(down.where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(roots)


def linked(
    keys: DataFrame,
    sketches: DataFrame,
    alike: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    within: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Verified links a, b among ids that share a key, and their components.

    ``keys`` has ``id`` and ``key``, ``sketches`` an ``id`` and a small ``sketch``
    of it.  Pairs whose two sketches are not ``alike`` cannot link and are left
    out untested.  ``verify`` takes pairs a, b (a < b) and returns those that truly
    link.  ``within`` takes the members of large keys (``key``, ``id``, ``component``)
    and returns links that connect all components of a key that any link connects, as
    :func:`links_within` does; without it, the pairs of large keys are listed too.  Ids
    that share a key end up in one component or were compared.

    An id leads its keys if it meets the most others over all keys: the text
    that many copies were made from, each with its own changes, meets more of
    them than the copies meet each other."""
    shared_folder(keys.sparkSession)
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = keys.join(shared, "key")
    weight = met.groupBy("id").agg(F.sum("members").alias("met"))
    rows = stored(met.join(weight.join(sketches, "id"), "id"))
    rank = F.struct("met", -F.col("id"))
    chosen = rows.groupBy("key").agg(F.max_by(F.struct("id", "sketch"), rank).alias("best"))
    chosen = chosen.select("key", F.col("best.id").alias("other"), F.col("best.sketch").alias("other_sketch"))
    may_link = alike(F.col("sketch"), F.col("other_sketch"))
    ends = F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    pairs = rows.join(chosen, "key").where((F.col("id") != F.col("other")) & may_link)
    tested = stored(pairs.select(*ends).distinct())
    links = stored(verify(tested))
    groups = components(links)

    named = rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = stored(named.join(split.where("low != high").select("key"), "key"))
    few = apart.where(F.col("members") <= LISTED) if within else apart
    others = few.select(
        "key", F.col("id").alias("other"), F.col("component").alias("joined"), F.col("sketch").alias("other_sketch")
    )
    pairs = few.join(others, "key").where((F.col("id") < F.col("other")) & (F.col("component") != F.col("joined")) & may_link)
    found = verify(stored(pairs.select(*ends).distinct().join(tested, ["a", "b"], "left_anti")))
    if within:
        found = found.unionAll(within(apart.where(F.col("members") > LISTED).select("key", "id", "component")))
    found = stored(found.distinct())
    if found.isEmpty():
        return links, groups
    links = links.unionAll(found)
    return links, components(links)


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b whose sets have this Jaccard similarity or more.  ``sets`` has an
    ``id`` and ``elements``, distinct 64-bit numbers in ascending order."""
    both = pairs
    for end in "ab":
        both = both.join(sets.select(F.col("id").alias(end), F.col("elements").alias(f"of_{end}")), end)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(v, np.uint64) for v in batch.column(c).to_pylist()] for c in ("of_a", "of_b")]
            good = []
            for x, y in zip(*sides, strict=True):
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                good.append(common / (len(x) + len(y) - common) >= similarity)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")


def links_within(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links a, b that connect the components of each key's members, as far as sets of
    this similarity do: fewer than the key has members.

    ``rows`` has ``key``, ``id`` and ``component``, ``sets`` is that of
    :func:`similar_pairs`.  Members of a key that is too large for one task are dealt
    into parts, and each two parts are a task's."""
    sizes = sets.select("id", (F.length("elements") / 8).alias("size"))
    parts = rows.join(sizes, "id").groupBy("key").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("parts"))
    dealt = rows.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("low", F.least("part", "beside")).withColumn("high", F.greatest("part", "beside"))
    blocks = dealt.select("key", "low", "high", "part", "id", "component").join(sets, "id")

    def connect(block: pa.Table) -> pa.Table:
        ids, component, part = (block.column(c).to_numpy() for c in ("id", "component", "part"))
        sets = [np.frombuffer(v, np.uint64) for v in block.column("elements").to_pylist()]
        found = connecting(ids, component, part, sets, similarity)
        return pa.table({end: pa.array([pair[i] for pair in found], pa.int64()) for i, end in enumerate("ab")})

    return blocks.groupBy("key", "low", "high").applyInArrow(connect, "a long, b long")


def connecting(
    ids: np.ndarray, component: np.ndarray, part: np.ndarray, sets: list[np.ndarray], similarity: float
) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect components.  If there are two parts, only
    pairs of both are compared.  Members of the largest component are compared with
    the others, not with each other."""
    _, root, members = np.unique(component, return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    values, element = np.unique(np.concatenate(sets), return_inverse=True)
    has = np.zeros(len(values), np.int32)
    two, found = part.min() != part.max(), []
    for x in np.flatnonzero(root != members.argmax()).tolist():
        other = root != root[x]
        if two:
            other &= part != part[x]
        if not other.any():
            continue
        own = element[first[x] : first[x] + sizes[x]]
        has[own] = 1
        common = np.add.reduceat(has[element], first)
        has[own] = 0
        near = np.flatnonzero(other & (common / (sizes + sizes[x] - common) >= similarity))
        for joined, at in zip(*np.unique(root[near], return_index=True), strict=True):
            y = near[at]
            found.append((int(min(ids[x], ids[y])), int(max(ids[x], ids[y]))))
            root[root == joined] = root[x]
    return found


def sizes_alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether sets of these sizes can be so similar: the smaller at its best lies
    whole in the larger."""
    return F.least(a, b) >= similarity * F.greatest(a, b)
