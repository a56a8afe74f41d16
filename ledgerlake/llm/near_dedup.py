"""Near-duplicate documents by weighted Jaccard similarity.

A text is the multiset of its five-word shingles.  BagMinHash signatures are
the first arrivals, per slot, of Poisson processes over the shingles' weights:
two texts share a slot with a probability equal to their weighted Jaccard
similarity.  Bands of slots find candidates, and the multisets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.connect import linked, links_within, similar_pairs, sizes_alike
from ledgerlake.llm.tables import stored
from ledgerlake.llm.texts import blocks, mix, shingles, utf8
from ledgerlake.session import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity is missed with a chance of 5 in 100,000.
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
#: Chance at most that a pair at the least similarity shares too few slots to be compared.
TOO_FEW_SLOTS = 1e-5
#: Slots whose last four bits fill one 64-bit number.
PACKED = 16
#: Bytes of text whose signatures are made at once: the arrays take many times as much.
SIGNED_BYTES = 1 << 19


def multisets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order: hashes, counts, and
    each text's first (one more at the end)."""
    hashes, owner = shingles(data, offsets, SHINGLE_WORDS)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(hashes)))
    return hashes[at], counts, np.searchsorted(owner[at], np.arange(len(offsets)))


def bag_minhash(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signatures of multisets with whole weights, one row per text.

    Each element's weight axis is cut at the powers of two, and each piece has
    its own Poisson process whose rate is the piece's length.  Arrivals hit
    random slots; in the piece that a weight ends in, only those below the
    weight count.  A slot keeps the arrival that came first, and an element
    stops as soon as its next arrival is later than all of its text's slots.
    Texts without elements have zeros."""
    texts = len(first) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    pieces = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    element = np.repeat(np.arange(len(hashes)), pieces)
    piece = np.arange(len(element)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low = np.where(piece > 0, 1 << np.maximum(piece - 1, 0), 0)
    rate = np.maximum(low, 1).astype(np.float64)
    share = np.minimum((weights[element] - low) / rate, 1.0)  # of the piece, below the weight
    seed = mix(hashes[element] + piece.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    text = owner[element]
    time, count = np.zeros(len(element)), np.zeros(len(element), np.uint64)
    arrived = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, np.uint64)
    # Texts of few elements take many arrivals of each to fill all slots.
    due = slots * (np.log(slots) + 2) / np.maximum(np.bincount(text, rate * share, texts), 1)
    steps = np.clip(1 << np.ceil(np.log2(np.maximum(due, 1))).astype(np.int64), 1, 1024)[text]
    while len(seed):
        for k in np.unique(steps).tolist():
            at = np.flatnonzero(steps == k)
            number = count[at, None] + np.arange(1, k + 1, dtype=np.uint64)
            draw = mix(seed[at, None] + number * np.uint64(0xD1B54A32D192ED03))
            wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            times = time[at, None] + np.cumsum(wait / rate[at, None], axis=1)
            time[at], count[at] = times[:, -1], number[:, -1]
            pick = mix(draw)
            below = (pick >> np.uint64(40)).astype(np.float64) * 2.0**-24 < share[at, None]
            slot = (text[at, None] * slots + (pick % np.uint64(slots)).astype(np.int64))[below]
            when, who = times[below], draw[below]
            np.minimum.at(arrived, slot, when)
            won = arrived[slot] == when
            winner[slot[won]] = who[won]
        live = time < arrived.reshape(texts, slots).max(axis=1)[text]
        seed, text, time, count = seed[live], text[live], time[live], count[live]
        rate, share = rate[live], share[live]
        steps = np.maximum(steps[live] // 4, 1)
    return winner.reshape(texts, slots)


def packed_slots(signs: np.ndarray) -> np.ndarray:
    """The last four bits of each slot, in 64-bit numbers; one row per text."""
    wide = np.zeros((len(signs), -(-signs.shape[1] // PACKED), PACKED), np.uint64)
    wide.reshape(len(signs), -1)[:, : signs.shape[1]] = signs & np.uint64(15)
    return np.bitwise_or.reduce(wide << np.arange(0, 64, 4, dtype=np.uint64), axis=2).view(np.int64)


def least_shared(similarity: float, slots: int = SLOTS) -> int:
    """Slots that a pair of this similarity shares, but for a chance of
    ``TOO_FEW_SLOTS``: slots are independent, so their number is binomial."""
    shared, chance = 0, (1 - similarity) ** slots
    while chance <= TOO_FEW_SLOTS:
        shared += 1
        chance += comb(slots, shared) * similarity**shared * (1 - similarity) ** (slots - shared)
    return shared


def slots_differing(a: Column, b: Column, slots: int = SLOTS) -> Column:
    """How many slots differ between two arrays made by ``packed_slots``."""
    total = F.lit(0)
    for i in range(-(-slots // PACKED)):
        bits = a[i].bitwiseXOR(b[i])
        for step in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        total += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text's multiset, a key for each band, and a sketch."""
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for block in blocks(batch, "text", SIGNED_BYTES):
            hashes, counts, first = multisets(*utf8(block.column("text")))
            flat = bag_minhash(hashes, counts, first)
            signs = flat.reshape(-1, BANDS, BAND_SLOTS)
            bands = np.zeros(signs.shape[:2], np.uint64) + salt
            for i in range(BAND_SLOTS):
                bands = mix(bands * np.uint64(0xD6E8FEB86659FD93) + signs[:, :, i])
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            for row, factor in zip(sums, (1, 0x9FB21C651E98DF25), strict=True):
                np.cumsum(mix(hashes * np.uint64(factor) + counts.astype(np.uint64)), out=row[1:])
            digest = np.ascontiguousarray((sums[:, first[1:]] - sums[:, first[:-1]]).T)
            empty = np.diff(first) == 0
            yield pa.record_batch(
                [
                    block.column("id"),
                    pa.array([None if e else d.tobytes() for d, e in zip(digest, empty, strict=True)], pa.binary()),
                    pa.array(bands.view(np.int64).tolist(), pa.list_(pa.int64())),
                    pa.array(np.diff(np.append(0, np.cumsum(counts))[first])),
                    pa.array(packed_slots(flat).tolist(), pa.list_(pa.int64())),
                ],
                ["id", "digest", "bands", "size", "slots"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as a set: the second of equal shingles is an element of its
    own, and so on, so that both have the same similarities."""
    for batch in batches:
        for block in blocks(batch, "text", SIGNED_BYTES):
            hashes, counts, first = multisets(*utf8(block.column("text")))
            begin = np.cumsum(np.append(0, counts))
            nth = (np.arange(begin[-1]) - np.repeat(begin[:-1], counts)).astype(np.uint64)
            elements = np.repeat(hashes, counts)
            again = nth > 0
            elements[again] = mix(elements[again] + nth[again] * np.uint64(0x9E3779B97F4A7C15))
            parts = np.split(elements, begin[first[1:-1]])
            yield pa.record_batch(
                [block.column("id"), pa.array([np.sort(p).tobytes() for p in parts], pa.binary())], ["id", "elements"]
            )


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: ``group_id``, the smallest document of its group,
    and ``n_links``, verified links to others (counted between documents that
    differ; documents with equal shingles share theirs).

    Documents are linked when the weighted Jaccard similarity of their shingles
    is ``similarity`` or more, and a group is all that links connect.  Texts of
    fewer than five words have one shingle, all their words.  Null texts and
    texts without words are groups of their own.  Other columns are not read.
    """
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = rows.mapInArrow(_signed, "id long, digest binary, bands array<long>, size long, slots array<long>")
    signed = stored(signed)
    # Texts with the same shingles are one class, and only its smallest document goes on.
    classes = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("id").alias("id"))
    alone = signed.join(classes.select("id"), "id", "left_semi")
    keys = alone.select("id", F.explode("bands").alias("key"))
    sketches = alone.select("id", F.struct("size", "slots").alias("sketch"))
    most_differing = SLOTS - least_shared(similarity)

    def alike(a: Column, b: Column) -> Column:
        few = slots_differing(a["slots"], b["slots"]) <= most_differing
        return sizes_alike(a["size"], b["size"], similarity) & few

    def sets(ids: DataFrame) -> DataFrame:
        return stored(rows.join(ids.distinct(), "id", "left_semi").mapInArrow(_sets, "id long, elements binary"))

    def verify(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, sets(pairs.select(F.explode(F.array("a", "b")).alias("id"))), similarity)

    def within(members: DataFrame) -> DataFrame:
        return links_within(members, sets(members.select("id")), similarity)

    links, groups = linked(keys, sketches, alike, verify, within)
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    found = classes.join(groups, "id", "left").join(degree, "id", "left")
    found = found.select("digest", F.coalesce("component", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return (
        signed.select("id", "digest")
        .join(found, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
