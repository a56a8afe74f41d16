"""Best-fit packing of token pieces into sequences, in a tree of rounds.

Every partition packs its own pieces best-fit, largest first.  Nearly full
sequences are final.  The others become items of the next round, which merges
several partitions' leftovers and packs them again, until few partitions and
few leftovers remain.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import word_bpe
from ledgerlake.llm.tables import stored
from ledgerlake.llm.texts import blocks
from ledgerlake.session import shared_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
#: Partitions whose leftovers meet in one task of the next round.
FAN_IN = 8
#: Items that one task packs at once, at most.
TASK_ITEMS = 100_000
_PIECE = "doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint"
_BINS = f"sequence bigint, used bigint, final boolean, pieces array<struct<{_PIECE}>>"


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` tokens
    (the last one may be shorter).  A null text counts as empty: only the end id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                rows = []
                encoded = word_bpe.load(tokenizer).encode(block.column("text").to_pylist())
                for doc, ids in zip(block.column("doc_id").to_pylist(), encoded, strict=True):
                    ids += END_ID.to_bytes(4, "little")
                    for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = zip(*rows)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, _PIECE.replace(":", ""))


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers of each bin: items by falling size, each into the bin with
    the least room that holds it, else into a new one."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        if left := room - size:
            by_room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in it.

    ``pieces`` has the columns of ``token_pieces``; each length is from 1 to
    ``capacity``.  Every piece is placed once and offsets have no gaps.  A
    sequence is final once at most 1/256 of it is free; the rest goes on."""
    shared_folder(pieces.sparkSession)
    final_from = capacity - capacity // 256

    def packed(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Numbers are unique: the round, the task, and a count in the task.
            next_id = (number << 56) | (TaskContext.get().partitionId() << 32)
            held: list[pd.DataFrame] = []
            for frame in _with_last(frames):
                if frame is not None:
                    held.append(frame)
                if held and (frame is None or sum(map(len, held)) >= TASK_ITEMS):
                    items = pd.concat(held, ignore_index=True)
                    held = []
                    bins = best_fit(items["used"].to_numpy(), capacity)
                    used, parts = items["used"].to_numpy(), items["pieces"].tolist()
                    totals = np.array([used[b].sum() for b in bins])
                    yield pd.DataFrame(
                        {
                            "sequence": next_id + np.arange(len(bins)),
                            "used": totals,
                            "final": totals >= final_from,
                            "pieces": [[p for i in b for p in parts[i]] for b in bins],
                        }
                    )
                    next_id += len(bins)

        return run

    fields = [c.split(":")[0] for c in _PIECE.split(", ")]
    items = pieces.select(F.col("length").alias("used"), F.array(F.struct(*fields)).alias("pieces"))
    rounds = [stored(items.mapInPandas(packed(0), _BINS))]
    tasks = rounds[0].select(F.shiftright("sequence", 32)).distinct().count()
    while tasks > 1:
        left = rounds[-1].where(~F.col("final"))
        fewest = -(-left.count() // TASK_ITEMS)
        if max(fewest, -(-tasks // FAN_IN)) >= tasks:
            break
        tasks = max(1, fewest, -(-tasks // FAN_IN))
        merged = left.repartition(tasks, "sequence").select("used", "pieces")
        rounds[-1] = rounds[-1].where("final")
        rounds.append(stored(merged.mapInPandas(packed(len(rounds)), _BINS)))
    placed = reduce(DataFrame.unionAll, rounds)
    before = F.aggregate(
        F.slice("pieces", 1, F.col("at")), F.lit(0).cast("bigint"), lambda total, p: total + p["length"]
    )
    return placed.select(
        F.col("sequence").alias("sequence_id"), "pieces", F.posexplode("pieces").alias("at", "p")
    ).select("p.*", "sequence_id", before.alias("offset"))


def _with_last(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer))
