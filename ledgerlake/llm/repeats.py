"""Repeated strings across documents, by the common prefixes of sorted suffixes.

Suffixes that share their first 50 bytes also share the least of the 12-byte
pieces in them.  That piece deals them out: every run of suffixes with one least
piece travels once, as the text it spans, to the bucket of that piece.  A bucket
sorts its suffixes, takes the lengths of common prefixes between neighbours, and
scans them for intervals of at least 50.  An interval is a repeat with all its
occurrences; it begins a maximal one if different bytes stand to its left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Steps, stored
from ledgerlake.llm.texts import blocks, mix, span_hashes, utf8

LENGTH = 50
PIECE = 12
#: Bytes of text whose runs meet in one bucket, about; runs span 3.5 times as much.
BUCKET_BYTES = 2 << 20
#: Bytes of text that a task takes at once.
TASK_BYTES = 2 << 20
_NO_BYTE = 255  # never occurs in UTF-8: stands left of a document's first byte
_RUNS = "bucket long, docs binary, starts binary, sizes binary, packed binary, unpacked long"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def suffix_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes (of 50 bytes or more) with the same least
    piece: text, begin, number of suffixes, and the piece's hash."""
    width = LENGTH - PIECE + 1
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - PIECE + 1)
    pieces = span_hashes(data, at, at + PIECE)
    bits = np.uint64(int(len(data)).bit_length())
    least = (pieces >> bits << bits) | at.astype(np.uint64)  # equal pieces: the left one
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    where = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(where)]
    inside = np.arange(len(where)) + LENGTH <= offsets[text + 1]
    begins = inside & np.concatenate([[True], (where[1:] != where[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]])
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(np.searchsorted(np.flatnonzero(inside), starts), int(inside.sum())))
    return text[starts], starts, sizes, pieces[where[starts]]


def _deal(buckets: int, every: bool):
    """Rows of runs for each bucket.  Of equal runs in a block only those of the
    smallest document go there, unless ``every`` is set; the others repeat that
    document and pass through a bucket of their own number, without text."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", TASK_BYTES):
                data, offsets = utf8(block.column("text"))
                text, starts, sizes, pieces = suffix_runs(data, offsets)
                if not len(text):
                    continue
                docs = block.column("doc").to_numpy()[text]
                bucket = (mix(pieces) % np.uint64(buckets)).astype(np.int64)
                known = np.zeros(len(docs), bool)
                if not every:
                    known = _known(span_hashes(data, starts, starts + sizes + LENGTH - 1), docs)
                    bucket[known] = (mix(docs[known].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((known, bucket))
                text, starts, sizes, docs = text[order], starts[order], sizes[order], docs[order]
                bucket, known = bucket[order], known[order]
                group = 2 * bucket + known
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    spans, packed = sizes[a:b] + LENGTH, b""  # with the byte to the left
                    if not known[a]:
                        at = _ranges(starts[a:b] - 1, spans)
                        taken = data[at]
                        left = np.cumsum(spans) - spans
                        taken[left[starts[a:b] == offsets[text[a:b]]]] = _NO_BYTE
                        packed = pa.compress(taken.tobytes(), codec="zstd", asbytes=True)
                    local = (starts[a:b] - offsets[text[a:b]]).astype(np.int64)
                    rows.append(
                        (
                            int(bucket[a]),
                            docs[a:b].astype(np.int64).tobytes(),
                            local.tobytes(),
                            sizes[a:b].astype(np.int32).tobytes(),
                            packed,
                            int(spans.sum()) if packed else 0,
                        )
                    )
                kinds = [pa.int64(), *[pa.binary()] * 4, pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)]
                yield pa.record_batch(columns, [c.split()[0] for c in _RUNS.split(", ")])

    return deal


def _known(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Runs that a smaller document among these has too, by their hashes."""
    order = np.lexsort((docs, keys))
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    smallest = np.repeat(docs[order][first], np.diff(np.append(first, len(order))))
    known = np.zeros(len(docs), bool)
    known[order] = docs[order] > smallest
    return known


def common_prefixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of equally long suffixes (rows of bytes): their order, and
    how many bytes each has in common with the one before."""
    padded = np.zeros((len(suffixes), -(-suffixes.shape[1] // 8) * 8), np.uint8)
    padded[:, : suffixes.shape[1]] = suffixes
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    ordered = suffixes[order]
    differ = np.ones((len(ordered), suffixes.shape[1] + 1), bool)
    differ[1:, :-1] = ordered[1:] != ordered[:-1]
    common = differ.argmax(axis=1)
    common[:1] = 0
    return order, common


def _opened(table: pa.Table) -> tuple[np.ndarray, ...] | None:
    """Text, documents, starts and sizes of a bucket's runs."""
    rows = [r for r in table.to_pylist() if r["unpacked"]]
    if not rows:
        return None
    docs, starts, sizes = (
        np.concatenate([np.frombuffer(r[c], kind) for r in rows])
        for c, kind in (("docs", np.int64), ("starts", np.int64), ("sizes", np.int32))
    )
    parts = [pa.decompress(r["packed"], r["unpacked"], codec="zstd", asbytes=True) for r in rows]
    spans = sizes.astype(np.int64) + LENGTH
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(spans) - spans + 1, docs, starts, sizes.astype(np.int64)


def _intervals(data: np.ndarray, begins: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Of one bucket's runs: for each suffix in an interval its document, start, the
    interval's number and smallest document, and whether it is maximal to the left."""
    at = _ranges(begins, sizes)
    run = np.repeat(np.arange(len(sizes)), sizes)
    keys = span_hashes(data, at, at + LENGTH)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)  # a suffix met once is in no interval
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    at, run = at[twice], run[twice]
    if not len(at):
        return
    order, common = common_prefixes(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at])
    at, run = at[order], run[order]
    first = np.flatnonzero(common < LENGTH)
    counts = np.diff(np.append(first, len(at)))
    number = np.repeat(np.arange(len(first)), counts)
    left = data[at - 1]
    diverse = (np.minimum.reduceat(left, first) != np.maximum.reduceat(left, first)) | (
        np.maximum.reduceat(left, first) == _NO_BYTE
    )
    doc = docs[run]
    start = starts[run] + at - begins[run]
    yield doc, start, number, np.minimum.reduceat(doc, first)[number], diverse[number], counts[number]


def _covered(table: pa.Table) -> pa.Table:
    """Ranges of bytes that a smaller document has too."""
    made = []
    for r in table.to_pylist():
        if not r["unpacked"]:  # known to repeat a smaller document
            docs, starts = np.frombuffer(r["docs"], np.int64), np.frombuffer(r["starts"], np.int64)
            made.append((docs, starts, starts + np.frombuffer(r["sizes"], np.int32) + LENGTH - 1))
    if opened := _opened(table):
        data, begins, docs, starts, sizes = opened
        known = _known(span_hashes(data, begins, begins + sizes + LENGTH - 1), docs)
        made.append((docs[known], starts[known], (starts + sizes)[known] + LENGTH - 1))
        opened = data, begins[~known], docs[~known], starts[~known], sizes[~known]
    for doc, start, _, smallest, _, _ in _intervals(*opened) if opened else ():
        doc, start = doc[doc > smallest], start[doc > smallest]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[: len(doc)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        made.append((doc[first], start[first], start[last] + LENGTH))
    columns = [np.concatenate([m[i] for m in made] or [np.zeros(0, np.int64)]) for i in range(3)]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["doc", "start", "stop"])


def _groups(table: pa.Table) -> pa.Table:
    made = [np.zeros((4, 0), np.int64)]
    bucket = table.column("bucket")[0].as_py()
    opened = _opened(table)
    for doc, start, number, _, diverse, counts in _intervals(*opened) if opened else ():
        rows = np.stack([np.full(len(doc), bucket), number, doc, start])
        made.append(rows[:, diverse & (counts > 1)])
    return pa.table([pa.array(c) for c in np.concatenate(made, axis=1)], ["bucket", "number", "doc_id", "start"])


def _dealt(rows: DataFrame, every: bool) -> DataFrame:
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return rows.mapInArrow(_deal(max(16, size // BUCKET_BYTES), every), _RUNS)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))


def repeat_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where maximal repeats begin: every occurrence (``doc_id`` and ``start`` in
    bytes) of each string of 50 bytes that occurs twice or more, in one document
    or in several, and not always after the same byte.  ``bucket`` and ``number``
    name the group.  Texts are bytes in UTF-8; null is empty."""
    runs = _dealt(_rows(docs, id_col, text_col), every=True)
    return runs.groupBy("bucket").applyInArrow(_groups, "bucket long, number long, doc_id long, start long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes that a smaller document has too.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller identifier, judged on the input.  Returns ``kept`` (binary: a cut may
    split a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the removed
    runs.  Null and short texts lose nothing; other columns are not read.
    """
    rows = _rows(docs, id_col, text_col)
    with Steps(docs.sparkSession):  # the runs leave the disk before the texts are dealt out
        covered = _dealt(rows, every=False).groupBy("bucket").applyInArrow(_covered, "doc long, start long, stop long")
        covered = stored(covered)
    spans = covered.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("text", "starts", "stops")]
            made = []
            for text, starts, stops in zip(*columns, strict=True):
                data = text.encode()
                if not starts:
                    made.append((data, len(data), 0, 0))
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, starts, 1)
                np.add.at(depth, stops, -1)
                gone = np.cumsum(depth[:-1]) > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                made.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), runs))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*made) if made else [[]] * 4
            yield pa.record_batch(
                [batch.column("doc"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                [id_col, "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = rows.join(spans, "doc", "left").select("doc", "text", "starts", "stops")
    return joined.mapInArrow(cut, f"`{id_col}` long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that smaller ones have too, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
