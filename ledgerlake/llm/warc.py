"""Web archives with a two-level capture index.

Tasks write gzipped WARC files, one gzip member per record.  The index sorts
captures by reversed-host URL key and packs them into compressed blocks; a
sparse directory has the first key of each block.  A lookup searches the
directory, reads one block by its byte range, and then one record by its own.

Files go through pyarrow's file systems, so the folder may be any URI that they
reach.  A file's name holds the task attempt that wrote it, and only attempts
that succeed list theirs: a lost executor leaves an unlisted file, no damage.
"""

from __future__ import annotations

import base64
import gzip
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from hashlib import sha1

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.session import new_run_root

#: Captures in one compressed block of the index.
BLOCK_LINES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:x-page:"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_CAPTURES = "url_key string, page_id long, file string, start long, size long"


@dataclass(frozen=True)
class CaptureIndex:
    """The index files in key order, each with its first key: one for each
    task that sorted, whatever the number of captures."""

    first_keys: tuple[tuple[str, int], ...]
    files: tuple[str, ...]


def url_key(url: str | None) -> str:
    """Sort key with the host reversed: http://a.example.org/x gives
    ``org,example,a)/x``.  Scheme, user and port are dropped; white space and
    control characters are percent-encoded.  Null gives an empty key."""
    rest = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "").split("://", 1)[-1]
    at = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host = rest[:at].rpartition("@")[2].lower()
    host = re.sub(r":\d*$", "", host)
    return ",".join(reversed(host.split("."))) + ")" + rest[at:] if rest else ""


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: of the pages with equal
    payloads of ``least_bytes`` or more the smallest identifier, null for that
    page itself and for all others.  Null html counts as empty."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html")).withColumn("sha", F.unhex(F.sha1("html")))
    first = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("sha")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return rows.join(first, "sha", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(marked: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write a record per row of ``mark_revisits`` and return where each lies."""
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, start = None, _own_path(folder, "pages", "warc.gz"), 0
        for frame in frames:
            rows = []
            for page_id, url, html, refers_to in frame.itertuples(index=False):
                record = gzip.compress(_record(page_id, url, html.encode(), refers_to, date), 5, mtime=0)
                out = out or _create(path)
                out.write(record)
                rows.append((url_key(url), page_id, path, start, len(record)))
                start += len(record)
            yield pd.DataFrame(rows, columns=["url_key", "page_id", "file", "start", "size"])
        if out:
            out.close()

    # As text, since pandas would make floats of a column of numbers with nulls.
    rows = marked.withColumn("refers_to", F.col("refers_to").cast("string"))
    return stored(rows.mapInPandas(write, _CAPTURES))


def _record(page_id: int, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record with the HTTP header alone."""
    revisit = refers_to is not None and not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or f"{_RECORD_ID}{page_id}"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort the captures by key and write blocks and directories, one pair of
    files for each sorted range.  Captures of one URL may fill many ranges."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = _own_path(folder, "index", "gz")
        out, start, first, directory, lines = None, 0, None, [], []

        def flush() -> None:
            nonlocal start, lines
            block = gzip.compress("".join(lines).encode(), 6, mtime=0)
            out.write(block)
            directory.append("\t".join([*lines[0].split("\t")[:2], str(start), str(len(block))]) + "\n")
            start, lines = start + len(block), []

        for frame in frames:
            for row in frame.itertuples(index=False):
                out = out or _create(path)
                first = first or (row.url_key, row.page_id)
                lines.append("\t".join(map(str, row)) + "\n")
                if len(lines) == block_lines:
                    flush()
        if out:
            if lines:
                flush()
            out.close()
            with _create(path + ".directory") as d:
                d.write("".join(directory).encode())
            yield pd.DataFrame([(*first, path)], columns=["url_key", "page_id", "file"])

    ranges = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    files = ranges.mapInPandas(write, "url_key string, page_id long, file string").collect()  # one per range
    files.sort(key=lambda r: (r["url_key"], r["page_id"]))
    return CaptureIndex(tuple((r["url_key"], r["page_id"]) for r in files), tuple(r["file"] for r in files))


def look_up(requests: DataFrame, index: CaptureIndex) -> DataFrame:
    """Where the captures of ``page_id`` at ``url`` lie; unknown ones give no row."""

    @F.pandas_udf("string")
    def key(urls: pd.Series) -> pd.Series:
        return urls.map(url_key)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, block = None, {}
        for frame in frames:
            rows = []
            for wanted in frame.itertuples(index=False, name=None):
                at = bisect_right(index.first_keys, wanted) - 1
                if at < 0:
                    continue
                keys, ranges = _directory(index.files[at])
                n = bisect_right(keys, wanted) - 1
                if held != (at, n):
                    held = at, n
                    lines = gzip.decompress(_read(index.files[at], *ranges[n])).decode().splitlines()
                    block = {(k, int(i)): (f, int(s), int(z)) for k, i, f, s, z in (x.split("\t") for x in lines)}
                if wanted in block:
                    rows.append((*wanted, *block[wanted]))
            yield pd.DataFrame(rows, columns=["url_key", "page_id", "file", "start", "size"])

    wanted = requests.select(key("url").alias("url_key"), "page_id")
    ranges = wanted.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ranges.mapInPandas(find, _CAPTURES)


def read_captures(captures: DataFrame) -> DataFrame:
    """Read records by their byte ranges, file by file.

    Returns ``page_id``, ``url``, ``payload`` (null for a revisit),
    ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to``.  A damaged payload raises an error."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                places = zip(part["file"], part["start"].tolist(), part["size"].tolist(), strict=True)
                rows = [_parsed(gzip.decompress(_read(f, s, z))) for f, s, z in places]
                names = [c.split()[0] for c in _RECORDS.split(", ")]
                columns = zip(*rows, strict=True)
                yield pd.DataFrame({n: pd.Series(c, dtype=_DTYPES.get(n, object)) for n, c in zip(names, columns, strict=True)})

    ordered = captures.repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return ordered.select("file", "start", "size").mapInPandas(read, _RECORDS)


_RECORDS = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)
_DTYPES = {"page_id": "int64", "payload_bytes": "int64", "refers_to": "Int64"}


def _page_of(record_id: str) -> int:
    return int(record_id.removeprefix(f"<{_RECORD_ID}")[:-1])


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, kind = _page_of(fields["WARC-Record-ID"]), fields["WARC-Type"]
    if kind == "revisit":
        return page_id, fields["WARC-Target-URI"], None, size, digest, kind, _page_of(fields["WARC-Refers-To"])
    if base64.b32encode(sha1(payload).digest()).decode() != digest or len(payload) != size:
        raise ValueError(f"the record of page {page_id} is damaged")
    return page_id, fields["WARC-Target-URI"], payload, size, digest, kind, None


def _own_path(folder: str, name: str, suffix: str) -> str:
    task = TaskContext.get()
    return f"{folder}/{name}-{task.partitionId():05d}-{task.taskAttemptId()}.{suffix}"


def _create(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


@lru_cache(maxsize=8)
def _opened(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _read(uri: str, start: int, size: int) -> bytes:
    return _opened(uri).read_at(size, start)


@lru_cache(maxsize=4)
def _directory(file: str) -> tuple[list[tuple[str, int]], list[tuple[int, int]]]:
    """First key and byte range of each block of an index file."""
    whole = _opened(file + ".directory")
    rows = [line.split("\t") for line in whole.read_at(whole.size(), 0).decode().splitlines()]
    return [(k, int(i)) for k, i, _, _ in rows], [(int(s), int(z)) for _, _, s, z in rows]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, look each up in the index, and report what its record says."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = new_run_root(spark, "warc")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    captures = write_archives(mark_revisits(pages), folder)
    index = build_index(captures, folder)
    return read_captures(look_up(pages.select("url", "page_id"), index)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
