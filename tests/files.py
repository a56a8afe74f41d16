"""Writing small files into a test's scratch folder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def local_path(uri: str) -> str:
    """The local path of a ``file:`` folder of the shared test folder."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def write_lines(folder_uri: str, name: str, lines: list[bytes]) -> None:
    """One file of lines, each ended by a line feed."""
    path = os.path.join(local_path(folder_uri), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        for line in lines:
            f.write(line + b"\n")


def write_extract_table(tables_dir: str, folder_uri: str) -> int:
    """The export lines table as files (lines in line-number order); returns
    the number of files."""
    rows = pq.read_table(os.path.join(tables_dir, "extract_lines.parquet")).to_pylist()
    files: dict[str, list[tuple[int, bytes]]] = {}
    for r in rows:
        files.setdefault(r["source_file"], []).append((r["line_number"], r["line"]))
    for name, lines in files.items():
        write_lines(folder_uri, name, [line for _, line in sorted(lines)])
    return len(files)
