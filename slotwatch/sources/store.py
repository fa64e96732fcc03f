"""File-system helpers for versioned tables and run directories.

Paths may be local or any URI that ``pyarrow.fs`` understands, so the same
code runs against a shared cluster store. Listing is metadata only.
"""

from __future__ import annotations

import re

from pyarrow import fs as pafs

_VERSION = re.compile(r"^v=(\d+)$")


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if path.startswith(("s3a://", "s3n://")):  # Spark's names for it
        path = f"s3{path[3:]}"
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_names(path: str) -> list[str]:
    """Base names of the entries directly under ``path`` (empty if absent)."""
    fs, p = filesystem(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return []
    return [i.base_name for i in fs.get_file_info(pafs.FileSelector(p, recursive=False))]


def versions(table_dir: str) -> list[int]:
    out = []
    for name in list_names(table_dir):
        m = _VERSION.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(table_dir: str) -> str | None:
    """Directory of the newest complete version, or None."""
    for v in reversed(versions(table_dir)):
        d = f"{table_dir.rstrip('/')}/v={v}"
        if exists(f"{d}/_SUCCESS"):
            return d
    return None


def next_version_dir(table_dir: str) -> str:
    """Directory for a new version; earlier versions are never touched."""
    vs = versions(table_dir)
    return f"{table_dir.rstrip('/')}/v={(vs[-1] + 1) if vs else 1}"
