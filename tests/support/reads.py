"""Track file reads from any process using filesystem access times (atime)."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def reads_below(folder: Path, pattern: str) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the relative paths of matching files read in the block."""
    files = sorted(path for path in folder.rglob(pattern) if path.is_file())
    _reset_access_time(files[0])
    files[0].read_bytes()
    if not files[0].stat().st_atime:
        pytest.skip("The file system keeps no access times.")
    for path in files:
        _reset_access_time(path)
    accessed_paths: list[str] = []
    yield accessed_paths
    accessed_paths += [
        str(path.relative_to(folder)) for path in files if path.stat().st_atime
    ]


def _reset_access_time(path: Path) -> None:
    os.utime(path, ns=(0, path.stat().st_mtime_ns))
