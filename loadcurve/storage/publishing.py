"""Atomic table commits using versioned manifest files.

Spark's partition overwrite deletes old files before moving new ones in, so a failure in between
loses rows that the daily feed cannot redeliver. Instead, rows are written to new directories, and
a manifest then lists the active ones. Each manifest takes the next version number, because few
file systems can replace a file atomically.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import NamedTuple

from loadcurve.storage.files import Folder


class Manifest(NamedTuple):
    """A table's directories and bucket count. The version ``number`` is 0 until the first write."""

    number: int
    folders: list[str]
    buckets: int | None


def _manifest_path(version: int) -> str:
    return f"_published/{version:08d}.json"


def read_latest_manifest(table_dir: Folder) -> Manifest:
    """Read the latest manifest, located by binary search to avoid a directory listing."""

    def is_unused(version: int) -> bool:
        return not table_dir.contains(_manifest_path(version))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    if (
        version := bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_unused
        )
        - 1
    ):
        return Manifest(**json.loads(table_dir.read_text(_manifest_path(version))))
    return Manifest(0, [], None)


def commit_manifest(table_dir: Folder, manifest: Manifest) -> None:
    """Commit a manifest. If its version exists, raise `FileExistsError` and change nothing."""
    table_dir.publish_text(
        _manifest_path(manifest.number), json.dumps(manifest._asdict(), indent=0)
    )
