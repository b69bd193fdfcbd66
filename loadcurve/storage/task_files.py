"""File access from Spark tasks, for cases Spark's readers lack: byte ranges and paths in a column.

Tasks open files through PyArrow, which supports mounted directories, HDFS, S3, GCS and Azure, and
resolves credentials the same way as their native client libraries.
"""

from __future__ import annotations

import re
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop-style path to a PyArrow filesystem and the path within it."""
    uri = (
        f"file://{path}" if path.startswith("/") else re.sub(r"\As3[an]:", "s3:", path)
    )
    return FileSystem.from_uri(quote(uri, safe="/:@"))
