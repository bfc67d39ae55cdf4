"""Executor-side file access through ``pyarrow.fs``, for operations that Spark's readers and writers do not support."""

import re
import sys

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (with a scheme, not percent-encoded) to a PyArrow file system and path."""
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, root.rstrip("/") + file_path
