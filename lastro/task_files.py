"""Executor-side access to files that Spark cannot read or write natively."""

import os
import sys

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(path)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def resolve_shared_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Call :func:`resolve_path` on an existing folder, failing if a local path is missing here."""
    filesystem, path = resolve_path(uri)
    if isinstance(filesystem, fs.LocalFileSystem) and not os.path.isdir(path):
        raise FileNotFoundError(
            f"{uri} is not on a file system that all executors share."
        )
    return filesystem, path
