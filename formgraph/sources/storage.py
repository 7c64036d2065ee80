"""Read and write single files of the shared storage from within tasks."""

from __future__ import annotations

import re

from pyarrow import fs

#: Hadoop names of object stores and the names that PyArrow knows them by.
SCHEMES = {"s3a": "s3", "s3n": "s3", "gcs": "gs"}


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a path or URI as Hadoop writes it, such as ``file:/a``, ``s3a://b/c`` or ``/d``."""
    scheme, _, rest = path.partition(":")
    if not rest or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")
