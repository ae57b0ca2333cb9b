"""Raw files in shared storage, read and written by tasks.

Spark has no writer for arbitrary bytes and no reader for byte ranges, so tasks use Arrow's
file systems, which know local and mounted paths, HDFS and object stores by their addresses.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def store(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address; ``file:/x`` and plain paths are local or mounted."""
    if re.match(r"file:/|/", address):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", address)
    return fs.FileSystem.from_uri(address)


def new_file(folder: str, ending: str) -> str:
    """A fresh name in ``folder``, which is made if missing.

    Every attempt of a task writes a file of its own.  Only names that a finished stage
    returned are ever read, so files of lost or repeated attempts do no harm.
    """
    files, path = store(folder)
    files.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"
