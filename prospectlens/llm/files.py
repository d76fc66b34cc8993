"""Files that tasks write to and read from the shared folder, wherever it lies.

Paths are URIs (``file:``, ``hdfs:``, ``s3:``, ...) as Spark uses them. A task writes under a name of its own
attempt and returns that name; readers use only names that came back from successful tasks, so a file left
behind by a lost executor is never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path on it."""
    if local := re.match(r"(?:file:)?/+(.*)", uri):
        return fs.LocalFileSystem(), "/" + local[1]
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` that no other task and no other attempt of this task uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A stream that creates ``uri``, with its folder if need be."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_random(uri: str):
    """A seekable file for reading."""
    system, path = locate(uri)
    return system.open_input_file(path)


def open_sequential(uri: str):
    """A stream for reading from start to end, without decompression."""
    system, path = locate(uri)
    return system.open_input_stream(path, compression=None)
