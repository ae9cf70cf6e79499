"""Binary files in the shared folder, written and read inside Spark tasks.

Spark has no writer for files of an arbitrary binary format, so tasks use
Arrow's file systems, which open local and network folders, HDFS and object
stores by URI. A file is written under a name of its own attempt and moved to
its final name when complete, so a task that is run again after a lost
executor replaces the file with equal content and never leaves half of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder or file, and the path inside it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def complete_file(path: str) -> Iterator:
    """A stream to write `path`, which appears only when the block ends well."""
    store, inside = open_store(path)
    store.create_dir(inside.rsplit("/", 1)[0], recursive=True)
    attempt = f"{inside}.{uuid.uuid4().hex[:8]}.part"
    with store.open_output_stream(attempt, compression=None) as out:
        yield out
    store.move(attempt, inside)


def open_input(path: str):
    """A random-access reader of one file."""
    store, inside = open_store(path)
    return store.open_input_file(inside)
