"""Reading and writing byte ranges of files that Spark's own readers don't know.

Paths may be plain or a URI of any store that Arrow reaches (file, hdfs, s3, gs).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def opened(path: str) -> pa.NativeFile:
    """The file for reading at any place."""
    store, name = _place(path)
    return store.open_input_file(name)


def created(path: str) -> pa.NativeFile:
    """A new file for writing, its folder made if need be."""
    store, name = _place(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)
