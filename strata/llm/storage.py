"""Files that tasks write and read themselves, on any storage that pyarrow can reach."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def arrow_uri(uri: str) -> str:
    """The URI as pyarrow takes it: Spark's names of S3, ``s3a`` and ``s3n``, become ``s3``."""
    scheme, colon, rest = uri.partition("://")
    return f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else uri


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a plain path or ``file:`` URI is local or mounted."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(arrow_uri(uri))


def new_file(folder: str, kind: str) -> str:
    """A name that no other attempt of the same task uses.

    A task lost with its executor runs again and writes another file; only
    files named in the rows that Spark committed belong to the result.
    """
    return f"{folder}/{kind}-{uuid.uuid4().hex}"


def open_output(uri: str) -> pa.NativeFile:
    """A new file, open for writing; its folder is made if it is missing."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def file_size(uri: str) -> int:
    system, path = locate(uri)
    return system.get_file_info(path).size


def read_range(uri: str, start: int = 0, length: int | None = None) -> bytes:
    system, path = locate(uri)
    with system.open_input_file(path) as f:
        return f.read_at(f.size() - start if length is None else length, start)


def map_numbers(uri: str, dtype: str) -> np.ndarray:
    """The file as a flat array: memory-mapped where the storage is mounted, else read."""
    system, path = locate(uri)
    if not system.get_file_info(path).size:
        return np.empty(0, dtype)
    return np.memmap(path, dtype, "r") if isinstance(system, fs.LocalFileSystem) else np.frombuffer(read_range(uri), dtype)
