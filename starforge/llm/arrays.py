"""Numpy arrays in storage that all workers share, written by one task and memory-mapped by others."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save(uri: str, array: np.ndarray) -> None:
    """Write an array under a name of its own first, so that readers and repeated tasks never
    meet half a file."""
    files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(path.rpartition("/")[0])
    attempt = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(attempt) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
    files.move(attempt, path)


def mapped(uri: str) -> np.ndarray:
    """Memory-map an array. From storage that is no mounted folder it is copied to a temporary
    file first, which the system frees when the mapping ends."""
    files, path = fs.FileSystem.from_uri(uri)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, files.open_input_stream(path) as source:
        while block := source.read(1 << 20):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")
