"""Numeric arrays that tasks write to the shared folder and that workers map into memory."""

from __future__ import annotations

import mmap
import shutil
import tempfile
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_array(folder: str, array: np.ndarray) -> str:
    """Writes an array under a new name in ``folder`` and returns its address.

    A repeated task writes a new file. Only files whose address a successful task
    returned are ever read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    with store.open_output_stream(f"{path}/{name}") as file:
        file.write(np.ascontiguousarray(array).data)
    return f"{folder}/{name}"


def map_array(address: str, dtype: str, width: int = 0) -> np.ndarray:
    """Maps a written array; one from a store that isn't mounted is first copied to an unnamed local file.

    No file stays open, so the limit of open files doesn't bound the number of arrays.
    """
    store, path = fs.FileSystem.from_uri(address)
    shape = (-1, width) if width else (-1,)
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype).reshape(shape)
    with open(path, "rb") if isinstance(store, fs.LocalFileSystem) else tempfile.TemporaryFile() as file:
        if not isinstance(store, fs.LocalFileSystem):
            with store.open_input_stream(path) as source:
                shutil.copyfileobj(source, file, 1 << 24)
            file.flush()
        mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
    return np.frombuffer(mapped, dtype).reshape(shape)


def to_planes(array: np.ndarray) -> bytes:
    """The compressed bytes of an array with all first bytes together, then all second ones, after their number."""
    planes = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def from_planes(planes: Sequence[bytes], dtype: str) -> np.ndarray:
    """The arrays behind several results of :func:`to_planes`, one after the other."""
    size = np.dtype(dtype).itemsize
    plain = (pa.decompress(one[8:], int.from_bytes(one[:8], "little"), "zstd") for one in planes)
    parts = [np.frombuffer(one, np.uint8).reshape(size, -1).T.copy().view(dtype).ravel() for one in plain]
    return np.concatenate([np.zeros(0, dtype), *parts])


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]
