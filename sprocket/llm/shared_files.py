"""Binary files of numpy arrays in the folder that all executors share.

A file is a JSON header and then the arrays, each aligned to eight bytes, so
a local or mounted file can be memory-mapped and read in place. Names are
unique to the task attempt that wrote them. A file counts only once the row
that names it has been stored, so a repeated task does no harm.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write named arrays as one new file; returns its location."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    place, at = {}, 0
    for name, values in arrays.items():
        place[name] = (values.dtype.str, len(values), at)
        at += -(-values.nbytes // 8) * 8
    header = json.dumps(place).encode()
    header += b" " * (-len(header) % 8)
    name = f"{uuid.uuid4().hex}.bin"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(len(header).to_bytes(8, "little") + header)
        for values in arrays.values():
            out.write(np.ascontiguousarray(values).data)
            out.write(b"\0" * (-values.nbytes % 8))
    return f"{folder}/{name}"


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """The arrays of a file: mapped into memory where the folder is mounted, else read."""
    store, path = fs.FileSystem.from_uri(location)
    if isinstance(store, fs.LocalFileSystem):
        data = pa.memory_map(path).read_buffer()
    else:
        with store.open_input_file(path) as file:
            data = file.read_buffer()
    size = int.from_bytes(data[:8].to_pybytes(), "little")
    place = json.loads(data[8:8 + size].to_pybytes())
    return {name: np.frombuffer(data, dtype, length, 8 + size + at) if length else np.empty(0, dtype)
            for name, (dtype, length, at) in place.items()}
