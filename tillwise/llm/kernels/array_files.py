"""Store named arrays in Arrow files on shared storage and load them by memory mapping."""

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write to a unique temporary file and rename it, so a failed or retried task leaves no partial file at `uri`."""
    filesystem, path = resolve_filesystem(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(data)], data)
            for name, data in arrays.items()
        }
    )
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None
    ) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Files on unmounted storage cannot be mapped and are read in full."""
    filesystem, path = resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match("file:|/", uri):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
