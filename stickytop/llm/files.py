"""Binary files in the folder shared by the driver and all executors."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def _resolve(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def write_file(folder: str, name: str, content: bytes) -> str:
    """Write a new file and return its path.

    Each attempt of a task writes a file of its own, so a repeated or
    speculative attempt never touches another's.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    system, inner = _resolve(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        out.write(content)
    return path


def read_file(path: str):
    """The file's bytes; memory-mapped where the shared folder is mounted."""
    system, inner = _resolve(path)
    if isinstance(system, pafs.LocalFileSystem):
        import pyarrow as pa

        with pa.memory_map(inner) as source:
            return source.read_buffer()
    with system.open_input_file(inner) as source:
        return source.read_buffer()
