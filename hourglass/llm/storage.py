"""Binary files beside Spark's own tables, on any file system a URI names."""

from __future__ import annotations

import pyarrow.fs as pafs


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def write_bytes(uri: str, name: str, chunks) -> None:
    """Write ``chunks`` to a new file ``name`` in the folder."""
    fs, path = open_folder(uri)
    fs.create_dir(path, recursive=True)
    with fs.open_output_stream(f"{path}/{name}") as out:
        for chunk in chunks:
            out.write(chunk)


def open_file(uri: str, name: str):
    """A file of the folder for reads at any position."""
    fs, path = open_folder(uri)
    return fs.open_input_file(f"{path}/{name}")
