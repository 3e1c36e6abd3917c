"""Files that tasks open themselves: local ones, or any store with a URI."""

from __future__ import annotations

from urllib.parse import urlparse

from pyarrow import fs


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path within it."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed.path if parsed.scheme else path
    return fs.FileSystem.from_uri(path)


def create_file(path: str):
    """An output stream to a new file; folders above it are made."""
    files, inner = filesystem(path)
    files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(inner)
