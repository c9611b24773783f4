"""Files that tasks read and write themselves, on a file system that all executors share.

Paths come from `storage.qualified`, and their scheme must be one that PyArrow can open: `file:`,
`hdfs:`, `viewfs:`, `s3:`, `s3a:`, `gs:` or `abfs:`.
"""

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open for reading at any position."""
    files, location = _resolve_filesystem(path)
    return files.open_input_file(location)


def read_file(path: str) -> bytes:
    with open_file(path) as file:
        return file.read()


def create_file(path: str) -> pa.NativeFile:
    """Open for writing, making the folder if need be. Bytes are stored as they are, whatever the suffix."""
    files, location = _resolve_filesystem(path)
    files.create_dir(posixpath.dirname(location))
    return files.open_output_stream(location, compression=None, buffer_size=1 << 20)


def write_if_absent(path: str, content: bytes) -> None:
    """Create a small file, whole or not at all, unless it exists."""
    files, location = _resolve_filesystem(path)
    if files.get_file_info(location).type == fs.FileType.NotFound:
        staging = f"_staging-{uuid.uuid4().hex}"
        with create_file(posixpath.join(posixpath.dirname(path), staging)) as file:
            file.write(content)
        files.move(posixpath.join(posixpath.dirname(location), staging), location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
