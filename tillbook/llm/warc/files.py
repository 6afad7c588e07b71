"""File writes and byte-range reads from tasks, on any Arrow-supported filesystem: HDFS, S3, GCS or a local mount."""

import gzip
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

COMPRESSION_LEVEL = 5


class GzipMemberWriter:
    """Appends gzip members to a file. Each can be read independently, and together they form a valid gzip file."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, content: bytes) -> tuple[int, int]:
        """Write `content` as a gzip member and return its offset and length."""
        offset = self.size
        self.size += self._stream.write(
            gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        )
        return offset, self.size - offset


class StorageFolder:
    """A folder identified by its fully qualified URI."""

    def __init__(self, uri: str) -> None:
        self._store, self._path = FileSystem.from_uri(uri)

    @contextmanager
    def create(self, suffix: str) -> Iterator[GzipMemberWriter]:
        """Create a uniquely named file so task attempts never collide. It has an `.open` suffix until complete."""
        name = uuid.uuid4().hex + suffix
        self._store.create_dir(self._path)
        with self._store.open_output_stream(
            f"{self._path}/{name}.open", compression=None, buffer_size=2**20
        ) as stream:
            yield GzipMemberWriter(name, stream)
        self._store.move(f"{self._path}/{name}.open", f"{self._path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        return self._store.open_input_file(f"{self._path}/{name}")


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a single range read and decompress it."""
    return gzip.decompress(file.read_at(length, offset))
