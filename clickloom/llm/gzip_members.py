"""Files of concatenated gzip members, written and read inside tasks.

Such a file is an ordinary gzip file, and yet each member can be fetched alone with one range read. Folders are
URIs of a file system that PyArrow supports and that all executors share.
"""

from __future__ import annotations

import uuid
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

LOCATION = "struct<file: string, offset: long, length: long>"

_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_MAX_OPEN_FILES = 16


class Location(NamedTuple):
    """Where a member lies, by its file's name within the folder."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """A new file. Its name is the attempt's own, so a retried or speculative task never touches another's file."""

    def __init__(self, folder: str, suffix: str) -> None:
        file_system, path = FileSystem.from_uri(folder)
        file_system.create_dir(path)
        self.name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = file_system.open_output_stream(
            f"{path}/{self.name}", compression=None, buffer_size=2**20
        )

    def append(self, content: bytes) -> Location:
        """Add a member."""
        length = self._stream.write(zlib.compress(content, _COMPRESSION_LEVEL, _GZIP))
        self.size += length
        return Location(self.name, self.size - length, length)

    def close(self) -> None:
        """Finish the file."""
        self._stream.close()


class MemberReader:
    """Range reads from the files of a folder, a few of which are kept open."""

    def __init__(self, folder: str) -> None:
        self._file_system, self._path = FileSystem.from_uri(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, location: Location) -> bytes:
        """A member's content; its checksum is verified."""
        if location.file not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self.close()
            self._open[location.file] = self._file_system.open_input_file(
                f"{self._path}/{location.file}"
            )
        return zlib.decompress(
            self._open[location.file].read_at(location.length, location.offset), _GZIP
        )

    def close(self) -> None:
        """Close the open files."""
        while self._open:
            self._open.popitem()[1].close()
