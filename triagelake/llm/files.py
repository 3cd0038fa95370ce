"""Binary files that tasks write and read in shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder)


class NewFile:
    """A file under a name of its own, so that a task that runs twice writes two.

    Only files that a finished job's index names count; a lost or repeated
    attempt leaves one that nothing refers to.
    """

    def __init__(self, folder: str, ending: str):
        store, path = opened(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}{ending}"
        self._out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append, and return where the data begin."""
        start = self.size
        self._out.write(data)
        self.size += len(data)
        return start

    def close(self) -> None:
        self._out.close()


class Ranges:
    """Range reads over the files of a folder; the latest file stays open."""

    def __init__(self, folder: str):
        self._store, self._path = opened(folder)
        self._name, self._file = None, None

    def read(self, name: str, start: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._file = name, self._store.open_input_file(f"{self._path}/{name}")
        return self._file.read_at(length, start)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._name, self._file = None, None
