"""Files that tasks write themselves, in the folder that the whole cluster shares.

A task gives each file a name of its own and returns it as a row.  Only names in the
table of those rows are read later, so what a lost or repeated task leaves is ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyarrow import fs


@dataclass(frozen=True)
class SharedFolder:
    """A folder by its path or URI; executors open it anew."""

    uri: str

    def _locate(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.uri.removeprefix("file:").lstrip("/")
        if "://" in self.uri:
            return fs.FileSystem.from_uri(self.uri)
        return fs.LocalFileSystem(), self.uri

    def create(self, suffix: str):
        """A new file's name and its output stream."""
        system, path = self._locate()
        system.create_dir(path, recursive=True)
        name = uuid.uuid4().hex + suffix
        return name, system.open_output_stream(f"{path}/{name}", compression=None)

    def open(self, name: str):
        """A file to be read from any position."""
        system, path = self._locate()
        return system.open_input_file(f"{path}/{name}")
