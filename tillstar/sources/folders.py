"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_RENAME_LOCK = Lock()
# Unique paths created by this application. It never deletes paths that it does not own.
_own_paths: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark would interpret as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        folder_path = self._path(self.location)
        if not self._files.exists(folder_path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self) -> Iterator[tuple[int, str, int]]:
        """Yield the modification time, path and size of each non-hidden file. The location may be a glob pattern."""
        for match in self._files.globStatus(self._path(self.location)) or ():
            for status in self._files.listStatus(match.getPath()):
                if status.isFile() and not status.getPath().getName().startswith(
                    (".", "_")
                ):
                    yield status.getModificationTime(), status.getPath().toString(), status.getLen()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path(self.path(name)))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(self.path(name))
        temp_path = self._path(target_path.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() == "file":
                # A local rename would overwrite another application's file, whereas a hard link fails if it exists.
                with suppress(OSError):
                    os.link(
                        *(
                            self._files.makeQualified(path).toUri().getPath()
                            for path in (temp_path, target_path)
                        )
                    )
                    return
            # HDFS rejects a rename onto an existing file. On object stores, only this application's writers are serialized.
            with _RENAME_LOCK:
                if self._files.exists(target_path) or not self._files.rename(
                    temp_path, target_path
                ):
                    raise (
                        FileExistsError if self._files.exists(target_path) else OSError
                    )(f"Cannot create {target_path}")
        finally:
            self._files.delete(temp_path, False)

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this application, so it can be deleted later."""
        name = f"{prefix}-{uuid4().hex}"
        _own_paths.add(self.path(name))
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subfolder only if this application registered it through ``new_name``."""
        if self.path(name) in _own_paths:
            self._files.delete(self._path(self.path(name)), True)
            _own_paths.discard(self.path(name))

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path that is renamed to the subfolder ``name`` if the block succeeds.

        An existing subfolder is deleted if this application wrote it. Otherwise it is renamed to
        ``_superseded-...``, which Spark and other Parquet readers ignore.
        """
        staging_name = self.new_name("_draft")
        try:
            yield self.path(staging_name)
            self.create_text(f"{staging_name}/_written_as", staging_name)
            if self.holds(name):
                marker = f"{name}/_written_as"
                previous_name = self.read_text(marker) if self.holds(marker) else ""
                backup_name = (
                    previous_name
                    if self.path(previous_name) in _own_paths
                    else f"_superseded-{uuid4().hex}"
                )
                self._rename(name, backup_name)
                self._rename(staging_name, name)
                self.remove_own(backup_name)
            else:
                self._rename(staging_name, name)
        except BaseException:
            self.remove_own(staging_name)
            raise

    def _rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._path(self.path(name)), self._path(self.path(new_name))
        ):
            raise OSError(f"Cannot rename {self.path(name)} to {new_name}")


class TemporaryFolder(Folder):
    """A uniquely named folder under ``parent`` that is deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillstar-{uuid4().hex}")
        self._files.mkdirs(self._path(self.location))
        self._files.deleteOnExit(self._path(self.location))

    def remove(self) -> None:
        self._files.delete(self._path(self.location), True)
        self._files.cancelDeleteOnExit(self._path(self.location))
