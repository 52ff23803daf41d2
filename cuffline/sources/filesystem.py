"""File utilities built on the Hadoop FileSystem API, to support any storage that Spark can read."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property
from pathlib import Path

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def literal_glob(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        # The client for mounted disks writes checksum files; its raw file system does not.
        is_checksum_fs = is_instance_of(
            self._gateway, self._client, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        self._base = self._client.getRawFileSystem() if is_checksum_fs else self._client

    @cached_property
    def ascii_only(self) -> bool:
        """Whether non-ASCII paths are inaccessible, as on mounted disks without a UTF-8 locale."""
        encoding = self._gateway.jvm.java.lang.System.getProperty("sun.jnu.encoding")
        return self.is_mounted and encoding != "UTF-8"

    @property
    def is_mounted(self) -> bool:
        return self._client.getUri().getScheme() == "file"

    def mounted_path(self, path: str) -> Path:
        """Convert a Hadoop path on a mounted disk to a local OS path."""
        return Path(self._client.makeQualified(self._path(path)).toUri().getPath())

    def require_visible(self, folder: str, patterns: Iterable[str]) -> None:
        """Raise if the locale prevents Spark from reading a matching file under the folder."""
        if self.ascii_only:
            root = self.mounted_path(folder)
            for file in (file for pattern in patterns for file in root.rglob(pattern)):
                if not str(file).isascii():
                    raise OSError(f"Spark needs a UTF-8 locale to read {file}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def committed_at(self, folder: str) -> int | None:
        """Return the folder's last commit time in epoch milliseconds, or None if uncommitted."""
        marker = f"{folder}/{SUCCESS_MARKER}"
        if not self.exists(marker):
            return None
        return self._client.getFileStatus(self._path(marker)).getModificationTime()

    def visible_names(self, folder: str) -> Iterator[str]:
        """Yield the names of the folder's entries that Spark does not treat as hidden."""
        if not self.exists(folder):
            return
        entries = self._client.listStatusIterator(self._path(folder))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._base.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._base.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def can_concatenate(self, path: str) -> bool:
        """Check for native concat support. Excludes mounted disks, whose client copies the data."""
        supports_concat = self._base.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )
        return supports_concat and not self.is_mounted

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate files into a new file in the same folder. HDFS only relinks their blocks."""
        paths = [self._path(source) for source in sources]
        non_empty_paths = [
            path for path in paths if self._base.getFileStatus(path).getLen()
        ]
        java_paths = self._gateway.new_array(self._path, len(non_empty_paths))
        java_paths[:] = non_empty_paths
        self.write_text(target, "")
        self._base.concat(self._path(target), java_paths)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a folder that is deleted when the Spark application ends."""
        folder = self.new_folder(parent, prefix)
        self._client.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a folder that is deleted when the context exits."""
        with ExitStack() as stack:
            yield self.new_folder(parent, prefix, removed_by=stack)

    def new_folder(
        self, parent: str, prefix: str, removed_by: ExitStack | None = None
    ) -> str:
        """Create a uniquely named folder. Closing `removed_by`, if given, deletes it."""
        folder = self.qualified(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._client.mkdirs(self._path(folder))
        if removed_by is not None:
            removed_by.callback(self._client.delete, self._path(folder), True)
        return folder
