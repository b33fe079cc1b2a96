"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's storage: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, posixpath.join(self._text, name))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size of this file in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read this file as UTF-8, raising ``ValueError`` on a checksum mismatch."""
        if not self.exists():
            raise FileNotFoundError(f"{self} doesn't exist")
        stream = self._system.open(self._path)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
            return text.removeprefix("\ufeff")
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"{self} doesn't match its checksum") from error
            raise
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to this file, which must not exist yet."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to this file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def publish(self, write_fn: Callable[[SharedPath], None]) -> None:
        """Call ``write_fn`` on a hidden sibling staging path, then rename it to this path.

        Readers never see partial output. Existing output is never overwritten.
        """
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        parent_dir = posixpath.dirname(self._text.rstrip("/"))
        staging_path = SharedPath(
            self.spark, posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
        )
        try:
            write_fn(staging_path)
            staging_path.move_to(self)
        except BaseException:
            staging_path.delete()
            raise

    def delete(self) -> None:
        """Delete this path recursively. Use only for paths the caller created in this run."""
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Delete this path on application exit. Use only for paths the caller created in this run."""
        self._system.deleteOnExit(self._path)
