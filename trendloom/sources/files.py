"""File system utilities for any storage that Spark can access."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on the cluster's shared storage, accessed through the Hadoop `FileSystem` API."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> SharedPath:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def is_local(self) -> bool:
        """Return whether the path is on a local or mounted disk."""
        return self._resolve()[0].getUri().getScheme() == "file"

    def count_parquet_splits(self, split_bytes: int, max_files: int) -> int | None:
        """Count the table's input splits, or return `None` if it has over `max_files` files."""
        fs, path = self._resolve()
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        files, split_counts = fs.listFiles(path, True), []
        while files.hasNext():
            status = files.next()
            if status.getPath().getName().startswith(("_", ".")) or not status.getLen():
                continue
            if len(split_counts) == max_files:
                return None
            input_file = parquet.util.HadoopInputFile.fromStatus(status, fs.getConf())
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                split_counts.append(
                    min(len(reader.getRowGroups()), status.getLen() // split_bytes + 1)
                )
        return sum(split_counts)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        """Create the directory and its parents if they are missing."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def publish_as(self, target: SharedPath) -> None:
        """Commit output with a single rename to `target`, which must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot publish {self} as {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f".draft-{uuid4().hex}"
        fs, path = temp_file._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())
        temp_file.publish_as(self / name)


class OwnedFolder(SharedPath):
    """A randomly named directory created by this process, or a subpath of one.

    Only these paths are ever deleted.
    """

    @classmethod
    def under(cls, parent: SharedPath, prefix: str) -> OwnedFolder:
        """Return a unique path under `parent`. The directory is created on first write."""
        return cls(parent.spark, str(parent / f"{prefix}-{uuid4().hex}"))

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)
