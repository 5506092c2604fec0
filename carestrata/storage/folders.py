"""Directory operations on the Hadoop-compatible file system configured for the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory path that may not exist yet. Supports listing and renaming, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def depth(self) -> int:
        """The number of path components."""
        return self._path.depth()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._fs.create((self / name)._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: Folder) -> None:
        """Move the directory to ``target`` with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")
        # If a concurrent writer created the target after the check, Hadoop moved this directory inside it.
        if (target / self.name).exists():
            raise FileExistsError(target.uri)
        self._path = target._path


class OwnedFolder(Folder):
    """A uniquely named directory created by this process. Only these directories are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@contextmanager
def draft_in(parent: Folder) -> Iterator[OwnedFolder]:
    """Yield a draft directory hidden from readers of ``parent``. It is deleted on exit unless it was renamed."""
    draft = OwnedFolder(parent, "_draft")
    original_uri = draft.uri
    try:
        yield draft
    finally:
        if draft.uri == original_uri:
            draft.remove()
