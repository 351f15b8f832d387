"""Folder operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. ``path`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self._made_here = False
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._location).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder. The file must not already exist."""
        with closing(self._files.create((self / name)._location, False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as file:
            return file.readAllBytes().decode()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)
        self._made_here = True

    def move_to(self, destination: Folder) -> None:
        """Rename the folder. Raises ``FileExistsError`` if the destination exists."""
        if destination.exists():
            raise FileExistsError(destination.path)
        self._files.mkdirs(destination._location.getParent())
        if not self._files.rename(self._location, destination._location):
            raise OSError(f"could not rename {self.path} to {destination.path}")
        # If a concurrent writer created the destination after the check, Hadoop moves the folder *into* it.
        if (destination / self._location.getName()).exists():
            raise FileExistsError(destination.path)

    @contextmanager
    def publishing(self, temp_root: Folder) -> Iterator[str]:
        """Yield a hidden temporary path under ``temp_root`` to write to, and rename it to this folder on success.

        The commit is atomic for readers, provided that the file system supports atomic renames.
        """
        if self.exists():
            raise FileExistsError(self.path)
        temp_folder = temp_root / f"_draft-{uuid.uuid4().hex}"
        try:
            yield temp_folder.path
            temp_folder.move_to(self)
        except Exception:
            self._files.delete(temp_folder._location, True)
            raise
        self._made_here = True

    def withdraw(self, part: str | None = None) -> None:
        """Delete the folder, or only its subpath ``part``. This instance must have published it or created it as temporary."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not written by this run")
        self._files.delete((self / part if part else self)._location, True)
        self._made_here = bool(part)
