"""Minimal file system helpers that work on any storage Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str, within: "Folder | None" = None):
        """If ``within`` is given, resolve ``path`` relative to it and reuse its file system handle."""
        self.spark = spark
        if within:
            self._path_class = within._path_class
            self._fs = within._fs
            self._location = within._entry(path)
        else:
            self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            hadoop_path = self._path_class(path)
            self._fs = hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
            self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()
        self.name: str = self.path.rpartition("/")[2]

    def _entry(self, name: str):
        return self._path_class(self._location, name)

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, name, self)

    def notes(self, name: str) -> "Notes":
        return Notes(self.spark, name, self)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._location)
        return self

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, within: str | None = None) -> list[str]:
        """Return the sorted names of the direct children of this folder, or of its subfolder ``within``."""
        hadoop_path = self._entry(within) if within else self._location
        if not self._fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(hadoop_path)
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not write {self.path}/{name}")

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        if target.holds(new_name):
            raise FileExistsError(f"{target.path}/{new_name} already exists")
        if not self._fs.rename(self._entry(name), target._entry(new_name)):
            raise OSError(
                f"Could not move {self.path}/{name} to {target.path}/{new_name}"
            )


class Notes(Folder):
    """A versioned text value. Files are never overwritten, so each update adds a new numbered file."""

    def last(self) -> str | None:
        versions = self._numbers()
        return self.read_text(versions[-1]) if versions else None

    def add(self, text: str) -> None:
        self.create().write_text(f"{len(self._numbers()):08}", text)

    def _numbers(self) -> list[str]:
        return [name for name in self.names() if name.isdigit()]


class ScratchFolder(Folder):
    """A uniquely named temporary folder created by this run. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove_file(self, name: str) -> None:
        self._fs.delete(self._entry(name), False)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
