"""Basic file operations for the jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def data_files(self) -> dict[str, int]:
        """Return the size in bytes of each file Spark reads under this directory, keyed by relative path."""
        sizes = {}
        for status in self._fs.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if name.startswith(".") or (name.startswith("_") and "=" not in name):
                continue
            if status.isDirectory():
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in (self / name).data_files().items()
                }
            else:
                sizes[name] = status.getLen()
        return sizes

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, content: str) -> None:
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(content.encode()))

    def rename(self, target: SharedPath) -> None:
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
