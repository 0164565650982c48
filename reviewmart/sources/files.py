"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """A wrapper around the Hadoop FileSystem for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, path: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        ]

    def count(self, path: str, pattern: str) -> int:
        """Count directory entries matching a glob pattern. Return 0 if the directory is missing."""
        if not self.exists(path):
            return 0
        return len(
            self._system.listStatus(self._path(path), self._glob_filter(pattern))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def rename(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Delete a path recursively. Callers must only pass paths they named and created."""
        self._system.delete(self._path(path), True)
