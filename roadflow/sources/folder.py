"""Directory operations on any Hadoop file system available to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """Manage small metadata files and renames in a directory. Only Spark jobs transfer data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, matching the file paths Spark reports."""
        return self._files.makeQualified(self._at("")).toString().rstrip("/")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List subdirectory names, excluding those that Spark treats as hidden."""
        statuses = self._files.listStatus(self._at(subdir)) if self.has(subdir) else []
        names = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, name: str) -> bytes:
        """Return the contents of a small file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Fail if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fail if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def fresh_name(self, prefix: str) -> str:
        """Generate and register a unique name for a subdirectory the caller is about to write."""
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a path at or under a name from this instance's `fresh_name`. Reject any other."""
        if name.split("/")[0] not in self._made:
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._files.delete(self._at(name), True)
